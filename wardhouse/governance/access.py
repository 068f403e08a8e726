"""Build the access table and evaluate access policies across all users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.dates import date_literal
from wardhouse.governance.policies import (
    ALL_ROWS_ROLES,
    DOCTOR_ROLE,
    PATIENT_MASKS,
    ROLES,
    Principal,
    apply_masks,
    get_masked_columns,
)
from wardhouse.operators.counted import get_row_weight
from wardhouse.operators.frames import drop_null_keys, union_all
from wardhouse.operators.joins import lookup_join, filter_by_keys
from wardhouse.operators.ranking import keep_first
from wardhouse.sources.schemas import TABLE_SCHEMAS
from wardhouse.sources.scratch import materialize
from wardhouse.sources.versioned import VersionedTable

_PII_COLUMNS = ("full_name", "email", "phone", "dob")


def build_access_map(fact_visits: DataFrame, access: VersionedTable) -> DataFrame:
    """Overwrite the access table with the distinct doctor-patient pairs in ``fact_visits``.

    The table is truncated first, so an interrupted build fails closed instead of leaving stale grants.
    """
    access.create(TABLE_SCHEMAS["doctor_patient_access"])
    return access.read(
        access.append(fact_visits.select("doctor_id", "patient_id").distinct())
    )


def row_policy_audit(
    fact_visits: DataFrame, access: DataFrame, user_roles: DataFrame
) -> DataFrame:
    """Count the visit rows and patients visible to each user in each of their roles.

    Visits are pre-aggregated by patient to avoid join fan-out, so the cost for a patient with many
    visits and many doctors is the sum of the two rather than their product.
    """
    visit_count = F.sum(get_row_weight(fact_visits)).alias("count")
    visits_per_patient = materialize(
        fact_visits.groupBy("patient_id").agg(visit_count), "visits-per-patient"
    )
    visible_counts = F.struct(
        total("count").alias("visible_rows"),
        F.count("patient_id").alias("visible_patients"),
    )
    counts_by_role = visits_per_patient.agg(visible_counts.alias("by_role")).withColumn(
        "role_name", F.explode(F.lit(list(ALL_ROWS_ROLES)))
    )
    counts_by_doctor = (
        lookup_join(access.distinct(), visits_per_patient, ["patient_id"], "inner")
        .groupBy(F.col("doctor_id").alias("user_name"))
        .agg(visible_counts.alias("by_assignment"))
    )
    grants = user_roles.join(counts_by_doctor, "user_name", "left").join(
        counts_by_role, "role_name", "left"
    )
    effective_counts = F.when(
        F.col("role_name") == DOCTOR_ROLE, F.col("by_assignment")
    ).otherwise(F.col("by_role"))
    return (
        grants.withColumn("seen", effective_counts)
        .select("user_name", "role_name", "seen.*")
        .fillna(0)
    )


def access_drift(access: DataFrame, visits: DataFrame) -> DataFrame:
    """Count each doctor's assigned patients, booked patients and the mismatches between them.

    The tables are unioned and aggregated by doctor-patient pair, which avoids a join on either key.
    """
    key_columns = ["doctor_id", "patient_id"]
    is_assigned = F.col("is_assigned")
    is_booked = F.col("is_booked")
    tagged_pairs = union_all(
        df.select(*key_columns, F.lit(is_grant).alias("is_grant"))
        for df, is_grant in ((access, True), (visits, False))
    )
    return (
        drop_null_keys(tagged_pairs, key_columns)
        .groupBy(key_columns)
        .agg(
            F.bool_or("is_grant").alias("is_assigned"),
            F.bool_or(~F.col("is_grant")).alias("is_booked"),
        )
        .groupBy("doctor_id")
        .agg(
            F.count_if(is_assigned).alias("assigned_patients"),
            F.count_if(is_booked).alias("booked_patients"),
            F.count_if(~is_booked).alias("assigned_without_visit"),
            F.count_if(~is_assigned).alias("booked_without_access"),
        )
    )


def sample_by_role(dim_patient: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` patient rows once per role, numbered and with that role's masks applied."""
    columns = ["patient_id", *_PII_COLUMNS]
    sort_order = [F.asc_nulls_last(name) for name in columns]

    def build_role_struct(role: str) -> Column:
        masked_columns = get_masked_columns(Principal(role), PATIENT_MASKS)
        visible_values = F.struct(
            *[masked_columns.get(name, F.col(name)).alias(name) for name in columns]
        )
        return F.struct(F.lit(role).alias("role_name"), visible_values.alias("seen"))

    sample = dim_patient.select(columns).orderBy(sort_order).limit(size)
    sample_no = (
        F.row_number()
        .over(Window.partitionBy("role_name").orderBy(sort_order))
        .alias("sample_no")
    )
    return sample.select("*", F.inline(F.array(*map(build_role_struct, ROLES)))).select(
        "role_name", sample_no, "seen.*"
    )


def doctor_worklist(
    user_roles: DataFrame,
    access: DataFrame,
    patients: DataFrame,
    labs: DataFrame,
    run_date: date,
    lookback_days: int,
) -> DataFrame:
    """List each doctor user's assigned patients with abnormal results in the lookback window, with masks applied."""
    is_recent = F.col("test_date").between(
        date_literal(run_date - timedelta(lookback_days - 1)), date_literal(run_date)
    )
    abnormal_summary = (
        labs.filter(F.col("is_abnormal") & is_recent)
        .groupBy("patient_id")
        .agg(
            F.count_distinct("lab_id").alias("abnormal_count"),
            F.max("test_date").alias("last_abnormal_date"),
        )
    )
    latest_first = [
        F.desc_nulls_last("effective_date"),
        *map(F.asc_nulls_last, _PII_COLUMNS),
    ]
    contacts = keep_first(
        patients.filter("is_current"), ["patient_id"], latest_first
    ).select("patient_id", *_PII_COLUMNS)
    flagged_patients = apply_masks(
        contacts, Principal(DOCTOR_ROLE), PATIENT_MASKS
    ).join(abnormal_summary, "patient_id")

    doctors = user_roles.filter(F.col("role_name") == DOCTOR_ROLE).select(
        F.col("user_name").alias("doctor_id")
    )
    assignments = filter_by_keys(access, doctors).distinct()
    return lookup_join(assignments, flagged_patients, ["patient_id"], "inner").select(
        "doctor_id", *flagged_patients.columns
    )
