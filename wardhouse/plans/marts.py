"""The star schema: four dimensions and three facts, built from the staging models.

Facts are left-joined to their dimensions, so no row is dropped. A duplicate id in a dimension fans
out the fact's rows, which the uniqueness tests on the facts then report. For weighted rows, the
fan-out multiplies their weight instead.

The joins use no broadcast hints, because patients and doctors grow with the data. Each dimension is pruned
to the one or two columns needed. Spark broadcasts it while it is small, and otherwise shuffles it and
splits the partitions skewed by a hot patient or doctor key.

With ``cluster_by``, a fact is range-partitioned and sorted by those columns. Its hashed keys, which do not
compress in a shuffle, are then computed after the sort.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.dates import (
    date_literal,
    day_of_week,
    descending_time_key,
    quarter_label,
    year_month,
)
from wardhouse.functions.keys import date_key, surrogate_key, versioned_key
from wardhouse.functions.rules import flag_int
from wardhouse.operators.counted import join_weighted, select_weighted
from wardhouse.operators.joins import join_ignoring_case
from wardhouse.operators.layout import cluster_by_range
from wardhouse.operators.timeline import point_in_time_join
from wardhouse.plans.staging import STAGED_COLUMNS
from wardhouse.settings import CALENDAR_END, CALENDAR_START

FACTS = ("fact_visits", "fact_billing", "fact_lab_results")

# The columns that each fact is usually filtered on, and its reporting date column.
CLUSTER_KEYS = {
    "fact_visits": ("visit_year", "visit_month"),
    "fact_billing": ("billing_date",),
    "fact_lab_results": ("department", "test_date"),
}
FACT_DATES = {
    "fact_visits": "visit_date",
    "fact_billing": "billing_date",
    "fact_lab_results": "test_date",
}

# Fact surrogate keys that are hashed from an id in the same row, mapped to that id column.
SURROGATE_KEY_SOURCES = {
    "visit_key": "visit_id",
    "doctor_key": "doctor_id",
    "billing_key": "billing_id",
    "lab_key": "lab_id",
}

# The measure summed and the flag counted in each fact's control totals.
CONTROL_MEASURES = {
    "fact_visits": "duration_minutes",
    "fact_billing": "total_amount",
    "fact_lab_results": "is_abnormal_flag",
}
CONTROL_FLAGS = {
    "fact_visits": "is_completed",
    "fact_billing": "is_paid",
    "fact_lab_results": "is_abnormal",
}


def dim_patient(patients: DataFrame) -> DataFrame:
    """Build the patient dimension: one row per patient version, keyed by id and effective date."""
    return patients.select(
        versioned_key("patient_id", "effective_date").alias("patient_key"), "*"
    )


def dim_doctor(doctors: DataFrame) -> DataFrame:
    """Build the doctor dimension: one row per staged doctor row, keyed by id."""
    return doctors.select(surrogate_key("doctor_id").alias("doctor_key"), "*")


def dim_department(departments: DataFrame) -> DataFrame:
    """Build the department dimension: one row per staged department row, keyed by id."""
    return departments.select(
        surrogate_key("department_id").alias("department_key"), "*"
    ).drop("head_doctor_id")


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension: one row per day from ``start`` to ``end``, with ISO weeks and three-letter names."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    full_date = F.col("full_date")
    return offsets.select(
        F.date_add(date_literal(start), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(full_date).alias("date_key"),
        full_date,
        F.year(full_date).alias("year"),
        F.month(full_date).alias("month_num"),
        F.monthname(full_date).alias("month_name"),
        F.day(full_date).alias("day_of_month"),
        F.dayname(full_date).alias("day_name"),
        day_of_week(full_date).alias("day_of_week"),
        F.weekofyear(full_date).alias("week_of_year"),
        F.quarter(full_date).alias("quarter_num"),
        quarter_label(full_date).alias("quarter_name"),
        (F.weekday(full_date) >= 5).alias("is_weekend"),
        (full_date == F.trunc(full_date, "month")).alias("is_month_start"),
        (full_date == F.last_day(full_date)).alias("is_month_end"),
        year_month(full_date).alias("year_month"),
    )


def _with_patient_key(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the surrogate key of the patient's current version, hashed once per patient rather than per fact row.

    Without a current version, the key falls back to the hash of the id alone and matches no dimension row.
    If ``patients`` has no ``effective_date`` column, the key is null and the join only reproduces the fan-out.
    """
    if "effective_date" not in patients.columns:
        fanned_out = join_weighted(
            df, patients.filter("is_current").select("patient_id"), ["patient_id"]
        )
        return fanned_out.withColumn("patient_key", F.lit(None).cast("string"))
    current_patients = dim_patient(patients.filter("is_current")).select(
        "patient_id", "patient_key"
    )
    joined = join_weighted(df, current_patients, ["patient_id"])
    return joined.withColumn(
        "patient_key", F.coalesce("patient_key", surrogate_key("patient_id"))
    )


def _cluster_with_patient_key(
    df: DataFrame, patients: DataFrame, cluster_by: Sequence[str]
) -> DataFrame:
    """Like ``_with_patient_key``, but clustered. A shuffle hash join avoids a sort that clustering would discard."""
    current_patients = (
        patients.filter("is_current")
        .select("patient_id", "effective_date")
        .hint("shuffle_hash")
    )
    clustered = cluster_by_range(
        join_weighted(df, current_patients, ["patient_id"]), cluster_by
    )
    patient_key = F.coalesce(
        versioned_key("patient_id", "effective_date"), surrogate_key("patient_id")
    )
    return clustered.withColumn("patient_key", patient_key)


def fact_visits(
    visits: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    departments: DataFrame,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Build the visit fact: one row per visit.

    Visits have no department id, so departments are joined by name, case-insensitively.
    """
    department_keys = departments.select(
        "department_name", surrogate_key("department_id").alias("department_key")
    )
    with_department = join_ignoring_case(
        visits, department_keys, "department", "department_name"
    )
    doctor_ids = doctors.select("doctor_id")
    if cluster_by:
        joined = _cluster_with_patient_key(
            join_weighted(with_department, doctor_ids, ["doctor_id"]),
            patients,
            cluster_by,
        )
    else:
        joined = join_weighted(
            _with_patient_key(with_department, patients), doctor_ids, ["doctor_id"]
        )
    return select_weighted(
        joined,
        surrogate_key("visit_id").alias("visit_key"),
        "patient_key",
        surrogate_key("doctor_id").alias("doctor_key"),
        "department_key",
        date_key("visit_date").alias("date_key"),
        "visit_id",
        "patient_id",
        "doctor_id",
        "diagnosis_code",
        "diagnosis_desc",
        "visit_type",
        "status",
        "duration_minutes",
        "is_completed",
        "follow_up_needed",
        flag_int("is_completed").alias("completed_flag"),
        flag_int("follow_up_needed").alias("followup_flag"),
        "visit_date",
        "visit_year",
        "visit_month",
        "visit_quarter",
        "visit_day_name",
        "loaded_at",
    )


def fact_billing(
    bills: DataFrame, patients: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Build the billing fact: one row per bill, with the amount not covered by insurance."""
    return select_weighted(
        (
            _cluster_with_patient_key(bills, patients, cluster_by)
            if cluster_by
            else _with_patient_key(bills, patients)
        ),
        surrogate_key("billing_id").alias("billing_key"),
        "patient_key",
        surrogate_key("visit_id").alias("visit_key"),
        date_key("billing_date").alias("date_key"),
        "billing_id",
        "visit_id",
        "patient_id",
        "visit_type",
        "insurance_type",
        "total_amount",
        "insurance_covered",
        "patient_due",
        "coverage_pct",
        (F.col("total_amount") - F.col("insurance_covered")).alias("uncovered_amount"),
        "payment_status",
        "payment_method",
        "is_paid",
        "collection_risk",
        flag_int("is_paid").alias("paid_flag"),
        "billing_date",
        "loaded_at",
    )


def fact_lab_results(
    labs: DataFrame, patients: DataFrame, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Build the lab results fact: one row per lab test."""
    return select_weighted(
        (
            _cluster_with_patient_key(labs, patients, cluster_by)
            if cluster_by
            else _with_patient_key(labs, patients)
        ),
        surrogate_key("lab_id").alias("lab_key"),
        "patient_key",
        surrogate_key("visit_id").alias("visit_key"),
        date_key("test_date").alias("date_key"),
        *STAGED_COLUMNS["lab_results"],
    )


def visits_point_in_time(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Join each visit to the patient version valid on the visit date, rather than the current one.

    Overlapping versions are resolved by latest effective date, then by latest load time.
    """
    patient_cols = ["effective_date", "insurance_type", "state"]
    periods = patients.select(
        "patient_id",
        F.col("effective_date").alias("first_day"),
        F.col("expiry_date").alias("last_day"),
        F.struct(
            descending_time_key("effective_date"),
            descending_time_key("loaded_at"),
            *patient_cols,
        ).alias("choice"),
    )
    events = visits.select("visit_id", "patient_id", "visit_date")
    return point_in_time_join(events, periods, "patient_id", "visit_date").select(
        *events.columns,
        versioned_key("patient_id", "choice.effective_date").alias("patient_key"),
        *[f"choice.{name}" for name in patient_cols],
    )
