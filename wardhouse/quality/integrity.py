"""Integrity checks for foreign keys, join fan-out, patient history, billing and abnormal lab flags."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.dates import date_literal
from wardhouse.operators.counted import get_row_weight
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.timeline import OPEN_END_DATE
from wardhouse.plans.marts import FACTS

# Maps each foreign key in the star schema to its parent table and the facts that reference it.
FOREIGN_KEYS = {
    "patient_key": ("dim_patient", FACTS),
    "doctor_key": ("dim_doctor", ("fact_visits",)),
    "department_key": ("dim_department", ("fact_visits",)),
    "date_key": ("dim_date", FACTS),
    "visit_key": ("fact_visits", ("fact_billing", "fact_lab_results")),
}


def orphan_references(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows whose key is null or missing from the parent table, per fact and foreign key.

    Each table is scanned once. Parent and child keys are then matched in one aggregation by key value
    instead of ten joins, and a hot key is pre-aggregated to one row per task before the shuffle.
    """

    def unpivot_keys(table: str) -> DataFrame:
        keys = [
            key
            for key, (parent, children) in FOREIGN_KEYS.items()
            if table in (parent, *children)
        ]
        id_columns = {"table": F.lit(table), "copies": get_row_weight(marts[table])}
        keys_df = marts[table].withColumns(
            id_columns | {key: F.col(key).cast("string") for key in keys}
        )
        return keys_df.unpivot(list(id_columns), keys, "key_column", "value")

    table = F.col("table")
    key_column = F.col("key_column")
    parent_tables = F.create_map(
        *[
            F.lit(name)
            for key, (parent, _) in FOREIGN_KEYS.items()
            for name in (key, parent)
        ]
    )
    key_counts_df = (
        union_all(map(unpivot_keys, marts))
        .groupBy("key_column", "value")
        .agg(
            F.bool_or(table == parent_tables[key_column]).alias("has_parent"),
            *[
                total(F.when(table == fact, F.col("copies"))).alias(fact)
                for fact in FACTS
            ],
        )
    )

    def summarise_key(fact: str, key: str) -> Column:
        row_count = F.when((key_column == key) & (F.col(fact) > 0), F.col(fact))
        orphan_count = F.when(F.isnotnull("value") & ~F.col("has_parent"), row_count)
        return F.struct(
            F.lit(fact).alias("fact_name"),
            F.lit(key).alias("key_column"),
            total(row_count).alias("total_rows"),
            total(F.when(F.isnull("value"), row_count)).alias("null_rows"),
            total(orphan_count).alias("orphan_rows"),
            F.count(orphan_count).alias("orphan_keys"),
        )

    summaries = [
        summarise_key(fact, key)
        for key, (_, facts) in FOREIGN_KEYS.items()
        for fact in facts
    ]
    return key_counts_df.agg(F.array(*summaries).alias("keys")).select(F.inline("keys"))


def measure_join_fan_out(staging_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate join keys (ids and department names) in each dimension and the fact rows that each adds.

    Both sides are aggregated by join key before the join, so the fanned-out rows are never produced.
    """

    def select_join_key(df: DataFrame, dimension: str, join_key: Column) -> DataFrame:
        return df.select(
            F.lit(dimension).alias("dimension_name"), join_key.alias("join_value")
        )

    patient_id = F.col("patient_id")
    doctor_id = F.col("doctor_id")
    visits = staging_tables["stg_appointments"]
    dimension_key_dfs = [
        select_join_key(
            staging_tables["stg_patients"].filter("is_current"),
            "dim_patient",
            patient_id,
        ),
        select_join_key(staging_tables["stg_doctors"], "dim_doctor", doctor_id),
        select_join_key(
            staging_tables["stg_departments"],
            "dim_department",
            F.upper("department_name"),
        ),
    ]
    fact_key_dfs = [
        select_join_key(df, dimension, join_key).withColumn("fact_name", F.lit(fact))
        for fact, df, dimension, join_key in (
            ("fact_visits", visits, "dim_patient", patient_id),
            ("fact_visits", visits, "dim_doctor", doctor_id),
            ("fact_visits", visits, "dim_department", F.upper("department")),
            ("fact_billing", staging_tables["stg_billing"], "dim_patient", patient_id),
            (
                "fact_lab_results",
                staging_tables["stg_lab_results"],
                "dim_patient",
                patient_id,
            ),
        )
    ]

    key_columns = ["dimension_name", "join_value"]
    dimension_counts_df = (
        union_all(dimension_key_dfs)
        .groupBy(key_columns)
        .agg(F.count("*").alias("dimension_rows"))
    )
    fact_counts_df = (
        union_all(fact_key_dfs)
        .groupBy("fact_name", *key_columns)
        .agg(F.count("*").alias("source_rows"))
    )
    extra_rows = F.col("source_rows") * (F.col("dimension_rows") - 1)
    return fact_counts_df.join(
        dimension_counts_df.filter(F.col("dimension_rows") > 1), key_columns
    ).select(
        "fact_name",
        *key_columns,
        "dimension_rows",
        "source_rows",
        extra_rows.alias("extra_rows"),
    )


def check_patient_history(patients: DataFrame) -> DataFrame:
    """Return patients without exactly one current row, or whose validity periods are reversed, overlap or leave gaps.

    Periods with the same start date all overlap the first of them, so they are counted up front,
    and the window has one row per start date however many rows a patient has.
    """
    start, end = F.col("effective_date"), F.col("end")
    periods_df = patients.groupBy(
        "patient_id",
        start,
        F.coalesce("expiry_date", date_literal(OPEN_END_DATE)).alias("end"),
    ).agg(F.count_if("is_current").alias("current_rows"))
    start_dates_df = periods_df.groupBy("patient_id", start).agg(
        F.sum("current_rows").alias("current_rows"),
        F.count_if(end < start).alias("reversed"),
        F.count_if(end >= start).alias("sound"),
        F.max(F.when(end >= start, end)).alias("end"),
    )
    preceding_window = (
        Window.partitionBy("patient_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_prior_end = F.when(
        F.col("sound") > 0, F.datediff(start, F.max(end).over(preceding_window))
    )
    same_day_overlaps = F.sum(F.greatest(F.col("sound") - 1, F.lit(0)))
    summary_df = (
        start_dates_df.withColumn("distance", days_since_prior_end)
        .groupBy("patient_id")
        .agg(
            F.sum("current_rows").alias("current_rows"),
            F.sum("reversed").alias("reversed_periods"),
            (same_day_overlaps + F.count_if(F.col("distance") <= 0)).alias(
                "overlap_count"
            ),
            F.count_if(F.col("distance") > 1).alias("gap_count"),
        )
    )
    max_violation_count = F.greatest("reversed_periods", "overlap_count", "gap_count")
    return summary_df.filter((F.col("current_rows") != 1) | (max_violation_count > 0))


def reconcile_billing(bills: DataFrame, visits: DataFrame) -> DataFrame:
    """Return one row per bill and issue: missing or mismatched amounts, or an unknown or inconsistent visit.

    Visits are aggregated to one row per id, and one per id and patient, so duplicates cannot cause join fan-out.
    """
    visit_patients_df = visits.groupBy("visit_id", "patient_id").agg(
        F.min("visit_date").alias("visit_date")
    )
    visit_lookup_df = visit_patients_df.groupBy("visit_id").agg(
        F.min("visit_date").alias("visit_date"),
        F.count("patient_id").alias("named_patients"),
    )
    patient_lookup_df = visit_patients_df.select(
        "visit_id", "patient_id", F.struct("visit_date").alias("attendance")
    )
    joined_df = lookup_join(
        lookup_join(bills, visit_lookup_df, ["visit_id"]),
        patient_lookup_df,
        ["visit_id", "patient_id"],
    )

    difference = (
        F.col("total_amount") - F.col("insurance_covered") - F.col("patient_due")
    )
    issue_conditions = {
        "amount_missing": difference.isNull(),
        "amount_mismatch": difference != 0,
        "unknown_visit": F.isnull("named_patients"),
        "patient_mismatch": F.isnotnull("patient_id")
        & (F.col("named_patients") > 0)
        & F.isnull("attendance"),
        "billed_before_visit": F.col("billing_date") < F.col("visit_date"),
    }
    exploded_issues = F.explode(
        F.array(
            *[F.when(condition, issue) for issue, condition in issue_conditions.items()]
        )
    )
    return (
        joined_df.select("billing_id", exploded_issues.alias("issue"))
        .filter(F.isnotnull("issue"))
        .distinct()
    )


_BOUND_PATTERN = r"(\d+(?:\.\d+)?)"
_RANGE_PATTERN = rf"\A(?:{_BOUND_PATTERN}-|<){_BOUND_PATTERN}\z"


def _parse_range_bound(normal_range: Column, group_index: int) -> Column:
    """Parse a range bound of any precision as a double, preserving how it compares with two-decimal results."""
    raw_bound = F.regexp_extract(normal_range, _RANGE_PATTERN, group_index)
    return F.regexp_replace(raw_bound, r"(?<=\.\d\d)0*+[1-9]\d*", "5").try_cast(
        "double"
    )


def audit_lab_flags(lab_results: DataFrame) -> DataFrame:
    """Count the abnormal flags that contradict a ``low-high`` or ``<high`` normal range, per lab test."""
    result_counts_df = lab_results.groupBy(
        "test_name", "normal_range", "result_value_num", "is_abnormal"
    ).count()
    normal_range = F.replace("normal_range", F.lit(" "))
    bounds_df = result_counts_df.withColumns(
        {
            "low": _parse_range_bound(normal_range, 1),
            "high": _parse_range_bound(normal_range, 2),
        }
    )

    value = F.col("result_value_num").cast("double")
    low = F.col("low")
    high = F.col("high")
    row_count = F.col("count")
    is_out_of_range = F.when(low.isNull(), value >= high).otherwise(
        ~value.between(low, high)
    )
    return bounds_df.groupBy("test_name").agg(
        total(row_count).alias("total_rows"),
        total(F.when(is_out_of_range.isNotNull(), row_count)).alias("checkable_rows"),
        total(F.when(is_out_of_range & ~F.col("is_abnormal"), row_count)).alias(
            "missed_flags"
        ),
        total(F.when(~is_out_of_range & F.col("is_abnormal"), row_count)).alias(
            "false_flags"
        ),
    )
