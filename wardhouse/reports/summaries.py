"""Drill-across summaries of visits, labs and bills.

Each input is pre-aggregated to one row per visit or patient. This prevents join fan-out, collapses
hot keys before the join, and lets the joins reuse the partitioning of the aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import sum_money
from wardhouse.operators.ranking import keep_first


def _aggregate_labs(labs: DataFrame, key: str) -> DataFrame:
    distinct_labs = labs.groupBy(key, "lab_id").agg(
        F.bool_or("is_abnormal").alias("is_abnormal")
    )
    return distinct_labs.groupBy(key).agg(
        F.count("*").alias("lab_count"),
        F.count_if("is_abnormal").alias("abnormal_count"),
    )


def _aggregate_charges(bills: DataFrame, key: str) -> DataFrame:
    """Aggregate bills by ``key``, counting each duplicated bill once at its maximum total."""
    distinct_bills = bills.groupBy(key, "billing_id").agg(
        F.max("total_amount").alias("amount"),
        F.min("billing_date").alias("billing_date"),
    )
    return distinct_bills.groupBy(key).agg(
        F.count("*").alias("bill_count"),
        sum_money("amount").alias("billed"),
        F.min("billing_date").alias("first_billed_on"),
    )


def visit_drill_across(
    visits: DataFrame, labs: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return one row per visit with its lab counts, charges and days to first bill."""
    distinct_visits = visits.groupBy("visit_id").agg(
        F.min("visit_date").alias("visit_date"),
        F.bool_or("is_completed").alias("is_completed"),
    )
    return (
        distinct_visits.join(_aggregate_labs(labs, "visit_id"), "visit_id", "left")
        .join(_aggregate_charges(bills, "visit_id"), "visit_id", "left")
        .fillna(0)
        .withColumn("days_to_bill", F.datediff("first_billed_on", "visit_date"))
        .drop("first_billed_on")
    )


def add_patient_utilisation(
    patients: DataFrame, visits: DataFrame, labs: DataFrame, bills: DataFrame
) -> DataFrame:
    """Add visit, lab and billing totals to ``patients``, which must have one row per ``patient_id``."""
    distinct_visits = visits.groupBy("patient_id", "visit_id").agg(
        F.bool_or(F.col("status") == "No-Show").alias("is_no_show"),
        F.max(F.when(F.col("is_completed"), F.col("visit_date"))).alias("attended_on"),
    )
    attendance = distinct_visits.groupBy("patient_id").agg(
        F.count("*").alias("visits"),
        F.count_if("is_no_show").alias("no_shows"),
        F.max("attended_on").alias("last_visit_date"),
    )
    return (
        patients.join(attendance, "patient_id", "left")
        .join(_aggregate_labs(labs, "patient_id"), "patient_id", "left")
        .join(
            _aggregate_charges(bills, "patient_id").select("patient_id", "billed"),
            "patient_id",
            "left",
        )
        .fillna(0, ["visits", "no_shows", "lab_count", "abnormal_count", "billed"])
    )


def patient_summary(
    patients: DataFrame, visits: DataFrame, labs: DataFrame, bills: DataFrame
) -> DataFrame:
    """Return each patient's utilisation, with age group and insurance type from the current (else latest) version."""
    order_by = [
        F.desc("is_current"),
        F.desc_nulls_last("effective_date"),
        F.desc("loaded_at"),
        F.asc_nulls_last("age_group"),
        F.asc_nulls_last("insurance_type"),
    ]
    profiles = keep_first(patients, ["patient_id"], order_by).select(
        "patient_id", "age_group", "insurance_type"
    )
    return add_patient_utilisation(profiles, visits, labs, bills)
