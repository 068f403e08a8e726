"""Reports on readmissions and missed follow-ups.

Both evaluate only visits whose full observation window has elapsed by the run date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import date_literal
from wardhouse.operators.frames import drop_null_keys
from wardhouse.operators.timeline import with_next_event_date


def _has_full_observation_window(run_date: date, window_days: int) -> Column:
    return F.col("visit_date") <= date_literal(run_date - timedelta(window_days))


def readmission_rates(visits: DataFrame, run_date: date, window_days: int) -> DataFrame:
    """Return the rate of inpatient or emergency readmission within ``window_days`` of a stay, per department and year."""
    is_admission = F.col("is_completed") & F.col("visit_type").isin("Ipd", "Emergency")
    admissions = drop_null_keys(
        visits.filter(is_admission), ["patient_id", "visit_date"]
    )
    index_stays = admissions.filter(
        (F.col("visit_type") == "Ipd")
        & _has_full_observation_window(run_date, window_days)
    )
    index_stays = index_stays.select(
        "patient_id", "visit_date", "department"
    ).distinct()

    gap_days = F.datediff("returned_on", "visit_date")
    days_to_readmission = F.when(gap_days <= window_days, gap_days)
    return (
        with_next_event_date(
            index_stays, admissions, ["patient_id"], "visit_date", "returned_on"
        )
        .groupBy("department", F.year("visit_date").alias("stay_year"))
        .agg(
            F.count("*").alias("stays"),
            F.count(days_to_readmission).alias("readmissions"),
            (F.count(days_to_readmission) / F.count("*")).alias("readmission_rate"),
            F.avg(days_to_readmission).alias("mean_days"),
        )
    )


def missed_follow_ups(visits: DataFrame, run_date: date, window_days: int) -> DataFrame:
    """Return completed visits that needed a follow-up but had none in the same department within ``window_days``."""
    columns = ["visit_id", "patient_id", "department", "visit_date"]
    completed = drop_null_keys(visits.filter("is_completed"), columns[1:])
    follow_ups_due = (
        completed.filter(
            F.col("follow_up_needed")
            & _has_full_observation_window(run_date, window_days)
        )
        .select(columns)
        .distinct()
    )
    days_to_next = F.datediff("next_visit_date", "visit_date")
    return (
        with_next_event_date(
            follow_ups_due,
            completed,
            ["patient_id", "department"],
            "visit_date",
            "next_visit_date",
        )
        .filter(days_to_next.isNull() | (days_to_next > window_days))
        .select(*columns, "next_visit_date", days_to_next.alias("days_to_next"))
    )
