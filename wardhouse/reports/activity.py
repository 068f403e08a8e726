"""Hospital activity reports by period, department, doctor, diagnosis and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import count_distinct_if
from wardhouse.functions.dates import date_literal, year_month
from wardhouse.functions.rules import between_or_null
from wardhouse.operators.counted import get_row_weight
from wardhouse.operators.frames import drop_null_keys
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.ranking import keep_first, rank_by_count, top_n_per_group
from wardhouse.plans.silver import VALID_DURATION_MINUTES
from wardhouse.quality.suites import VISIT_TYPES
from wardhouse.settings import CALENDAR_START
from wardhouse.sources.scratch import materialize


def visits_by_period(fact_visits: DataFrame) -> DataFrame:
    """Return visit row count and mean duration per year and quarter, nulls last. Supports weighted rows."""
    period_columns = ["visit_year", "visit_quarter"]
    weight = get_row_weight(fact_visits)
    minutes = F.col("duration_minutes")
    mean_minutes = F.sum(minutes.cast("double") * weight) / F.sum(
        F.when(minutes.isNotNull(), weight)
    )
    return (
        fact_visits.groupBy(period_columns)
        .agg(F.sum(weight).alias("total_visits"), mean_minutes.alias("avg_duration"))
        .orderBy([F.asc_nulls_last(name) for name in period_columns])
    )


def department_monthly_activity(
    fact_visits: DataFrame, dim_department: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count visits, patients and no-shows per department and month, with the month-over-month change in visits."""
    months = dim_date.select("date_key", F.trunc("full_date", "month").alias("month"))
    monthly = (
        fact_visits.join(months, "date_key")
        .withColumn("is_no_show", F.col("status") == "No-Show")
        .groupBy("department_key", "month")
        .agg(
            F.count_distinct("visit_id").alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
            count_distinct_if("visit_id", "is_completed").alias("completed_visits"),
            count_distinct_if("visit_id", "is_no_show").alias("no_shows"),
        )
    )
    department_window = Window.partitionBy("department_key").orderBy("month")
    is_consecutive_month = F.lag("month").over(department_window) == F.add_months(
        "month", -1
    )
    previous_visits = F.when(
        is_consecutive_month, F.lag("visits").over(department_window)
    ).otherwise(0)
    visit_change = F.when(
        F.col("month") > date_literal(CALENDAR_START), F.col("visits") - previous_visits
    )

    department_names = dim_department.groupBy("department_key").agg(
        F.min("department_name").alias("department_name")
    )
    return monthly.join(department_names, "department_key", "left").select(
        "department_key",
        "department_name",
        year_month("month").alias("year_month"),
        "visits",
        "patients",
        "completed_visits",
        "no_shows",
        F.try_divide("no_shows", "visits").alias("no_show_rate"),
        visit_change.alias("visit_change"),
    )


def doctor_scorecard(doctors: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each doctor's workload, completion rate, median visit duration and rank within the department.

    The median is exact. Spark keeps one counter per distinct duration, and there are only 480 valid values.
    """
    latest_first = [F.desc("loaded_at"), F.asc_nulls_last("department")]
    latest_doctors = keep_first(doctors, ["doctor_id"], latest_first).select(
        "doctor_id", "department"
    )
    visit_count = F.count_distinct("visit_id")
    completed_count = count_distinct_if("visit_id", "is_completed")
    workload = visits.groupBy("doctor_id").agg(
        visit_count.alias("visits"),
        F.count_distinct("patient_id").alias("patients"),
        F.try_divide(completed_count, visit_count).alias("completion_rate"),
    )
    median_durations = (
        visits.filter("is_completed")
        .groupBy(
            "doctor_id",
            between_or_null("duration_minutes", *VALID_DURATION_MINUTES).alias(
                "minutes"
            ),
        )
        .count()
        .groupBy("doctor_id")
        .agg(F.percentile("minutes", 0.5, F.col("count")).alias("median_minutes"))
    )
    scorecards = latest_doctors.join(workload, "doctor_id", "left").join(
        median_durations, "doctor_id", "left"
    )
    scorecards = materialize(scorecards.fillna(0, ["visits", "patients"]), "scorecards")
    return rank_by_count(scorecards, "department", "visits", "department_rank")


def top_diagnoses(
    fact_visits: DataFrame, dim_patient: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` diagnoses by completed visits for each year, age group and gender."""
    cohort_columns = ["visit_year", "age_group", "gender"]
    diagnosed_visits = drop_null_keys(
        fact_visits.filter("is_completed"), ["visit_year", "diagnosis_code"]
    )
    diagnoses = diagnosed_visits.select(
        "patient_key", "visit_year", "diagnosis_code", "visit_id"
    ).distinct()
    demographics = dim_patient.select("patient_key", "age_group", "gender").distinct()
    frequencies = (
        lookup_join(diagnoses, demographics, ["patient_key"], "inner")
        .groupBy(*cohort_columns, "diagnosis_code")
        .agg(F.count_distinct("visit_id").alias("visits"))
    )
    ranked = top_n_per_group(
        frequencies,
        cohort_columns,
        [F.desc("visits"), "diagnosis_code"],
        top_n,
        "diagnosis_rank",
    )
    return ranked.select(*cohort_columns, "diagnosis_rank", "diagnosis_code", "visits")


def daily_visit_calendar(visits: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count visits for every calendar day and visit type, with a 7-day moving average and year-to-date total."""
    daily = visits.groupBy(F.col("visit_date").alias("full_date"), "visit_type").agg(
        F.count_distinct("visit_id").alias("visits")
    )
    date_spine = dim_date.select(
        "full_date",
        F.explode(F.lit(list(VISIT_TYPES))).alias("visit_type"),
        "is_weekend",
    )
    rolling_window = (
        Window.partitionBy("visit_type").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("visit_type", F.year("full_date")).orderBy(
        "full_date"
    )
    return (
        date_spine.join(daily, ["full_date", "visit_type"], "left")
        .fillna(0, ["visits"])
        .withColumns(
            {
                "avg_7_days": F.avg("visits").over(rolling_window),
                "year_to_date": F.sum("visits").over(ytd_window),
            }
        )
    )
