"""Entry points that run the reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.warehouse import Warehouse
from wardhouse.reports import activity, approximate, care, labs, revenue, summaries
from wardhouse.settings import RUN_DATE


def visits_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and average their duration per year and quarter."""
    return activity.visits_by_period(
        Warehouse(spark, data_dir).counted("fact_visits", patient_key=False)
    )


def department_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly visits, patients and no-show rate per department."""
    warehouse = Warehouse(spark, data_dir)
    visits = warehouse.unrepeated("fact_visits")
    return activity.department_monthly_activity(
        visits, *warehouse.read("dim_department", "dim_date")
    )


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare doctors by workload, completion rate and visit duration within their department."""
    return activity.doctor_scorecard(
        *Warehouse(spark, data_dir).read("stg_doctors", "stg_appointments")
    )


def top_diagnoses_by_age_group(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the most common diagnoses for each year, age group and gender."""
    warehouse = Warehouse(spark, data_dir)
    return activity.top_diagnoses(
        warehouse.counted("fact_visits"), warehouse["dim_patient"], count
    )


def daily_visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series of visits per type, for charts and staffing."""
    return activity.daily_visit_calendar(
        *Warehouse(spark, data_dir).read("stg_appointments", "dim_date")
    )


def readmission_rates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Compute the rate of inpatient readmission within ``days``, per department and year."""
    return care.readmission_rates(
        Warehouse(spark, data_dir)["stg_appointments"], run_date, days
    )


def missed_follow_ups(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """List visits with a late or missing follow-up, for patient outreach."""
    return care.missed_follow_ups(
        Warehouse(spark, data_dir)["stg_appointments"], run_date, days
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed, covered, due and paid amounts by year, insurance type and visit type, with subtotals."""
    return revenue.revenue_rollup(Warehouse(spark, data_dir)["stg_billing"])


def receivables_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report outstanding patient balances by insurance type, collection risk and aging bucket."""
    return revenue.receivables_aging(
        Warehouse(spark, data_dir)["stg_billing"], run_date
    )


def lab_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, abnormal rate and result statistics per department, test and year."""
    return labs.lab_abnormal_rates(Warehouse(spark, data_dir)["stg_lab_results"])


def lab_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each patient's numeric results per test to detect sudden changes and abnormal streaks."""
    return labs.lab_result_changes(Warehouse(spark, data_dir)["stg_lab_results"])


def visit_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visit with its lab and billing totals."""
    tables = Warehouse(spark, data_dir).read(
        "stg_appointments", "stg_lab_results", "stg_billing"
    )
    return summaries.visit_drill_across(*tables)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing visits, labs and billing."""
    tables = Warehouse(spark, data_dir).read(
        "stg_patients", "stg_appointments", "stg_lab_results", "stg_billing"
    )
    return summaries.patient_summary(*tables)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's distinct patient count, per year and overall."""
    return approximate.approx_distinct_patients(
        Warehouse(spark, data_dir)["stg_appointments"]
    )


def approx_bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of bill totals per visit type and insurance type."""
    return approximate.approx_bill_percentiles(
        Warehouse(spark, data_dir)["stg_billing"]
    )


def approx_frequent_patients(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect placeholder or shared patient ids by their disproportionate share of visits, labs or bills."""
    tables = Warehouse(spark, data_dir).tables(
        ["appointments", "lab_results", "billing"]
    )
    return approximate.approx_frequent_patients(tables, share)
