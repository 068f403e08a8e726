"""Entry points that train a model on a data directory and return the scored rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.learning import risk, segments
from wardhouse.plans.warehouse import Warehouse
from wardhouse.reports.summaries import add_patient_utilisation
from wardhouse.settings import RUN_DATE

SCORE_FROM = date(RUN_DATE.year, 1, 1)


def no_show_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the no-show probability of recent visits, so that reminders can be targeted."""
    return risk.score_no_shows(
        Warehouse(spark, data_dir)["stg_appointments"], score_from
    )


def overdue_bill_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the probability that recent bills become overdue, so that collection can start early."""
    return risk.score_overdue_bills(
        Warehouse(spark, data_dir)["stg_billing"], score_from
    )


def patient_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster patients into segments with similar utilisation and cost."""
    warehouse = Warehouse(spark, data_dir)
    patients = warehouse["stg_patients"].select("patient_id").distinct()
    usage = add_patient_utilisation(
        patients, *warehouse.read("stg_appointments", "stg_lab_results", "stg_billing")
    )
    return segments.segment_patients(usage, count)
