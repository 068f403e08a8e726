"""Recurring jobs that load CSV files into the warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from wardhouse.plans import ingest, platform
from wardhouse.sources.csv_files import MAX_ROWS_PER_FILE


def ingest_exports(
    spark: SparkSession, source_dir: str, data_dir: str, run_date: date
) -> DataFrame:
    """Clean the six CSV exports and report key quality before and after cleaning."""
    return ingest.summarise_ingest(
        ingest.run_ingest(spark, source_dir, data_dir, run_date)
    )


def export_cleaned(
    spark: SparkSession,
    source_dir: str,
    export_dir: str,
    run_date: date,
    max_rows: int = MAX_ROWS_PER_FILE,
    *,
    observations: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Clean the six CSV exports directly into upload-sized files, one new directory per table, and return row counts."""
    return ingest.export_cleaned_csv(
        spark, source_dir, export_dir, run_date, max_rows, observations=observations
    )


def run_all(
    spark: SparkSession,
    source_dir: str,
    data_dir: str,
    run_date: date,
    cluster_facts: bool = False,
) -> DataFrame:
    """Build and test the star schema from the six CSV exports, and return its control totals."""
    warehouse = platform.run_platform(
        spark, source_dir, data_dir, run_date, cluster_facts=cluster_facts
    )
    return platform.compute_control_totals(warehouse.marts()).drop("flagged_rows")
