"""Jobs that orchestrate loads, merges and builds, ordered so that no step overwrites another's changes."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from wardhouse.maintenance.visits import merge_landed_rows, open_visits
from wardhouse.plans.ingest import distinct_keys, build_quality_report
from wardhouse.plans.jobs import export_cleaned
from wardhouse.plans.landing import BulkLoad, LoadMismatch, landing_totals
from wardhouse.plans.platform import build_and_test, compute_control_totals
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.filesystem import Folder
from wardhouse.sources.schemas import SOURCE_TABLES
from wardhouse.streaming.jobs import (
    follow_delivered_lines,
    follow_visit_feed,
    load_files,
)


def load_cleaned_exports(
    spark: SparkSession, source_dir: str, export_dir: str, data_dir: str, run_date: date
) -> DataFrame:
    """Clean the six CSV exports, bulk-load the cleaned files with lineage metadata, and return control totals."""
    counts_before = dict(
        BulkLoad(spark, data_dir).report().select("table_name", "rows_loaded").collect()
    )
    # Observe row counts during the write so that only the load has to read the cleaned files.
    observations = {table: Observation() for table in SOURCE_TABLES}
    export_cleaned(spark, source_dir, export_dir, run_date, observations=observations)
    expected_counts = {
        name.upper(): distinct_keys(build_quality_report(observation.get, name))
        for name, observation in observations.items()
    }
    counts_after = dict(
        load_files(spark, export_dir, data_dir)
        .select("table_name", "rows_loaded")
        .collect()
    )
    for table, expected_count in expected_counts.items():
        if (
            added_count := counts_after[table] - counts_before[table]
        ) != expected_count:
            raise LoadMismatch(
                f"{table} gained {added_count} of {expected_count} cleaned rows"
            )
    return landing_totals(Warehouse(spark, data_dir).landing())


def scheduled_run(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    run_date: date,
    cluster_facts: bool = False,
) -> DataFrame:
    """Ingest new data from the inbox, publish and test the models, and return the fact tables' control totals.

    The inbox may contain CSV files in ``files``, and Parquet files in ``source_lines`` and ``appointment_feed``.
    Each step checkpoints its progress, so an interrupted run is safe to retry. Models are rebuilt only
    if the run date or one of their sources has changed.
    """
    inbox = Folder(spark, inbox_dir)
    loader = BulkLoad(spark, data_dir)
    visits = open_visits(Warehouse(spark, data_dir))
    if inbox.exists("files"):
        load_files(spark, f"{inbox_dir}/files", data_dir)
    if inbox.exists("source_lines"):
        follow_delivered_lines(spark, inbox_dir, data_dir)
    loader.verify_totals()

    merge_landed_rows(visits, loader)
    if inbox.exists("appointment_feed"):
        follow_visit_feed(spark, inbox_dir, data_dir)

    versions = [table.current().number for table in (visits, *loader.tables.values())]
    warehouse = build_and_test(
        spark, data_dir, run_date, f"{run_date} {versions}", cluster_facts=cluster_facts
    )
    return compute_control_totals(warehouse.marts())
