"""File-based streaming jobs that read from an inbox directory and update tables in the data directory.

Without ``every``, a job processes the available data and returns its table's recent version history. With a
trigger interval such as ``"60 minutes"``, it runs until stopped. Each checkpoint is stored in its table's
directory so that the two are retained, copied and moved together.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.functions.csv_fields import CsvDialect
from wardhouse.maintenance.recovery import describe_history
from wardhouse.maintenance.visits import merge_landed_rows, open_visits
from wardhouse.plans.landing import BulkLoad
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.deliveries import DeliveryFolder
from wardhouse.sources.streams import read_stream
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.sources.versioned import VersionedTable
from wardhouse.streaming import labs, landing, visit_feed
from wardhouse.streaming.runner import run_periodically
from wardhouse.streaming.unbilled import GRACE_DAYS, UnbilledVisitMonitor


def _checkpoint_path(table: VersionedTable) -> str:
    return f"{table.path}/_checkpoint"


def load_files(
    spark: SparkSession,
    delivery_dir: str,
    data_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Load each new CSV file into its landing table exactly once, and return a report of all loads so far."""
    loader = BulkLoad(spark, data_dir, CsvDialect(delimiter))
    deliveries = DeliveryFolder(spark, delivery_dir)
    checkpoint_dir = _checkpoint_path(loader.history)
    landing.load_arriving_files(
        deliveries, loader, checkpoint_dir, every, files_per_batch
    ).awaitTermination()
    return loader.report()


def follow_delivered_lines(
    spark: SparkSession, inbox_dir: str, data_dir: str, every: str | None = None
) -> DataFrame:
    """Load files delivered as numbered lines into the landing tables exactly once, and report all loads so far."""
    loader = BulkLoad(spark, data_dir)
    lines_df = read_stream(spark, inbox_dir, "source_lines")
    landing.load_line_stream(
        lines_df, loader, f"{_checkpoint_path(loader.history)}_lines", every
    ).awaitTermination()
    return loader.report()


def follow_landed_visits(
    spark: SparkSession, data_dir: str, every: str = "60 minutes"
) -> DataFrame:
    """Periodically merge new rows from the visit landing table into the silver visits table until stopped."""
    visits_table = open_visits(Warehouse(spark, data_dir))
    loader = BulkLoad(spark, data_dir)
    run_periodically(
        spark, lambda: merge_landed_rows(visits_table, loader), every
    ).awaitTermination()
    return describe_history(visits_table)


def follow_visit_feed(
    spark: SparkSession, inbox_dir: str, data_dir: str, every: str | None = None
) -> DataFrame:
    """Merge the visit feed into the silver visits table, which is initialized from the staged visits."""
    visits_table = open_visits(Warehouse(spark, data_dir))
    feed_df = read_stream(spark, inbox_dir, "appointment_feed")
    visit_feed.merge_visit_stream(
        feed_df, visits_table, _checkpoint_path(visits_table), every
    ).awaitTermination()
    return describe_history(visits_table)


def follow_visit_inserts(
    spark: SparkSession, inbox_dir: str, data_dir: str, every: str | None = None
) -> DataFrame:
    """Standardise the visit feed's inserts and append them to the ``visit_inserts`` table."""
    inserts_table = get_versioned_table(spark, data_dir, "visit_inserts")
    feed_df = read_stream(spark, inbox_dir, "appointment_feed")
    visit_feed.standardise_visit_stream(
        feed_df, inserts_table, _checkpoint_path(inserts_table), every
    ).awaitTermination()
    return describe_history(inserts_table)


def follow_feed_quality(
    spark: SparkSession, inbox_dir: str, data_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly counts of the visit feed's data quality issues in the ``feed_quality`` table."""
    quality_table = get_versioned_table(spark, data_dir, "feed_quality")
    feed_df = read_stream(spark, inbox_dir, "appointment_feed")
    visit_feed.monitor_feed_quality(
        feed_df, quality_table, _checkpoint_path(quality_table), every
    ).awaitTermination()
    return describe_history(quality_table)


def follow_lab_counts(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    every: str | None = None,
    late_after_days: int = labs.LATE_AFTER_DAYS,
) -> DataFrame:
    """Maintain lab test counts by day and department in the ``daily_lab_counts`` table."""
    counts_table, seen_table = (
        get_versioned_table(spark, data_dir, name)
        for name in ("daily_lab_counts", "seen_labs")
    )
    labs_df = read_stream(spark, inbox_dir, "lab_results")
    labs.count_daily_labs(
        labs_df,
        counts_table,
        seen_table,
        _checkpoint_path(counts_table),
        every,
        late_after_days,
    ).awaitTermination()
    return describe_history(counts_table)


def follow_lab_alerts(
    spark: SparkSession, inbox_dir: str, data_dir: str, every: str | None = None
) -> DataFrame:
    """Append an alert to the ``lab_alerts`` table for each lab test that becomes abnormal."""
    alerts_table = get_versioned_table(spark, data_dir, "lab_alerts")
    access_df = read_table(spark, data_dir, "doctor_patient_access")
    labs_df = read_stream(spark, inbox_dir, "lab_results")
    labs.alert_abnormal_labs(
        labs_df, access_df, alerts_table, _checkpoint_path(alerts_table), every
    ).awaitTermination()
    return describe_history(alerts_table)


def follow_unbilled_visits(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Append completed visits that were not billed within the grace period to the ``unbilled_visits`` table."""
    events_table, unbilled_table = (
        get_versioned_table(spark, data_dir, name)
        for name in ("billing_events", "unbilled_visits")
    )
    visits_df, bills_df = (
        read_stream(spark, inbox_dir, name) for name in ("appointments", "billing")
    )
    UnbilledVisitMonitor(events_table, unbilled_table, grace_days).start(
        visits_df, bills_df, _checkpoint_path(unbilled_table), every
    ).awaitTermination()
    return describe_history(unbilled_table)
