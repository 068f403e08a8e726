"""Streaming jobs for the visit change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.dates import hour_start
from wardhouse.functions.parsing import safe_date
from wardhouse.maintenance.visits import extract_feed_inserts, merge_inserts
from wardhouse.quality.suites import VISIT_STATUSES
from wardhouse.sources.versioned import Version, VersionedTable
from wardhouse.streaming.runner import MicroBatch, append_idempotent, for_each_batch

# Commit metadata key for the visit table's cumulative count of consumed feed rows.
_FEED_ROWS = "feed_rows"


def merge_visit_stream(
    feed: DataFrame,
    visits_table: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the silver visit table as one version, skipping empty and replayed batches."""

    def merge_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(visits_table) and (batch_row_count := batch.rows.count()):
            consumed_count = (
                visits_table.current().marks.get(_FEED_ROWS, 0) + batch_row_count
            )
            merge_inserts(
                visits_table,
                extract_feed_inserts(batch.rows),
                marks={**batch.marks, _FEED_ROWS: consumed_count},
            )

    return for_each_batch(feed, merge_batch, checkpoint, trigger_interval)


def summarise_merge_progress(
    visits_table: VersionedTable, start_version: Version, end_version: Version
) -> DataFrame:
    """Return a one-row summary of the feed rows consumed between two versions and of the resulting table."""
    consumed_count = end_version.marks.get(_FEED_ROWS, 0) - start_version.marks.get(
        _FEED_ROWS, 0
    )
    start_snapshot = visits_table.read(start_version).select(F.lit(-1).alias("weight"))
    end_snapshot = visits_table.read(end_version).select(
        F.lit(1).alias("weight"), "is_completed", "loaded_at"
    )
    return end_snapshot.unionByName(start_snapshot, allowMissingColumns=True).agg(
        F.lit(consumed_count).cast("bigint").alias("feed_rows"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("inserted_rows"),
        F.count_if(F.col("weight") > 0).alias("target_rows"),
        F.count_if("is_completed").alias("completed_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def standardise_visit_stream(
    feed: DataFrame,
    inserts_table: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the feed's inserts, typed and standardised, to a table for downstream consumers."""
    return for_each_batch(
        extract_feed_inserts(feed),
        lambda batch: append_idempotent(inserts_table, batch.rows, batch),
        checkpoint,
        trigger_interval,
    )


def hourly_feed_quality(feed: DataFrame) -> DataFrame:
    """Count feed rows and inserts with a missing id, unknown status or invalid date, per load hour."""
    is_insert = F.col("change_action") == "INSERT"
    missing_id = F.isnull("visit_id") | F.isnull("patient_id") | F.isnull("doctor_id")
    bad_status = ~F.col("status").isin(*VISIT_STATUSES)
    bad_date = safe_date("visit_date").isNull()
    return feed.groupBy(hour_start("_load_timestamp").alias("load_hour")).agg(
        F.count("*").alias("feed_rows"),
        F.count_if(is_insert).alias("insert_rows"),
        F.count_if(is_insert & missing_id).alias("missing_ids"),
        F.count_if(is_insert & bad_status).alias("bad_statuses"),
        F.count_if(is_insert & bad_date).alias("bad_dates"),
        F.count_if(is_insert & (missing_id | bad_status | bad_date)).alias(
            "failing_rows"
        ),
    )


def monitor_feed_quality(
    feed: DataFrame,
    quality_table: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly data quality counts in ``quality_table``.

    No watermark is used, because late rows must not be dropped. The state is one row per hour
    regardless of feed volume, so each batch overwrites the table with the complete result.
    """
    return for_each_batch(
        hourly_feed_quality(feed),
        lambda batch: quality_table.replace(batch.rows),
        checkpoint,
        trigger_interval,
        "complete",
    )
