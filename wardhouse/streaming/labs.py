"""Streaming jobs for raw lab results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.aggregates import total
from wardhouse.functions.dates import date_literal
from wardhouse.operators.frames import drop_null_keys, union_all
from wardhouse.operators.joins import lookup_join, filter_by_keys
from wardhouse.plans.staging import stg_lab_results
from wardhouse.sources.scratch import ScratchFolder
from wardhouse.sources.versioned import VersionedTable
from wardhouse.streaming.runner import (
    MicroBatch,
    append_idempotent,
    for_each_batch,
    replace_idempotent,
)

# A result is late if it is loaded more than this many days after its test date.
LATE_AFTER_DAYS = 7

_DAILY_GROUP_KEYS = ["test_date", "department"]
_ALERT_DETAIL_COLUMNS = ("patient_id", "test_name", "result_value", "reviewed_by")


def count_daily_labs(
    labs: DataFrame,
    counts_table: VersionedTable,
    state_table: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Maintain distinct test counts per day and department in ``counts_table``, counting late rows separately.

    A watermark would drop the late rows, and a single result dated years ahead would close every open
    window. Instead, ``state_table`` deduplicates the on-time tests in open daily windows, recording the
    batches in which each was first seen and first abnormal. Results must arrive in load order: a window
    closes, and its state is evicted, once an entire batch is past its lateness threshold.
    """
    oldest_on_time = F.date_sub(F.col("loaded_at").cast("date"), late_after_days).alias(
        "oldest_on_time"
    )
    dated_results = drop_null_keys(stg_lab_results(labs), ["test_date"])
    results = dated_results.select(
        *_DAILY_GROUP_KEYS, "lab_id", "is_abnormal", oldest_on_time
    )
    is_late = F.col("test_date") < F.col("oldest_on_time")

    def update_counts(batch: MicroBatch) -> None:
        if not batch.is_new_to(counts_table):
            return
        earliest_open_date = (
            batch.rows.agg(F.min("oldest_on_time")).first()[0] or date.min
        )
        batch_id_columns = {
            "seen_in": F.lit(batch.number),
            "abnormal_in": F.when(F.col("is_abnormal"), batch.number),
        }
        retained_state = (
            [
                state_table.read().filter(
                    F.col("test_date") >= date_literal(earliest_open_date)
                )
            ]
            if state_table.exists()
            else []
        )
        grouped_tests = union_all(
            [batch.rows.filter(~is_late).withColumns(batch_id_columns), *retained_state]
        ).groupBy(*_DAILY_GROUP_KEYS, "lab_id")
        replace_idempotent(
            state_table,
            grouped_tests.agg(*[F.min(name).alias(name) for name in batch_id_columns]),
            batch,
        )

        is_new_flags = [
            (F.col(name) == batch.number).cast("bigint") for name in batch_id_columns
        ]
        test_increments = state_table.read().select(
            *_DAILY_GROUP_KEYS,
            is_new_flags[0].alias("tests"),
            is_new_flags[1].alias("abnormal_tests")
        )
        late_increments = batch.rows.filter(is_late).select(
            *_DAILY_GROUP_KEYS, F.lit(1).alias("late_rows")
        )
        combined_counts = union_all(
            [
                test_increments,
                late_increments,
                *([counts_table.read()] if counts_table.exists() else []),
            ]
        )
        sums = [
            total(name).alias(name) for name in ("tests", "abnormal_tests", "late_rows")
        ]
        counts_table.replace(
            combined_counts.groupBy(_DAILY_GROUP_KEYS).agg(*sums), marks=batch.marks
        )

    return for_each_batch(results, update_counts, checkpoint, trigger_interval)


def alert_abnormal_labs(
    labs: DataFrame,
    access: DataFrame,
    alerts_table: VersionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each test's first abnormal result, flagging whether its reviewer has patient access.

    Duplicates must be suppressed however late they arrive, so the state store retains every alerted test.
    Each batch costs one state lookup per result instead of a scan of all earlier alerts.
    """
    # In a stream, current_timestamp() is the batch timestamp, which Spark checkpoints and reuses on replay.
    abnormal_results = (
        stg_lab_results(labs)
        .filter("is_abnormal")
        .withColumn("batch_time", F.current_timestamp())
    )
    nulls_last_keys = [
        sort_key
        for name in _ALERT_DETAIL_COLUMNS
        for sort_key in (F.isnull(name), name)
    ]
    abnormal_tests = abnormal_results.groupBy("lab_id").agg(
        F.min(F.struct("loaded_at", *nulls_last_keys)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    join_keys = ["patient_id", "reviewed_by"]
    reviewer_access = access.withColumnRenamed("doctor_id", "reviewed_by")

    def write_alerts(batch: MicroBatch) -> None:
        # Stateful streaming disables adaptive query execution, so run the joins outside its session to handle skew.
        with ScratchFolder(alerts_table.spark, "alerts") as scratch:
            new_alerts = scratch.keep(
                batch.rows.filter("is_new").select("lab_id", "first.*"), "new"
            )
            grants = (
                filter_by_keys(reviewer_access, new_alerts.select(join_keys))
                .distinct()
                .withColumn("granted", F.lit(True))
            )
            has_access = F.isnotnull("granted").alias("reviewer_has_access")
            enriched_alerts = lookup_join(new_alerts, grants, join_keys).select(
                "lab_id", *_ALERT_DETAIL_COLUMNS, has_access, "loaded_at"
            )
            append_idempotent(alerts_table, enriched_alerts, batch)

    return for_each_batch(
        abnormal_tests, write_alerts, checkpoint, trigger_interval, "update"
    )
