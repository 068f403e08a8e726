"""Helpers for exactly-once micro-batch writes to versioned tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse.sources.filesystem import Folder
from wardhouse.sources.scratch import ScratchFolder
from wardhouse.sources.versioned import CommitMetadata, VersionedTable

# Commit metadata keys for the stream that writes to a table and its last committed batch.
_STREAM_ID = "stream_id"
_LAST_BATCH = "last_batch"


class CheckpointMismatchError(RuntimeError):
    """The table was written using another checkpoint, so this stream cannot tell which rows are committed."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays if the job stops before its progress is checkpointed.

    Committing the ``marks`` metadata together with the rows lets a table distinguish replays from new data.
    """

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def marks(self) -> CommitMetadata:
        return {_STREAM_ID: self.stream_id, _LAST_BATCH: self.number}

    def is_new_to(self, table: VersionedTable) -> bool:
        metadata = table.current().marks
        if metadata.get(_STREAM_ID, self.stream_id) != self.stream_id:
            raise CheckpointMismatchError(
                f"{table.path} was fed by another stream, or this one's checkpoint has been reset"
            )
        return metadata.get(_LAST_BATCH, -1) < self.number


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    checkpoint: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start calling ``batch_handler`` per batch, every ``trigger_interval`` or, if unset, on available data only."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it survives restarts and moves, but not a checkpoint reset.
        stream_id = json.loads(
            Folder(batch_df.sparkSession, checkpoint).read_text("metadata")
        )["id"]
        batch_handler(MicroBatch(batch_df, batch_id, stream_id))

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_idempotent(table: VersionedTable, df: DataFrame, batch: MicroBatch) -> None:
    """Append rows derived from a batch, unless that batch is already committed to the table."""
    _commit_idempotent(table, table.append, df, batch)


def replace_idempotent(table: VersionedTable, df: DataFrame, batch: MicroBatch) -> None:
    """Overwrite a table with rows derived from a batch, unless that batch is already committed to it."""
    _commit_idempotent(table, table.replace, df, batch)


def _commit_idempotent(
    table: VersionedTable,
    commit: Callable[..., object],
    df: DataFrame,
    batch: MicroBatch,
) -> None:
    if batch.is_new_to(table):
        commit(df, marks=batch.marks)
    else:
        # Force evaluation: Spark commits a batch's state only after all its rows have been computed.
        batch.rows.write.format("noop").mode("append").save()


def run_periodically(
    spark: SparkSession, job: Callable[[], object], trigger_interval: str
) -> StreamingQuery:
    """Run a job immediately, then at an interval such as ``"60 minutes"``. The job must track its own progress."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return for_each_batch(
        ticks, lambda _: job(), ScratchFolder(spark, "ticks").path, trigger_interval
    )
