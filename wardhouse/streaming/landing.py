"""Streaming ingestion of CSV files into the landing tables.

The bulk load skips files that it has already loaded, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardhouse.plans.landing import BulkLoad
from wardhouse.sources.deliveries import DeliveryFolder
from wardhouse.streaming.runner import MicroBatch, for_each_batch


def load_line_stream(
    lines: DataFrame,
    loader: BulkLoad,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of numbered lines. All lines of a file must arrive in the same batch."""
    return for_each_batch(
        lines, lambda batch: loader.load(batch.rows), checkpoint, trigger_interval
    )


def load_arriving_files(
    deliveries: DeliveryFolder,
    loader: BulkLoad,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally load new CSV files from a delivery folder, without rereading files from earlier batches."""

    def load_batch(batch: MicroBatch) -> None:
        loader.load_files(deliveries, [row.path for row in batch.rows.collect()])

    return for_each_batch(
        deliveries.stream(files_per_batch), load_batch, checkpoint, trigger_interval
    )
