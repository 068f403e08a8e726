"""Utilities for running Arrow UDFs in bounded memory and checkpointing the steps of long jobs."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wardhouse
from wardhouse.sources.scratch import ScratchFolder

# Target bytes of text per compute call. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers and use small Arrow batches unless configured otherwise.

    A task holds several copies of a batch off-heap, and the default batch limit is 64 MB.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, None) or "12m")
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this library to the executors via the shared scratch folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(wardhouse.__file__).parent
    with _ship_lock:
        # If the library was loaded from an archive, spark-submit has already shipped it.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        scratch = ScratchFolder(spark, "package")
        scratch.create_bytes("wardhouse-code.zip", buffer.getvalue())
        sc.addPyFile(f"{scratch.path}/wardhouse-code.zip")
        _shipped_app_ids.add(sc.applicationId)


def write_step(scratch: ScratchFolder, rows: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``rows`` to the shared scratch folder and let Spark clean up the upstream shuffle files.

    Later steps read from the checkpoint, so losing an executor only recomputes part of one step, and
    the cluster's disks hold shuffle data for one step at a time.
    """
    conf = scratch.spark.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.keep(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    inputs: list[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``compute`` receives ``inputs`` as Arrow arrays and returns an array for each new column. If the
    first input is text, each call gets about ``slice_bytes`` of whole texts. Other columns never
    leave the JVM, so column pruning and predicate pushdown still apply to them.
    """
    prepare_workers(rows.sparkSession)
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes):
                columns = compute(*batch_slice.flatten())
                yield pa.StructArray.from_arrays(
                    [_as_array(columns[f.name], f.type) for f in fields], fields=fields
                )

    computed_col = F.arrow_udf(compute_slices, output_type)(F.struct(*inputs))
    # Use a generator so the UDF runs once, however many of its columns later filters and projections use.
    expanded_df = rows.select(
        F.struct("*").alias("_row"), F.inline(F.array(computed_col))
    )
    output_names = {name.lower() for name in output_type.names}
    passthrough_cols = [
        F.col("_row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in output_names
    ]
    return expanded_df.select(*passthrough_cols, *output_type.names)


def map_slices(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``with_computed_columns``, but ``compute`` maps all input columns to any number of replacement rows."""
    prepare_workers(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch.to_struct_array(), slice_bytes):
                columns = compute(*batch_slice.flatten())
                yield pa.record_batch(
                    [_as_array(columns[field.name], field.type) for field in fields],
                    schema=fields,
                )

    return rows.mapInArrow(compute_slices, schema)


def _iter_slices(batch: pa.StructArray, slice_bytes: int) -> Iterator[pa.StructArray]:
    first_col = batch.field(0)
    if pa.types.is_string(first_col.type) or pa.types.is_large_string(first_col.type):
        row_bytes = pc.binary_length(first_col).fill_null(0).to_numpy()
    else:
        row_bytes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // slice_bytes
    for start, count in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:], strict=True
    ):
        yield batch.slice(start, count)


def _as_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
