"""Test helpers for building inputs, collecting results and simulating job crashes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.plans.warehouse import BuildFailedError
from wardhouse.sources.filesystem import Folder
from wardhouse.sources.schemas import TABLE_SCHEMAS

LOADED_AT = datetime(2024, 6, 1, 2)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _create_raw_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    timestamped_records = [
        {"_load_timestamp": LOADED_AT, **record} for record in records
    ]
    return pa.Table.from_pylist(
        timestamped_records, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def create_raw_df(spark: SparkSession, table_name: str, *records: Mapping) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Omitted columns default to null, except ``_load_timestamp``."""
    return spark.createDataFrame(
        _create_raw_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_to_inbox(inbox: Path, table_name: str, *records: Mapping) -> Path:
    """Write raw records to a new Parquet file in the table's inbox directory."""
    table_dir = inbox / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_create_raw_table(table_name, records), path)
    return path


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in df.toArrow().to_pylist()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def apply_to_values(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    return dict(
        collect_tuples(
            create_df(spark, f"value {data_type}", zip(values)).select(
                "value", column_fn("value").alias("result")
            )
        )
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the total size in bytes of the shuffle files it writes."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    initial_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    # Spark can delete a completed shuffle's files at any time, so poll them while the job runs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(job)
        while not wait([future], timeout=0.05).done:
            observed_sizes |= get_shuffle_file_sizes()
    future.result()
    return sum(
        size
        for path, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if path not in initial_sizes
    )


def count_writes_by_source(job: Callable[[], object]) -> Counter:
    """Run a job and count the Parquet writes that read from each source directory, keyed by directory name."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        job()
    sources_per_write = [
        {Path(path).parent.name for path in call.args[0]._df.inputFiles()}
        for call in write_spy.call_args_list
    ]
    return Counter(name for names in sources_per_write for name in names)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(table_name: str, *, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or after) a commit to the table, and assert that the enclosed job fails."""
    original_create_text = Folder.create_text

    def commit_or_crash(folder: Folder, name: str, text: str) -> None:
        is_target_table = Path(folder.path).name == table_name
        if after or not is_target_table:
            original_create_text(folder, name, text)
        if is_target_table:
            raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(Folder, "create_text", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, BuildFailedError, StreamingQueryException),
            match=f"(stopped at|failed:) {table_name}",
        ):
            yield
