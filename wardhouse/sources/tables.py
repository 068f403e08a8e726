"""Look up tables by name in a data directory.

A table is either ``<name>/``, a versioned table managed by this library, or ``<name>.parquet``, a
plain Parquet file or directory delivered by an external system.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.schemas import TABLE_SCHEMAS
from wardhouse.sources.versioned import VersionedTable


def get_versioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    """Return a handle to the named versioned table, which may not exist yet."""
    return VersionedTable(spark, f"{data_dir}/{name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's current rows, using its declared schema if it has one."""
    table = get_versioned_table(spark, data_dir, name)
    if table.exists():
        return table.read()
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")
