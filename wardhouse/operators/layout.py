"""Partitioning and sorting for well-sized output files and statistics-based data skipping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` into evenly sized partitions, one per output file.

    The input partition id acts as a salt, so a heavily skewed value is split across many files
    instead of going through one task, even if its rows are identical.
    """
    salted = df.withColumn("_slice", F.spark_partition_id())
    return (
        salted.repartitionByRange(*columns, "_slice")
        .drop("_slice")
        .sortWithinPartitions(*columns)
    )


def cluster_and_recompute(
    df: DataFrame, columns: Sequence[str], derived: Mapping[str, Column]
) -> DataFrame:
    """Cluster like ``cluster_by_range``, recomputing the ``derived`` columns instead of shuffling them.

    Values that differ from their expression's result are still shuffled, so the data is unchanged.
    """
    overrides = {
        name: F.when(~expr.eqNullSafe(F.col(name)), F.struct(name))
        for name, expr in derived.items()
    }
    restored = {
        name: F.when(F.isnull(name), expr).otherwise(F.col(name)[name])
        for name, expr in derived.items()
    }
    return cluster_by_range(df.withColumns(overrides), columns).withColumns(restored)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance into a partition count that suits the data size.

    A selective filter on a large scan would otherwise produce one small file per scan task.
    """
    return df.hint("rebalance")
