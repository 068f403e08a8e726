"""Weighted rows: duplicates represented as a single row with a count.

Joining n rows to m duplicate matches produces n * m rows. When only aggregates are needed, tracking
the duplicates as a weight keeps the work at n + m.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import materialise_unless_broadcastable

_WEIGHT_COLUMN = "_copies"


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Assign every row a weight of 1."""
    return df.withColumn(_WEIGHT_COLUMN, F.lit(1).cast("bigint"))


def is_weighted(df: DataFrame) -> bool:
    """Return whether the DataFrame has a weight column."""
    return _WEIGHT_COLUMN in df.columns


def get_row_weight(df: DataFrame) -> Column:
    """Return the weight column, or 1 if ``df`` is unweighted. Sum this instead of counting rows."""
    return (
        F.col(_WEIGHT_COLUMN)
        if _WEIGHT_COLUMN in df.columns
        else F.lit(1).cast("bigint")
    )


def select_weighted(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select columns, preserving the weight column if present."""
    return (
        df.select(*columns, _WEIGHT_COLUMN)
        if _WEIGHT_COLUMN in df.columns
        else df.select(*columns)
    )


def join_weighted(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to ``lookup``. If ``df`` is weighted, duplicate matches multiply weights instead of adding rows.

    If ``lookup`` has only key columns, only its duplicates affect the result, so only those are
    joined. They are usually few enough to broadcast, which avoids shuffling ``df``.
    """
    has_only_keys = set(lookup.columns) == set(keys)
    if _WEIGHT_COLUMN not in df.columns and not has_only_keys:
        return lookup_join(df, lookup, keys)
    lookup_counts = lookup.groupBy(lookup.columns).agg(F.count("*").alias("_partners"))
    if has_only_keys:
        lookup_counts = materialise_unless_broadcastable(
            lookup_counts.filter(F.col("_partners") > 1), "repeats"
        )

    joined = lookup_join(df, lookup_counts, keys)
    fanout = F.coalesce("_partners", F.lit(1))
    if _WEIGHT_COLUMN in df.columns:
        return joined.withColumn(_WEIGHT_COLUMN, F.col(_WEIGHT_COLUMN) * fanout).drop(
            "_partners"
        )
    return joined.withColumn(
        "_partners", F.explode(F.array_repeat(F.lit(True), fanout.cast("int")))
    ).drop("_partners")
