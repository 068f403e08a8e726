"""Joins whose left side may have skewed keys.

None of these joins use a broadcast hint. Spark broadcasts a side only when its estimated or measured
size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that skewed keys in ``df``, including null, can be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and the next operator does not rely on the join's partitioning. An aggregation on the join key, before
    or after the join, shares that shuffle and forces a hot key into one task. Adding a hash of the key
    to the join keys gives the join its own shuffle without changing the result. The hash comes first
    because it sorts faster than ids with a common prefix.
    """
    key_hash = F.xxhash64(F.col(keys[0]).cast("string"))
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join to ``keys_df`` on all of its columns. Null keys never match."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
        df.columns
    )


def join_ignoring_case(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    how: str = "left",
) -> DataFrame:
    """Equi-join on two string columns, compared in upper case."""
    normalised_left = left.withColumn("_folded", F.upper(left_column))
    normalised_right = right.withColumn("_folded", F.upper(right_column))
    return normalised_left.join(normalised_right, "_folded", how).drop("_folded")
