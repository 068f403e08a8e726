"""Per-group top-N, deduplication and ranking that avoid sending a skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName
from wardhouse.operators.joins import lookup_join


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark optimises a row number with a constant bound into a partial window group limit: each input task
    keeps its own top rows per group before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the first row per key. Deterministic only if ``order_by`` breaks all relevant ties."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def rank_by_count(
    df: DataFrame, group_col: str, count_col: str, rank_col: str
) -> DataFrame:
    """Rank rows within each group by descending count. Ties share a rank, and null forms its own group.

    The window runs over distinct counts rather than rows. Counts that sum to n have at most sqrt(2n)
    distinct values, so the window stays small even for a heavily skewed group. ``df`` is read twice.
    """
    keyed = df.withColumn("_group", F.struct(group_col))
    preceding = (
        Window.partitionBy("_group")
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.coalesce(F.sum("_rows").over(preceding), F.lit(0)) + 1
    histogram = keyed.groupBy("_group", count_col).agg(F.count("*").alias("_rows"))
    ranks = histogram.select("_group", count_col, rank.cast("int").alias(rank_col))
    return lookup_join(keyed, ranks, [count_col, "_group"]).select(
        *df.columns, rank_col
    )
