"""Temporal operators: next event dates, point-in-time joins and SCD type 2 history.

Every window here runs over one row per key and date, so its size is bounded by the calendar and not
by how many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import date_literal
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import materialize

OPEN_END_DATE = date(9999, 12, 31)

# A binary tree of this height has a leaf for every day of the years 1 to 9999.
_TREE_HEIGHT = 22


def with_next_event_date(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the first strictly later event date for the row's key, or null if there is none.

    ``df`` must be a subset of ``events``.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    next_dates = (
        events.select(*keys, date_col).distinct().withColumn(output_col, next_date)
    )
    return lookup_join(df, next_dates, [*keys, date_col])


def build_scd2_history(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD type 2 history from one snapshot per key and date, adding ``expiry_date`` and ``is_current``.

    A snapshot starts a new version if it is the key's first, or differs from the previous one in a
    tracked column. Unchanged snapshots are kept with a null ``expiry_date``, because a late-arriving
    change may fall between them and their predecessor and turn them into new versions.
    """
    state = F.struct(*tracked_cols)
    is_new_version = ~state.eqNullSafe(
        F.lag(state).over(Window.partitionBy(key).orderBy(date_col))
    )
    later_rows_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(date_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.withColumn("_opens", is_new_version)
        .withColumn(
            "_next_start",
            F.min(F.when(F.col("_opens"), F.col(date_col))).over(later_rows_window),
        )
        .withColumns(
            {
                "expiry_date": F.when(
                    F.col("_opens"),
                    F.coalesce(
                        F.date_sub("_next_start", 1), date_literal(OPEN_END_DATE)
                    ),
                ),
                "is_current": F.col("_opens") & F.col("_next_start").isNull(),
            }
        )
        .drop("_opens", "_next_start")
    )


def point_in_time_join(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    max_array_size: int = 32,
) -> DataFrame:
    """Add to each event the minimum ``choice`` among its key's periods that contain its date, or null.

    ``periods`` has the columns ``key``, ``first_day``, ``last_day`` (inclusive; null if open-ended) and
    ``choice``. Periods may overlap in any way; no event is dropped or duplicated.

    Events are never joined to every period of their key. A key with at most ``max_array_size``
    periods has them collected into one small array. For a longer history, the result is precomputed
    for each date that has events. Either way, an event then joins at most one row.
    """
    periods = (
        periods.withColumn(
            "last_day", F.coalesce("last_day", date_literal(OPEN_END_DATE))
        )
        .filter(F.col("first_day") <= F.col("last_day"))
        .select(key, "first_day", "last_day", "choice")
    )
    flagged_keys = periods.groupBy(key).agg(
        (F.count("*") > max_array_size).alias("_is_long")
    )
    long_keys = materialize(flagged_keys.filter("_is_long"), "long-histories")

    period = F.struct("first_day", "last_day", "choice")
    short_histories = (
        periods.join(long_keys, key, "left_anti")
        .groupBy(key)
        .agg(F.collect_list(period).alias("_periods"))
    )
    lookup_dates = (
        events.join(long_keys, key, "left_semi")
        .select(key, F.col(date_col).alias("_slot"))
        .distinct()
    )
    long_histories = _get_min_choice_per_day(
        lookup_dates, periods.join(long_keys, key, "left_semi"), key
    ).withColumns({"first_day": F.col("_slot"), "last_day": F.col("_slot")})
    sentinel_date = date_literal(OPEN_END_DATE)
    candidates = short_histories.withColumn("_slot", sentinel_date).unionByName(
        long_histories.select(key, "_slot", F.array(period).alias("_periods"))
    )

    join_date = F.when(F.col("_is_long"), F.col(date_col)).otherwise(sentinel_date)
    keyed_events = events.join(long_keys, key, "left").withColumn("_slot", join_date)
    valid_periods = F.filter(
        "_periods", lambda p: F.col(date_col).between(p["first_day"], p["last_day"])
    )
    return keyed_events.join(candidates, [key, "_slot"], "left").select(
        *events.columns, F.array_min(valid_periods["choice"]).alias("choice")
    )


def _get_min_choice_per_day(
    dates: DataFrame, periods: DataFrame, key: str
) -> DataFrame:
    """Return the minimum ``choice`` valid on each ``_slot`` date, using a segment tree over the calendar.

    Each period is decomposed into at most two nodes per level, and each date probes the nodes on the
    path from its leaf to the root. The cost is O((dates + periods) * tree height).
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_TREE_HEIGHT))).alias("_level")
    low = _ancestor_index(_leaf_index("first_day") - 1) + 1
    high = _ancestor_index(_leaf_index("last_day") + 1) - 1
    boundary_nodes = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 0, high))
    nodes = (
        periods.select("*", levels)
        .filter(low <= high)
        .select(
            key, "choice", F.explode(F.array_compact(boundary_nodes)).alias("_node")
        )
        .groupBy(key, "_node")
        .agg(F.min("choice").alias("choice"))
    )
    probes = dates.select("*", levels).select(
        key, "_slot", _ancestor_index(_leaf_index("_slot")).alias("_node")
    )
    matched_nodes = lookup_join(probes, nodes, [key, "_node"], "inner")
    return matched_nodes.groupBy(key, "_slot").agg(F.min("choice").alias("choice"))


def _leaf_index(date_col: str) -> Column:
    return F.datediff(date_col, date_literal(date.min)) + (1 << _TREE_HEIGHT)


def _ancestor_index(leaf: Column) -> Column:
    return F.call_function("shiftright", leaf, F.col("_level"))
