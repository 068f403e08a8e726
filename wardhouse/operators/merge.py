"""DELETE and MERGE as pure DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import drop_null_keys, union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.sieve import split_by_keys

# Source positions of the change that inserted a row and the change that last updated it.
INSERTED_BY = "_inserted_by"
UPDATED_BY = "_updated_by"
MERGE_POSITION_COLUMNS = (INSERTED_BY, UPDATED_BY)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching ``condition``. As in SQL, a row is kept if the condition evaluates to null."""
    return df.filter(~condition.eqNullSafe(True))


def drop_superseded(
    df: DataFrame, updates: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Drop rows whose key has a later version in ``updates``. A null version is treated as the earliest."""
    latest_versions = updates.groupBy(key).agg(F.max(version_col).alias("_latest"))
    is_current = F.isnull("_latest") | (F.col(version_col) >= F.col("_latest"))
    candidates, unaffected = split_by_keys(df, updates.select(key))
    return (
        lookup_join(candidates, latest_versions, [key])
        .filter(is_current)
        .select(df.columns)
        .unionByName(unaffected)
    )


def with_superseding_version(
    df: DataFrame, updates: DataFrame, key: str, version_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col`` with the next version of each row's key in ``updates``, or null if there is none."""
    versions = updates.groupBy(key).agg(F.collect_set(version_col).alias("_editions"))
    later_versions = F.filter(
        "_editions",
        lambda version: F.coalesce(version > F.col(version_col), F.lit(True)),
    )
    candidates, unaffected = split_by_keys(df, updates.select(key))
    annotated = lookup_join(candidates, versions, [key]).select(
        *df.columns, F.array_min(later_versions).alias(out_col)
    )
    return union_all([annotated, unaffected])


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    order_by: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target`` as if its rows were applied sequentially in ``order_by`` order.

    A source row sets ``update_columns`` on all target rows with its key. If none match, it is inserted
    with null for any missing columns. A row with a null key never matches and is always inserted.

    Only the first and last source rows per key matter, so the source is aggregated to those before the
    join. Their positions are recorded in ``MERGE_POSITION_COLUMNS``. Store these columns with the target
    so that later merges give the same result regardless of batch boundaries or late-arriving data.
    """
    source = source.withColumns(
        dict.fromkeys(MERGE_POSITION_COLUMNS, F.struct(*order_by))
    )
    if INSERTED_BY not in target.columns:
        null_position = F.lit(None).cast(
            source.schema[INSERTED_BY].dataType.simpleString()
        )
        target = target.withColumns(
            dict.fromkeys(MERGE_POSITION_COLUMNS, null_position)
        )

    update_fields = [UPDATED_BY, *update_columns]
    insert_fields = [
        name
        for name in target.columns
        if name in source.columns and name not in (key, *update_fields)
    ]
    changes = (
        drop_null_keys(source, [key])
        .groupBy(key)
        .agg(
            F.min_by(F.struct(*insert_fields), INSERTED_BY).alias("_first"),
            F.max_by(F.struct(*update_fields), UPDATED_BY).alias("_last"),
        )
    )

    first_change = F.col("_first")
    last_change = F.col("_last")
    is_earlier = first_change[INSERTED_BY] < F.col(INSERTED_BY)
    is_later = F.coalesce(
        last_change[UPDATED_BY] > F.col(UPDATED_BY), last_change.isNotNull()
    )
    updated = lookup_join(target, changes, [key]).withColumns(
        {
            name: F.when(is_earlier, first_change[name]).otherwise(F.col(name))
            for name in insert_fields
        }
        | {
            name: F.when(is_later, last_change[name]).otherwise(F.col(name))
            for name in update_fields
        }
    )
    inserted = changes.join(target.select(key).distinct(), key, "left_anti").select(
        key, "_first.*", "_last.*"
    )
    null_key_rows = source.filter(F.isnull(key)).select(inserted.columns)
    return union_all([updated.select(target.columns), inserted, null_key_rows])
