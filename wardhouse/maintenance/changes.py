"""Row-level table changes whose cost scales with the affected rows rather than the table size."""

from collections.abc import Callable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import filter_by_keys
from wardhouse.operators.layout import rebalance_partitions
from wardhouse.operators.merge import delete_where
from wardhouse.operators.sieve import split_by_keys
from wardhouse.sources.versioned import Version, VersionedTable

# Below this size, opening a file costs more than reading it.
SMALL_FILE_BYTES = 4 << 20

# Operations that move rows between files without changing the data.
_LAYOUT_OPERATIONS = ("compact", "recluster")


class ChangesUnavailableError(LookupError):
    """The changes between two versions are unavailable, so the consumer must fully reload the later version."""


def collect_file_names(df: DataFrame) -> list[str]:
    """Collect the distinct ``_file`` values. The result is bounded by the files Spark listed to plan the scan."""
    return [row["_file"] for row in df.select("_file").distinct().collect()]


def read_by_keys(table: VersionedTable, version: Version, keys: DataFrame) -> DataFrame:
    """Read the rows of a version whose key appears in the single-column DataFrame ``keys``.

    The key range is pushed down to the scan, so only that range is read if the table is sorted by the key.
    Within the range, only candidate matches are shuffled.
    """
    (key,) = keys.columns
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    rows_in_range = table.read(version).filter(
        F.col(key).between(F.lit(min_key), F.lit(max_key))
    )
    candidates, _ = split_by_keys(rows_in_range, keys)
    return filter_by_keys(candidates, keys)


def upsert_with_resolver(
    table: VersionedTable,
    updates: DataFrame,
    key: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> Version:
    """Upsert the result of applying ``resolve`` to the union of ``updates`` and existing rows with the same keys.

    If the table does not exist, it is created and clustered by the key.
    """
    base = table.current()
    if not base.number:
        return table.replace(resolve(updates), cluster_by=[key])
    existing = read_by_keys(table, base, updates.select(key)).select(updates.columns)
    return table.upsert(base, resolve(existing.unionByName(updates)), key)


def is_affected_by_upserts(version: Version) -> Column:
    """Match ``read_files`` rows written or replaced by an upsert. Every rewrite must include their files."""
    return F.isnotnull("_replaced_by") | F.substring_index("_file", "/", 1).isin(
        version.upserts
    )


def compact(table: VersionedTable, small_bytes: int = SMALL_FILE_BYTES) -> Version:
    """Merge upserts into the files whose rows they replace and compact small files, without changing the data."""
    base = table.current()
    files = collect_file_names(
        table.read_files(base).filter(
            is_affected_by_upserts(base) | (F.col("_file_size") < small_bytes)
        )
    )
    if len(files) < 2 and not base.upserts:
        return base
    df = table.read(base, files)
    return table.rewrite(
        base, files, df if base.cluster_by else rebalance_partitions(df), "compact"
    )


def delete_rows(
    table: VersionedTable, condition: Column, at: datetime | None = None
) -> Version:
    """Delete the rows matching ``condition`` in a single commit. Unaffected files are not rewritten."""
    base = table.current()
    stored_rows = table.read_files(base)
    files = collect_file_names(stored_rows.filter(F.isnull("_replaced_by") & condition))
    if not files:
        return base
    if base.upserts:
        files = sorted(
            {
                *files,
                *collect_file_names(stored_rows.filter(is_affected_by_upserts(base))),
            }
        )
    return table.rewrite(
        base, files, delete_where(table.read(base, files), condition), "delete", at
    )


def read_added_rows(
    table: VersionedTable, old: Version, new: Version
) -> DataFrame | None:
    """Return the rows added after ``old`` through ``new`` with their ``_added_by`` version, or None if there are none.

    Rows rolled back by a restore are excluded. Only the added parts are scanned.
    """
    added_by: dict[str, int] = {}
    reverted: set[str] = set()
    for previous, version in pairwise(
        [old, *map(table.version, range(old.number + 1, new.number + 1))]
    ):
        if version.operation in ("append", "replace"):
            added_by[version.parts[-1]] = version.number
        elif version.operation == "restore":
            reverted = reverted.union(previous.parts).difference(version.parts)
    dfs = [
        table.read(new, [part]).withColumn("_added_by", F.lit(added_by[part]))
        for part in added_by.keys() - reverted
    ]
    return union_all(dfs) if dfs else None


def read_upserted_rows(table: VersionedTable, old: Version, new: Version) -> DataFrame:
    """Return the rows upserted after ``old``, as of ``new``. Only the upsert files are scanned."""
    if old.number > new.number:
        raise ValueError(f"version {new.number} does not follow version {old.number}")
    if old.number + 1 < table.oldest_retained():
        raise ChangesUnavailableError(
            f"the changes since version {old.number} of {table.path} have expired"
        )
    upserts = []
    for version in map(table.version, range(old.number + 1, new.number + 1)):
        if version.operation == "upsert" and version.key == new.key:
            upserts.append(version.upserts[-1])
        elif version.operation not in _LAYOUT_OPERATIONS:
            raise ChangesUnavailableError(
                f"version {version.number} of {table.path} is no upsert: {version.operation}"
            )
    return table.read(
        Version(number=new.number, schema=new.schema, upserts=upserts, key=new.key)
    )
