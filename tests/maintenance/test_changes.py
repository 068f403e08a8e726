from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, collect_tuples
from wardhouse.maintenance import changes, recovery
from wardhouse.sources.versioned import VersionUnavailableError

SCHEMA = "id long, state string"


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour)


@pytest.fixture
def stored(spark, table):
    """Return a table with IDs 0 to 39, two rows per file, committed on 1 January."""
    table.replace(
        spark.range(40, numPartitions=20).withColumn("state", F.lit("old")),
        at=january(1),
    )
    return table


def count_retained_files(table):
    """Count the files from version 1 that the current version still references."""
    return len(table.files(table.version(1).parts) & table.files(table.current().parts))


def test_delete_rewrites_only_affected_files_and_is_idempotent(stored):
    delete_version = changes.delete_rows(stored, F.col("id") < 3)
    assert to_multiset(stored.read().select("id")) == to_multiset(zip(range(3, 40)))
    assert count_retained_files(stored) == 18
    assert changes.delete_rows(stored, F.col("id") < 3) == delete_version


def test_deleting_upserted_row_does_not_restore_original_row(spark, stored):
    stored.upsert(stored.current(), create_df(spark, SCHEMA, [(0, "new")]), "id")
    assert changes.delete_rows(stored, F.col("state") == "new").number == 3
    assert to_multiset(stored.read().select("id")) == to_multiset(zip(range(1, 40)))


def test_compaction_preserves_rows_and_change_history(spark, stored):
    first_upsert = stored.upsert(
        stored.current(), create_df(spark, SCHEMA, [(0, "a"), (50, "a")]), "id"
    )
    rows_before = to_multiset(stored.read())
    assert changes.compact(stored, small_bytes=0).upserts == []
    assert (to_multiset(stored.read()), count_retained_files(stored)) == (
        rows_before,
        19,
    )

    last_upsert = stored.upsert(
        stored.current(), create_df(spark, SCHEMA, [(0, "b")]), "id"
    )
    assert to_multiset(
        changes.read_upserted_rows(stored, stored.version(1), last_upsert)
    ) == to_multiset([(0, "b"), (50, "a")])
    assert to_multiset(
        changes.read_upserted_rows(stored, first_upsert, last_upsert)
    ) == to_multiset([(0, "b")])


def test_upsert_coalesces_small_partitions_into_one_file(stored):
    version = stored.upsert(
        stored.current(), stored.read().withColumn("state", F.lit("new")), "id"
    )
    assert len(stored.files(version.upserts)) == 1


def test_compaction_merges_small_files_and_skips_large_files(spark, stored):
    large_part = stored.append(
        spark.range(40, 5000, numPartitions=1).withColumn("state", F.lit("old"))
    ).parts[-1]
    compacted_version = changes.compact(stored, small_bytes=5000)
    assert (compacted_version.parts[0], len(stored.files(compacted_version.parts))) == (
        large_part,
        2,
    )
    assert to_multiset(stored.read().select("id")) == to_multiset(zip(range(5000)))
    assert changes.compact(stored, small_bytes=5000) == compacted_version


def test_read_by_keys_pushes_down_key_range_filter(spark, stored, capsys):
    version = stored.upsert(
        stored.current(), create_df(spark, SCHEMA, [(4, "new")]), "id"
    )
    matched_df = changes.read_by_keys(
        stored, version, create_df(spark, "id long", [(4,), (9,), (99,), (None,)])
    )
    assert to_multiset(matched_df) == to_multiset([(4, "new"), (9, "old")])
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(id,4), LessThanOrEqual(id,99)" in capsys.readouterr().out


def test_count_by_version_matches_individual_snapshot_counts(spark, stored):
    def upsert(*rows):
        stored.upsert(stored.current(), create_df(spark, SCHEMA, rows), "id")

    upsert((0, "new"), (50, "new"), (None, "new"))
    upsert((0, "old"), (0, "old"), (1, "new"))
    stored.append(create_df(spark, SCHEMA, [(1, "old")]))
    upsert((1, "new"))
    stored.restore(stored.version(2))
    upsert((50, "old"))

    is_new = F.col("state") == "new"
    expected = [
        (v.number, *stored.read(v).agg(F.count("*"), F.count_if(is_new)).first())
        for v in stored.history()
    ]
    assert to_multiset(
        recovery.count_by_version(stored, range(1, 8), rows=F.lit(True), new=is_new)
    ) == to_multiset(expected)


def test_restore_rolls_back_delete_without_copying_files(stored):
    original_rows = to_multiset(stored.read())
    changes.delete_rows(stored, F.lit(True))
    restored_version = stored.restore(recovery.get_version_before(stored, "delete"))
    assert (
        restored_version.number,
        to_multiset(stored.read()),
        count_retained_files(stored),
    ) == (3, original_rows, 20)


def test_time_travel_returns_latest_commit_at_or_before_timestamp(stored):
    changes.delete_rows(stored, F.col("id") == 0, at=january(3))
    timestamps = (january(1), january(2, 23), january(3), january(30))
    assert [
        recovery.get_version_as_of(stored, timestamp).number for timestamp in timestamps
    ] == [1, 1, 2, 2]
    with pytest.raises(VersionUnavailableError, match="did not exist"):
        recovery.get_version_as_of(stored, datetime(2024, 12, 31))


def test_superseded_version_expires_after_retention_period(stored):
    changes.delete_rows(stored, F.col("id") == 0, at=january(3))

    recovery.expire_versions(stored, now=january(9, 23))
    assert stored.read(stored.version(1)).count() == 40

    recovery.expire_versions(stored, now=january(31))
    history_df = recovery.describe_history(stored)
    assert collect_tuples(history_df) == [
        (2, "delete", january(3), True),
        (1, "replace", january(1), False),
    ]
    for operation in (stored.read, stored.restore):
        with pytest.raises(VersionUnavailableError, match="expired"):
            operation(stored.version(1))


def test_only_files_unreferenced_by_retained_versions_are_reclaimable(stored):
    changes.delete_rows(stored, F.col("id") == 0, at=january(3))
    assert recovery.list_reclaimable_files(stored) == []
    recovery.expire_versions(stored, now=january(31))

    (path,) = recovery.list_reclaimable_files(stored)
    Path(path).unlink()
    assert stored.read().count() == 39
