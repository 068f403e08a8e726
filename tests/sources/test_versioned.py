from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import to_multiset, create_df, stopping_at_commit
from wardhouse.sources.versioned import CommitConflictError, VersionUnavailableError

SCHEMA = "id string, n int"


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(VersionUnavailableError, match="no table"):
        table.read()


def test_time_travel_reads_every_version(spark, table):
    table.create(StructType.fromDDL(SCHEMA))
    table.append(create_df(spark, "n int, id string, extra int", [(1, "a", 0)]))
    table.append(create_df(spark, "id string", [("b",)]))
    table.replace(create_df(spark, "other int", [(9,)]))

    assert [
        (version.number, version.operation, to_multiset(table.read(version)))
        for version in table.history()
    ] == [
        (4, "replace", to_multiset([(9,)])),
        (3, "append", to_multiset([("a", 1), ("b", None)])),
        (2, "append", to_multiset([("a", 1)])),
        (1, "create", to_multiset([])),
    ]


def test_finds_latest_version_for_any_history_length(table):
    schema = StructType.fromDDL(SCHEMA)
    assert [table.create(schema).number for _ in range(18)] == list(range(1, 19))


def test_upsert_replaces_all_matching_rows_and_preserves_null_keys(spark, table):
    base_version = table.replace(
        create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    )
    base_version = table.upsert(
        base_version, create_df(spark, SCHEMA, [("a", 5), ("c", 6), (None, 7)]), "id"
    )
    table.upsert(base_version, create_df(spark, SCHEMA, [("c", 8), ("c", 8)]), "id")
    table.append(create_df(spark, SCHEMA, [("a", 9)]))
    assert to_multiset(table.read()) == to_multiset(
        [("b", 3), (None, 4), ("a", 5), (None, 7), ("c", 8), ("c", 8), ("a", 9)]
    )


def test_upsert_requires_all_columns(spark, table):
    base_version = table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="lack columns"):
        table.upsert(base_version, create_df(spark, "id string", [("a",)]), "id")


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    initial_version = table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).select(
                F.when(F.col("id") == 7, F.raise_error("broken")).otherwise(F.col("id"))
            )
        )
    with stopping_at_commit("table"):
        table.append(create_df(spark, SCHEMA, [("b", 2)]))

    assert table.current() == initial_version
    assert to_multiset(table.read()) == to_multiset([("a", 1)])


def test_upsert_on_stale_version_raises_commit_conflict(spark, table):
    base_version = table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    table.append(create_df(spark, SCHEMA, [("b", 2)]))
    with pytest.raises(CommitConflictError):
        table.upsert(base_version, create_df(spark, SCHEMA, [("a", 3)]), "id")
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])


def test_reader_keeps_snapshot_after_self_overwrite(spark, table):
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([("a", 1)]),
        to_multiset([("a", 2)]),
    )


def test_rejects_out_of_order_commit_timestamp(spark, table):
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.replace(df, at=datetime(2025, 1, 2))
    with pytest.raises(ValueError, match="cannot commit"):
        table.append(df, at=datetime(2025, 1, 1))


def test_commit_metadata_is_inherited_until_table_is_replaced(spark, table):
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.replace(df, marks={"run": "x"})
    assert table.append(df, marks={"batch": 1}).marks == {"run": "x", "batch": 1}
    assert table.replace(df).marks == {}
