import random

from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df
from wardhouse.operators.merge import MERGE_POSITION_COLUMNS, delete_where, merge_upsert
from wardhouse.sources.scratch import materialize

TARGET_SCHEMA = "id string, status string, room int, note string"
SOURCE_SCHEMA = "seq int, id string, status string, room int"

_rng = random.Random(3)
TARGET_ROWS = [
    (_rng.choice(["a", "b", "c", "c ", None]), "old", room, "kept")
    for room in range(12)
]
CHANGES = [
    (
        seq,
        _rng.choice(["a", "b", "A", "x", "y", "", None]),
        _rng.choice(["new", "done", None]),
        100 + seq,
    )
    for seq in range(60)
]


def apply_changes_sequentially(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    for _, key, status, room in sorted(changes):
        if key is not None and any(row[0] == key for row in rows):
            rows = [(key, status, *row[2:]) if row[0] == key else row for row in rows]
        else:
            rows = [*rows, (key, status, room, None)]
    return rows


def test_merge_matches_applying_changes_sequentially(spark):
    merged_df = merge_upsert(
        create_df(spark, TARGET_SCHEMA, TARGET_ROWS),
        create_df(spark, SOURCE_SCHEMA, CHANGES),
        "id",
        ["seq"],
        ["status"],
    )
    assert to_multiset(merged_df.drop(*MERGE_POSITION_COLUMNS)) == to_multiset(
        apply_changes_sequentially(TARGET_ROWS, CHANGES)
    )


def test_merge_is_independent_of_batch_boundaries_and_arrival_order(spark):
    shuffled_changes = random.Random(4).sample(CHANGES, len(CHANGES))
    target_df = create_df(spark, TARGET_SCHEMA, TARGET_ROWS)
    for batch in (
        shuffled_changes[:15],
        shuffled_changes[15:40],
        shuffled_changes[40:],
    ):
        target_df = materialize(
            merge_upsert(
                target_df,
                create_df(spark, SOURCE_SCHEMA, batch),
                "id",
                ["seq"],
                ["status"],
            ),
            "test",
        )
    assert to_multiset(target_df.drop(*MERGE_POSITION_COLUMNS)) == to_multiset(
        apply_changes_sequentially(TARGET_ROWS, CHANGES)
    )


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = create_df(spark, "year int", [(2021,), (2022,), (2022,), (None,)])
    assert to_multiset(delete_where(df, F.col("year") == 2021)) == to_multiset(
        [(2022,), (2022,), (None,)]
    )
