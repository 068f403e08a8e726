import random

from tests.helpers import to_multiset, get_final_plan, create_df
from wardhouse.operators.ranking import keep_first, rank_by_count, top_n_per_group


def test_keep_first_sorts_nulls_first_and_deduplicates_null_keys(spark):
    df = create_df(
        spark,
        "id string, seen int",
        [("a", 2), ("a", None), ("b", 1), ("b", 1), (None, 5), (None, 4)],
    )
    assert to_multiset(keep_first(df, ["id"], ["seen"])) == to_multiset(
        [("a", None), ("b", 1), (None, 4)]
    )


def test_top_n_applies_window_group_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_group(df, ["key"], ["id"], 2, "rank")
    assert to_multiset(top_df) == to_multiset(
        [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]
    )
    assert "WindowGroupLimit" in get_final_plan(top_df).partition("Exchange")[2]


def test_rank_by_count_matches_descending_rank_within_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(6)) for _ in range(60)]
    expected = [
        (team, count, 1 + sum(t == team and c > count for t, c in rows))
        for team, count in rows
    ]
    assert to_multiset(
        rank_by_count(
            create_df(spark, "team string, n long", rows), "team", "n", "rank"
        )
    ) == to_multiset(expected)
