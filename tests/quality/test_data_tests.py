import pytest

from tests.helpers import to_multiset, get_final_plan, create_df
from wardhouse.operators.counted import with_unit_weight
from wardhouse.quality.data_tests import (
    DataTest,
    accepted_values,
    failing_values,
    not_null,
    primary_key,
    run_suite,
    run_and_save_suite,
    suite_passed,
)

SUITE = [
    *primary_key("beds", "id"),
    *accepted_values("beds", "state", ["free", "taken"]),
    *not_null("beds", "load"),
]


@pytest.fixture
def tables(spark):
    rows = [
        ("a", "free", 3),
        ("a", "Free", 2),
        ("", "Free", 1),
        (None, None, 4),
        (None, "", 5),
    ]
    return {"beds": create_df(spark, "id string, state string, load int", rows)}


def test_suite_runs_all_tests_and_only_not_null_fails_on_nulls(tables):
    assert to_multiset(run_suite(tables, SUITE)) == to_multiset(
        [
            ("beds", "id", "not_null", 2, 0, False),
            ("beds", "id", "unique", 2, 1, False),
            ("beds", "state", "accepted_values", 3, 2, False),
            ("beds", "load", "not_null", 0, 0, True),
        ]
    )


def test_failing_values_include_row_count_and_earliest_load(tables):
    assert to_multiset(
        failing_values(tables, SUITE, "load").drop("table_name", "column_name")
    ) == to_multiset(
        [
            ("unique", "a", 2, 2),
            ("accepted_values", "Free", 2, 1),
            ("accepted_values", "", 1, 5),
        ]
    )


def test_suite_logs_failures_and_saves_results(tables, table, caplog):
    assert suite_passed(run_and_save_suite(tables, not_null("beds", "load"), table))
    assert "failed" not in caplog.text
    assert not suite_passed(run_and_save_suite(tables, SUITE, table))
    assert "failed" in caplog.text
    assert [table.read(version).count() for version in table.history()] == [4, 1]


def test_suite_rejects_unknown_test_type(tables):
    with pytest.raises(ValueError, match="positive"):
        run_suite(tables, [DataTest("beds", "load", "positive")])


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_suite_shares_shuffle_across_tables_and_reports_failures_per_table(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    ids_by_table = {
        "beds": ["a", "a", "b", None],
        "wards": ["a", "b", None, None],
        "rooms": [],
        "stays": ["b", "b", "b"],
    }
    tables = {
        name: create_df(spark, "id string", zip(ids))
        for name, ids in ids_by_table.items()
    }
    tables["stays"] = with_unit_weight(tables["stays"])
    results_df = run_suite(
        tables, [test for name in tables for test in primary_key(name, "id")]
    )

    # Expect one shuffle by value for the weighted table and one shared by all other tables.
    assert (
        get_final_plan(results_df).count(
            "Exchange hashpartitioning(_groupingexpression"
        )
        == 2
    )
    assert to_multiset(
        results_df.filter("NOT passed").drop("column_name", "passed")
    ) == to_multiset(
        [
            ("beds", "not_null", 1, 0),
            ("beds", "unique", 2, 1),
            ("wards", "not_null", 2, 0),
            ("stays", "unique", 3, 1),
        ]
    )
