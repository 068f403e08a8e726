import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tests.helpers import collect_tuples
from wardhouse.cli import build_parser, list_commands, main
from wardhouse.maintenance.dimensions import PATIENT_HISTORY_TABLE, read_patient_history
from wardhouse.sources.schemas import SOURCE_TABLES
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.sql_specs import render_sql_spec


@pytest.fixture
def data_dir(sample_dir, tmp_path):
    """Return a writable data directory that initially contains only the landing tables."""
    for name in SOURCE_TABLES:
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_help_lists_every_command_with_description():
    help_text = " ".join(build_parser().format_help().split())
    assert all(
        f"{command.__name__} {command.__doc__.split()[0]}" in help_text
        for command in list_commands()
    )


def test_every_command_is_documented_in_jobs_guide():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [
        command.__name__
        for command in list_commands()
        if f"`{command.__name__}`" not in guide
    ] == []


def test_arguments_are_converted_to_parameter_types():
    parse = build_parser().parse_args
    run_args = parse(
        ["--conf", "a.b=c=d", "run_all", "in", "out", "2024-12-31", "--cluster-facts"]
    )
    assert run_args.conf == [("a.b", "c=d")]
    assert (run_args.run_date, run_args.cluster_facts) == (date(2024, 12, 31), True)
    diff_args = parse(
        [
            "version_diff",
            "data",
            "--old",
            "1",
            "--commit-times",
            "2025-01-01",
            "2025-01-02T12:00",
        ]
    )
    assert (diff_args.old, diff_args.commit_times) == (
        1,
        [datetime(2025, 1, 1), datetime(2025, 1, 2, 12)],
    )


def test_result_is_printed_or_saved_in_full(spark, sample_dir, tmp_path, capsys):
    assert main(["row_count_audit", sample_dir]) == 0
    assert "TOTAL" in capsys.readouterr().out
    assert main(["--save", str(tmp_path / "out"), "dim_patient", sample_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        render_sql_spec("dim_patient"),
        sample_dir,
    )


def test_exit_code_reflects_data_test_results(spark, sample_dir, empty_dir):
    assert [
        main(["source_tests", input_dir]) for input_dir in (sample_dir, empty_dir)
    ] == [1, 0]


def test_feed_propagates_to_fact_table_and_restore_reverts_delete(
    spark, sample_dir, data_dir, tmp_path
):
    main(["refresh_visit_fact", data_dir])
    main(["merge_visit_feed", sample_dir, data_dir])
    main(["refresh_visit_fact", data_dir])
    main(["compact_table", data_dir, "fact_visits"])
    main(["delete_from_table", data_dir, "fact_visits", "visit_year < 2024"])
    main(["restore_table", data_dir, "fact_visits", "3"])
    main(["expire_table", data_dir, "fact_visits", "--now", "2999-01-01"])
    main(
        ["--save", str(tmp_path / "history"), "table_history", data_dir, "fact_visits"]
    )
    main(
        [
            "--save",
            str(tmp_path / "past.parquet"),
            "table_as_of",
            data_dir,
            "fact_visits",
            "2999-01-01",
        ]
    )

    history_df = (
        spark.read.parquet(str(tmp_path / "history"))
        .orderBy("version_no")
        .select("operation", "retained")
    )
    expired_versions = [
        (operation, False) for operation in ("replace", "upsert", "compact", "delete")
    ]
    assert collect_tuples(history_df) == [*expired_versions, ("restore", True)]
    assert_matches_sql(
        read_table(spark, data_dir, "past"),
        render_sql_spec("fact_visits_refresh"),
        sample_dir,
    )


def test_patient_feed_merges_into_history_initialised_from_staging(
    spark, sample_dir, data_dir
):
    main(["merge_patient_feed", sample_dir, data_dir])
    history_df = read_patient_history(
        get_versioned_table(spark, data_dir, PATIENT_HISTORY_TABLE)
    )
    assert_matches_sql(history_df, render_sql_spec("patient_history_merge"), sample_dir)
