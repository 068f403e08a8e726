"""Test multi-job pipelines that share a data directory. The input files and feed rows are synthetic."""

from threading import Event

import pytest

from tests.exports import RUN_DATE, write_exports
from tests.helpers import collect_tuples
from wardhouse.plans.jobs import run_all
from wardhouse.schedule import load_cleaned_exports, scheduled_run
from wardhouse.sources.schemas import SOURCE_COLUMNS
from wardhouse.streaming.jobs import follow_visit_feed, load_files
from wardhouse.streaming.runner import run_periodically


def test_cleaned_exports_load_with_lineage_and_control_totals(spark, tmp_path):
    export_dir = write_exports(tmp_path / "exports")
    output_dirs = (str(tmp_path / name) for name in ("cleaned", "data"))
    totals = {
        table_name: tuple(values)
        for table_name, *values in collect_tuples(
            load_cleaned_exports(spark, export_dir, *output_dirs, RUN_DATE)
        )
    }

    concatenated_rows = (
        "B1V1P1OPDSelf-PayOverdueBank Card2023-04-07 08:00:00",
        "B2V2IPDPublic AidPaidBank Card2023-11-02 08:00:00",
    )
    assert totals["BILLING"] == (
        "billing.csv",
        "2024-12-31",
        "1.0.0",
        2,
        2,
        sum(map(len, concatenated_rows)),
    )
    assert totals["DEPARTMENTS"] == (
        None,
        None,
        None,
        1,
        0,
        len("E1eye clinicAnnexD12021-01-01"),
    )


def test_cleaned_files_are_not_reread_after_load(spark, tmp_path, monkeypatch):
    export_dir = write_exports(tmp_path / "exports")
    output_dirs = (str(tmp_path / name) for name in ("cleaned", "data"))
    # Synthetic edge cases: a header-only export, and one with only null keys and a malformed quoted field.
    (tmp_path / "exports/doctors.csv").write_text(",".join(SOURCE_COLUMNS["doctors"]))
    (tmp_path / "exports/departments.csv").write_text(
        ",".join(SOURCE_COLUMNS["departments"]) + '\n,a\n,b\n"E1"x,c'
    )

    def load_and_archive(*args):
        report_df = load_files(*args)
        (tmp_path / "cleaned").rename(tmp_path / "archive")
        return report_df

    monkeypatch.setattr("wardhouse.schedule.load_files", load_and_archive)
    totals_df = load_cleaned_exports(spark, export_dir, *output_dirs, RUN_DATE).select(
        "table_name", "rows_loaded"
    )
    assert dict(collect_tuples(totals_df)) == {
        "PATIENTS": 2,
        "APPOINTMENTS": 3,
        "LAB_RESULTS": 2,
        "BILLING": 2,
    }


def test_periodic_job_repeats_until_stopped(spark):
    runs, rerun_event = [], Event()
    query = run_periodically(
        spark, lambda: rerun_event.set() if runs else runs.append(1), "1 second"
    )
    try:
        assert rerun_event.wait(120)
    finally:
        query.stop()
