from datetime import date, datetime

import pytest

from tests.helpers import to_multiset, write_to_inbox, create_raw_df, stopping_at_commit
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.streaming import jobs


def result(lab_id, abnormal_flag, load_day, test_date="2024-03-01", **extra_fields):
    loaded_at = datetime(2024, 3, load_day)
    return {
        "lab_id": lab_id,
        "is_abnormal": abnormal_flag,
        "test_date": test_date,
        "_load_timestamp": loaded_at,
        **extra_fields,
    }


@pytest.mark.parametrize("stop_after", ["seen_labs", "daily_lab_counts"])
def test_daily_counts_deduplicate_and_track_late_rows_across_restart(
    spark, inbox, data_dir, stop_after
):
    write_to_inbox(
        inbox,
        "lab_results",
        result("L1", "N", 2),
        result("L2", "N", 2, "2099-01-01"),
        result("L3", "Y", 2, "?"),
    )
    jobs.follow_lab_counts(spark, str(inbox), data_dir)

    write_to_inbox(
        inbox,
        "lab_results",
        result("L1", "Y", 8),
        result("L4", "N", 8),
        *[result("L5", "Y", 9)] * 2,
    )
    with stopping_at_commit(stop_after, after=True):
        jobs.follow_lab_counts(spark, str(inbox), data_dir)
    jobs.follow_lab_counts(spark, str(inbox), data_dir)

    assert to_multiset(read_table(spark, data_dir, "daily_lab_counts")) == to_multiset(
        [(date(2024, 3, 1), None, 2, 1, 2), (date(2099, 1, 1), None, 1, 0, 0)]
    )


def test_deduplication_state_retains_only_open_windows(spark, inbox, data_dir):
    for day in (1, 10, 17):
        write_to_inbox(
            inbox, "lab_results", result(f"L{day}", "N", day, f"2024-03-{day:02d}")
        )
        jobs.follow_lab_counts(spark, str(inbox), data_dir)

    state_table = get_versioned_table(spark, data_dir, "seen_labs")
    assert (
        to_multiset(state_table.read().select("lab_id")),
        len(state_table.current().parts),
    ) == (to_multiset([("L10",), ("L17",)]), 1)
    assert to_multiset(
        read_table(spark, data_dir, "daily_lab_counts").select("tests")
    ) == {(1,): 3}


@pytest.mark.parametrize(
    "after", [False, True], ids=["before its commit", "after its commit"]
)
def test_lab_alert_is_emitted_exactly_once_across_restart(
    spark, inbox, data_dir, after
):
    access_record = {"doctor_id": "D1", "patient_id": "P1"}
    get_versioned_table(spark, data_dir, "doctor_patient_access").replace(
        create_raw_df(spark, "doctor_patient_access", access_record, access_record)
    )
    tied_results = [
        result("L1", "y", 2, patient_id=patient_id, reviewed_by="D1")
        for patient_id in (None, "P2", "P1")
    ]
    write_to_inbox(inbox, "lab_results", *tied_results, result("L2", "N", 2))
    with stopping_at_commit("lab_alerts", after=after):
        jobs.follow_lab_alerts(spark, str(inbox), data_dir)

    write_to_inbox(
        inbox,
        "lab_results",
        result("L1", "Y", 30, patient_id="P0"),
        result("L2", "Y", 30, patient_id="P1"),
    )
    jobs.follow_lab_alerts(spark, str(inbox), data_dir)

    alerts_df = read_table(spark, data_dir, "lab_alerts").select(
        "lab_id", "patient_id", "reviewer_has_access"
    )
    assert to_multiset(alerts_df) == to_multiset(
        [("L1", "P1", True), ("L2", "P1", False)]
    )
