import os
from datetime import datetime

import pytest

from tests.helpers import to_multiset, write_to_inbox, create_raw_df, stopping_at_commit
from wardhouse.maintenance.visits import VISITS_TABLE
from wardhouse.plans.staging import stg_appointments
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.streaming import jobs, visit_feed


def make_change(feed_seq, visit_id, status, *, hour=0, action="INSERT", **extra_fields):
    loaded_at = datetime(2025, 1, 1, hour, 30)
    record = {
        "feed_seq": feed_seq,
        "change_action": action,
        "visit_id": visit_id,
        "status": status,
    }
    return record | extra_fields | {"_load_timestamp": loaded_at}


@pytest.fixture
def silver(spark, data_dir):
    table = get_versioned_table(spark, data_dir, VISITS_TABLE)
    table.replace(
        stg_appointments(
            create_raw_df(
                spark, "appointments", *[{"visit_id": "V1", "status": "Pending"}] * 2
            )
        )
    )
    return table


def collect_statuses(table):
    return to_multiset(table.read().select("visit_id", "status"))


@pytest.mark.parametrize(
    "after", [False, True], ids=["before its commit", "after its commit"]
)
def test_interrupted_merge_is_applied_exactly_once(
    spark, inbox, data_dir, silver, after
):
    write_to_inbox(
        inbox,
        "appointment_feed",
        make_change(1, "V1", "completed"),
        make_change(2, None, "Pending"),
    )
    with stopping_at_commit(VISITS_TABLE, after=after):
        jobs.follow_visit_feed(spark, str(inbox), data_dir)

    for _ in range(2):
        jobs.follow_visit_feed(spark, str(inbox), data_dir)
        assert silver.current().number == 2
    assert collect_statuses(silver) == to_multiset(
        [("V1", "Completed"), ("V1", "Completed"), (None, "Pending")]
    )
    progress = visit_feed.summarise_merge_progress(
        silver, silver.version(1), silver.current()
    ).first()
    assert (progress.feed_rows, progress.inserted_rows, progress.target_rows) == (
        2,
        1,
        3,
    )


def test_hourly_quality_metrics_include_late_rows_across_restart(
    spark, inbox, data_dir
):
    valid_fields = {"patient_id": "P1", "doctor_id": "D1", "visit_date": "2025-01-01"}
    write_to_inbox(
        inbox,
        "appointment_feed",
        make_change(1, "V1", None, **valid_fields),
        make_change(2, "V2", "Pending", hour=9, **valid_fields),
    )
    with stopping_at_commit("feed_quality", after=True):
        jobs.follow_feed_quality(spark, str(inbox), data_dir)

    write_to_inbox(
        inbox,
        "appointment_feed",
        make_change(3, None, "pending"),
        make_change(4, None, "gone", action="DELETE"),
    )
    jobs.follow_feed_quality(spark, str(inbox), data_dir)
    assert to_multiset(read_table(spark, data_dir, "feed_quality")) == to_multiset(
        [
            (datetime(2025, 1, 1, 0), 3, 2, 1, 1, 1, 1),
            (datetime(2025, 1, 1, 9), 1, 1, 0, 0, 0, 0),
        ]
    )


def test_insert_batch_replay_is_idempotent(spark, inbox, data_dir):
    write_to_inbox(
        inbox,
        "appointment_feed",
        make_change(1, "V1", "Pending"),
        make_change(2, "V1", "Pending"),
    )
    with stopping_at_commit("visit_inserts", after=True):
        jobs.follow_visit_inserts(spark, str(inbox), data_dir)
    jobs.follow_visit_inserts(spark, str(inbox), data_dir)
    assert to_multiset(
        read_table(spark, data_dir, "visit_inserts").select("feed_seq")
    ) == to_multiset([(1,), (2,)])
