from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    to_multiset,
    write_to_inbox,
    stopping_at_commit,
    collect_tuples,
)
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.streaming import jobs
from wardhouse.streaming.unbilled import UnbilledVisitMonitor


def day_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(day_offset)


def make_completed_visit(visit_id, day_offset):
    return {
        "visit_id": visit_id,
        "status": "COMPLETED",
        "_load_timestamp": day_timestamp(day_offset),
    }


def make_bill(visit_id, day_offset):
    return {
        "billing_id": "B",
        "visit_id": visit_id,
        "_load_timestamp": day_timestamp(day_offset),
    }


@pytest.mark.parametrize("stop_after", ["billing_events", "unbilled_visits"])
def test_visit_is_evaluated_once_after_both_streams_pass_its_deadline(
    spark, inbox, data_dir, stop_after
):
    def run_and_collect_unbilled():
        jobs.follow_unbilled_visits(spark, str(inbox), data_dir)
        return sorted(collect_tuples(read_table(spark, data_dir, "unbilled_visits")))

    visit_ids = ["just in time", "too late", "long before", "too long before"]
    write_to_inbox(
        inbox,
        "appointments",
        *[make_completed_visit(visit_id, 40) for visit_id in visit_ids],
        make_completed_visit("runs ahead", 200),
    )
    write_to_inbox(
        inbox,
        "billing",
        make_bill("too long before", 9.99),
        make_bill("long before", 10),
    )
    assert run_and_collect_unbilled() == []

    write_to_inbox(
        inbox, "billing", make_bill("just in time", 70), make_bill("too late", 70.01)
    )
    with stopping_at_commit(stop_after, after=True):
        run_and_collect_unbilled()

    write_to_inbox(
        inbox,
        "appointments",
        make_completed_visit("too late", 201),
        make_completed_visit("just in time", 201),
        make_completed_visit("open", 300),
    )
    write_to_inbox(
        inbox, "billing", make_bill("runs ahead", 200), make_bill("other", 300)
    )
    assert run_and_collect_unbilled() == [
        ("too late", day_timestamp(40), day_timestamp(70)),
        ("too long before", day_timestamp(40), day_timestamp(70)),
    ]


def test_state_retains_only_events_needed_for_pending_deadlines(spark, inbox, data_dir):
    for day_offset in (0, 100, 110):
        write_to_inbox(
            inbox, "appointments", make_completed_visit(f"V{day_offset}", day_offset)
        )
        write_to_inbox(inbox, "billing", make_bill(f"V{day_offset}", day_offset))
        jobs.follow_unbilled_visits(spark, str(inbox), data_dir)

    state_table = get_versioned_table(spark, data_dir, "billing_events")
    assert (
        to_multiset(state_table.read().select("visit_id")),
        len(state_table.current().parts),
    ) == ({("V100",): 2, ("V110",): 2}, 1)


def test_close_evaluates_pending_deadlines_when_billing_stream_is_idle(
    spark, inbox, data_dir
):
    write_to_inbox(
        inbox,
        "appointments",
        make_completed_visit("due", 0),
        make_completed_visit("due at the close", 1),
    )
    write_to_inbox(inbox, "billing")
    assert jobs.follow_unbilled_visits(spark, str(inbox), data_dir).isEmpty()

    monitor = UnbilledVisitMonitor(
        *(
            get_versioned_table(spark, data_dir, name)
            for name in ("billing_events", "unbilled_visits")
        )
    )
    for _ in range(2):
        monitor.close(day_timestamp(31))
    assert collect_tuples(monitor.unbilled.read()) == [
        ("due", day_timestamp(0), day_timestamp(30))
    ]
