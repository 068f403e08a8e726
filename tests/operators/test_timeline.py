import random
from datetime import date, timedelta

import pytest

from tests.helpers import to_multiset, create_df
from wardhouse.operators.timeline import (
    OPEN_END_DATE,
    point_in_time_join,
    build_scd2_history,
    with_next_event_date,
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


@pytest.mark.parametrize(
    "short_history", [0, 8, 1000], ids=["all long", "mixed", "all short"]
)
def test_point_in_time_join_matches_brute_force_lookup(spark, short_history):
    rng = random.Random(6)
    keys = ["busy"] * 10 + ["a", "b", "c", None]
    start_offsets = [rng.randrange(200) for _ in range(80)]
    periods = [
        (
            rng.choice(keys),
            day(offset),
            day(offset + rng.randrange(-2, 9)),
            rng.randrange(99),
        )
        for offset in start_offsets
    ]
    periods += [
        ("busy", day(190), None, 50),
        ("busy", None, day(5), 0),
        ("always", date.min, date.max, 1),
    ]
    events = [
        (key, day(offset)) for key in {*keys, "unknown"} for offset in range(-2, 212)
    ]
    events += [
        ("busy", day(20)),
        ("busy", None),
        ("busy", date.max),
        ("always", date.min),
        ("always", date.max),
    ]

    def get_expected_value(key, event_date):
        key_periods = [
            period
            for period in periods
            if key and event_date and period[0] == key and period[1]
        ]
        return min(
            (
                value
                for _, start, end, value in key_periods
                if start <= event_date <= (end or OPEN_END_DATE)
            ),
            default=None,
        )

    joined_df = point_in_time_join(
        create_df(spark, "id string, day date", events),
        create_df(
            spark, "id string, first_day date, last_day date, choice int", periods
        ),
        "id",
        "day",
        short_history,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, event_date, get_expected_value(key, event_date))
        for key, event_date in events
    )


def test_scd2_history_uses_null_safe_change_detection(spark):
    rows = [
        ("p", day(0), None),
        ("p", day(5), None),
        ("p", day(10), "A"),
        ("p", day(20), "A"),
        ("q", day(3), "A"),
    ]
    history_df = build_scd2_history(
        create_df(spark, "id string, day date, city string", rows),
        "id",
        "day",
        ["city"],
    )
    assert to_multiset(history_df.filter("expiry_date IS NOT NULL")) == to_multiset(
        [
            ("p", day(0), None, day(9), False),
            ("p", day(10), "A", OPEN_END_DATE, True),
            ("q", day(3), "A", OPEN_END_DATE, True),
        ]
    )


def test_next_event_date_is_strictly_later(spark):
    events_df = create_df(
        spark,
        "id string, day date",
        [("p", day(0)), ("p", day(0)), ("p", day(7)), ("q", day(1))],
    )
    assert to_multiset(
        with_next_event_date(events_df, events_df, ["id"], "day", "next")
    ) == to_multiset(
        [
            ("p", day(0), day(7)),
            ("p", day(0), day(7)),
            ("p", day(7), None),
            ("q", day(1), None),
        ]
    )
