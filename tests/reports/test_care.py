from datetime import date

from tests.helpers import to_multiset, create_raw_df, collect_tuples
from wardhouse.plans.staging import stg_appointments
from wardhouse.reports import care, queries

RUN_DATE = date(2024, 12, 31)


def create_completed_visits(spark, *visits):
    defaults = {
        "visit_id": "V",
        "department": "Ward",
        "status": "Completed",
        "follow_up_needed": "Y",
    }
    records = [
        defaults
        | {"patient_id": patient_id, "visit_date": visit_date, "visit_type": visit_type}
        for patient_id, visit_date, visit_type in visits
    ]
    return stg_appointments(create_raw_df(spark, "appointments", *records))


def test_counts_readmissions_1_to_30_days_after_fully_observed_stays(spark):
    visits_df = create_completed_visits(
        spark,
        *[("on day 30", "2024-01-01", "IPD"), ("on day 30", "2024-01-31", "Emergency")],
        *[("on day 31", "2024-01-01", "IPD"), ("on day 31", "2024-02-01", "Emergency")],
        *[
            ("same day", "2024-01-01", "IPD"),
            ("same day", "2024-01-01", "IPD"),
            ("same day", "2024-01-02", "OPD"),
        ],
        *[
            ("too recent", "2024-12-02", "IPD"),
            ("too recent", "2024-12-03", "Emergency"),
        ],
    )
    assert collect_tuples(care.readmission_rates(visits_df, RUN_DATE, 30)) == [
        ("Ward", 2024, 3, 1, 1 / 3, 30.0)
    ]


def test_late_or_absent_follow_ups_are_reported_as_missed(spark):
    visits_df = create_completed_visits(
        spark,
        *[
            ("P1", visit_date, "OPD")
            for visit_date in ("2024-01-01", "2024-01-31", "2024-03-02")
        ],
    )
    assert to_multiset(
        care.missed_follow_ups(visits_df, RUN_DATE, 30).select(
            "visit_date", "days_to_next"
        )
    ) == to_multiset([(date(2024, 1, 31), 31), (date(2024, 3, 2), None)])


def test_visits_by_period_is_sorted_with_nulls_last(spark, sample_dir):
    *periods, null_period = [
        row[:2] for row in collect_tuples(queries.visits_by_period(spark, sample_dir))
    ]
    assert (periods, null_period) == (sorted(periods), (None, None))
