from tests.helpers import to_multiset, create_raw_df, collect_tuples
from wardhouse.plans import staging
from wardhouse.quality import integrity


def test_history_check_compares_each_period_with_max_preceding_end_date(spark):
    periods = [
        ("sound", "2021-01-01", "2021-06-30", "N"),
        ("sound", "2021-07-01", None, "Y"),
        ("broken", "2021-01-01", "2021-12-31", "Y"),
        ("broken", "2021-01-01", "2021-12-31", "Y"),
        ("broken", "2021-02-01", "2021-02-02", "N"),
        ("broken", "2021-12-31", "2022-01-31", "N"),
        ("broken", "2022-02-02", "2022-02-03", "N"),
        ("broken", "2023-01-01", "2022-01-01", "N"),
    ]
    columns = ("patient_id", "effective_date", "expiry_date", "is_current")
    patients_df = create_raw_df(
        spark,
        "patients",
        *[dict(zip(columns, period, strict=True)) for period in periods]
    )
    assert collect_tuples(
        integrity.check_patient_history(staging.stg_patients(patients_df))
    ) == [("broken", 2, 1, 2, 1)]


def test_billing_reconciliation_reports_each_issue_once_per_bill(spark):
    visit = {"visit_id": "V1", "patient_id": "P1", "visit_date": "2024-03-02"}
    visits_df = create_raw_df(
        spark, "appointments", visit, visit | {"patient_id": "P2"}
    )
    valid_bill = visit | {
        "billing_date": "2024-03-02",
        "total_amount": ".3",
        "insurance_covered": ".1",
        "patient_due": ".2",
    }
    overrides_by_issue = {
        "none": {},
        "amount_missing": {"patient_due": "$5"},
        "amount_mismatch": {"patient_due": "0.21"},
        "unknown_visit": {"visit_id": None},
        "patient_mismatch": {"patient_id": "P3"},
        "billed_before_visit": {"billing_date": "2024-03-01"},
    }
    billing_df = create_raw_df(
        spark,
        "billing",
        *[
            valid_bill | overrides | {"billing_id": issue}
            for issue, overrides in overrides_by_issue.items()
        ]
        * 2
    )

    issues_df = integrity.reconcile_billing(
        staging.stg_billing(billing_df), staging.stg_appointments(visits_df)
    )
    assert to_multiset(issues_df) == to_multiset(
        (issue, issue) for issue in overrides_by_issue if issue != "none"
    )


def test_lab_audit_compares_range_bounds_without_precision_loss(spark):
    expected_missed_flags = {
        "1 - 5": 0,
        "<5": 1,
        "<5.00000000000000000001": 0,
        "5.00000000000000000001-9": 1,
        "0-4.999999999": 1,
    }
    records = [
        {
            "lab_id": "L",
            "test_name": normal_range,
            "normal_range": normal_range,
            "result_value": "5",
        }
        for normal_range in expected_missed_flags
    ]
    audit_df = integrity.audit_lab_flags(
        staging.stg_lab_results(create_raw_df(spark, "lab_results", *records))
    )
    assert to_multiset(audit_df.select("test_name", "missed_flags")) == to_multiset(
        expected_missed_flags.items()
    )
