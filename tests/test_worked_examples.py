"""A hospital small enough to work out every answer by hand. Its people and records are made up for the tests."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.helpers import to_multiset, write_to_inbox, collect_tuples
from wardhouse.cli import list_commands


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


BASE_PATIENT = {
    "patient_id": "P1",
    "first_name": "ada",
    "last_name": "quill",
    "dob": "1990-05-06",
    "gender": "f",
}
BASE_PATIENT |= {
    "email": "Ada@post.example",
    "phone": "555-0101",
    "_source_file": "a.csv",
    "_ingestion_date": "2024-06-01",
}
BASE_BILL = {
    "billing_id": "B1",
    "visit_id": "V1",
    "patient_id": "P1",
    "billing_date": "2024-03-05",
}
BASE_BILL |= {"insurance_type": "self-pay", "insurance_covered": "60"}
DECEMBER_LOAD = {"_load_timestamp": datetime(2024, 12, 1)}

# Unless a row says otherwise, it was loaded on 1 June 2024 at 02:00.
TABLES = {
    "patients": [
        BASE_PATIENT
        | {
            "insurance_type": "self-pay",
            "effective_date": "2023-01-01",
            "is_current": "Y",
        },
        BASE_PATIENT
        | {
            "insurance_type": "public aid",
            "effective_date": "2021-01-01",
            "is_current": "N",
        },
        *[
            {
                "patient_id": "P2",
                "dob": "06/05/1940",
                "effective_date": "2022-01-01",
                "is_current": "Y",
            }
        ]
        * 2,
        {"first_name": "nobody"},
    ],
    "doctors": make_records(
        "doctor_id department hire_date experience_years consultation_fee",
        ("D1", "eye", "2010-01-01", "0", "80"),
        ("D2", "EYE", "", "-1", "0.004"),
        ("D3", None, None, "ten", None),
    ),
    "departments": make_records(
        "department_id department_name floor", ("E1", "eye", "2")
    ),
    "appointments": make_records(
        "visit_id patient_id doctor_id department visit_date visit_type diagnosis_code status duration_minutes",
        ("V1", "P1", "D1", "Eye", "2024-03-01", "OPD", "h10", "Completed", "30"),
        ("V1", "P1", "D1", "Eye", "2024-03-01", "OPD", "h10", "Completed", "50"),
        ("V2", "P2", "D1", "eye", "2024-03-03", "OPD", "h20", "No-Show", "500"),
        (
            "V3",
            "P9",
            "D2",
            "Moon",
            "2024-05-31",
            "Emergency",
            "h10",
            "completed",
            "0.4",
        ),
    ),
    "lab_results": make_records(
        "lab_id visit_id patient_id department test_name test_date result_value is_abnormal",
        ("L1", "V1", "P1", "eye", "pressure", "2024-10-02", "22", "Y"),
        ("L2", "V1", "P1", "eye", "pressure", "2024-10-03", "26", "y"),
        ("L3", "V1", "P1", "eye", "pressure", "2024-10-03", "12", "N"),
        ("L4", "V7", "P2", "eye", "tear film", "2024-11-01", "dry", "Y"),
    ),
    "billing": [
        BASE_BILL
        | {"total_amount": "100", "patient_due": "40", "payment_status": "Pending"},
        BASE_BILL
        | {"total_amount": "120", "patient_due": "60", "payment_status": "Overdue"}
        | DECEMBER_LOAD,
        *make_records(
            "billing_id visit_id patient_id billing_date total_amount insurance_covered patient_due payment_status",
            ("B2", "V2", "P2", "2025-01-05", "-20", "0", "-20", "Paid"),
        ),
    ],
    "doctor_patient_access": make_records(
        "doctor_id patient_id",
        ("D1", "P1"),
        ("D1", "P1"),
        ("D1", "P9"),
        ("D2", "P2"),
        ("D0000001", "P1"),
    ),
    "user_roles": make_records(
        "user_name role_name",
        ("D1", "DEVELOPER"),
        ("D2", "ANALYST"),
        ("guest", "PUBLIC"),
    ),
}

MARCH_1 = date(2024, 3, 1)
MARCH_3 = date(2024, 3, 3)
OCTOBER_2 = date(2024, 10, 2)
OCTOBER_3 = date(2024, 10, 3)
REAL = ("ada@post.example", "555-0101", date(1990, 5, 6))
MASKED = ("a***@***.***", "***-***-0101", date(1990, 1, 1))


def make_expected_result(*rows, of="*", where="true"):
    return of.split(), where, rows


EXPECTED_RESULTS = {
    "silver_patients": make_expected_result(
        *[("P1", 34, "a.csv", date(2024, 6, 1)), ("P2", None, None, None)] * 2,
        of="patient_id age _source_file ingestion_date",
    ),
    "silver_doctors_strict": make_expected_result(
        (0, 80), (None, None), (None, None), of="experience_years consultation_fee"
    ),
    "silver_departments": make_expected_result(("Eye", 2), of="department_name floor"),
    "silver_appointments_strict": make_expected_result(
        (30, 1), (50, 1), (None, 3), (None, 31), of="duration_minutes visit_day"
    ),
    "silver_lab_results": make_expected_result(
        (22, 1), (26, 1), (12, 0), (None, 1), of="result_value_num is_abnormal_flag"
    ),
    "silver_billing_strict": make_expected_result(
        (100, 40, 60, "MEDIUM"),
        (120, 60, 50, "HIGH"),
        (None, None, 0, "LOW"),
        of="total_amount patient_due coverage_pct collection_risk",
    ),
    "silver_build": make_expected_result(
        ("PATIENTS", 4, 2, 2),
        ("DOCTORS", 3, 1, 1),
        ("DEPARTMENTS", 1, 1, 1),
        ("APPOINTMENTS", 4, 4, 4),
        ("LAB_RESULTS", 4, 4, 4),
        ("BILLING", 3, 2, 3),
    ),
    "patient_version_dedup": make_expected_result(
        ("P1", "2023-01-01", 1),
        ("P1", "2021-01-01", 1),
        ("P2", "2022-01-01", 2),
        of="patient_id effective_date copies",
    ),
    "null_profile": make_expected_result(
        ("doctors", "department", 1, 3, 100 / 3),
        ("doctors", "hire_date", 2, 3, 200 / 3),
        ("doctors", "experience_years", 1, 3, 100 / 3),
        ("doctors", "consultation_fee", 1, 3, 100 / 3),
        where="table_name = 'doctors' AND null_pct < 100",
    ),
    "duplicate_key_report": make_expected_result(
        ("patients", "P1", 2, 2, "insurance_type,effective_date,is_current", 1),
        ("patients", "P2", 2, 1, "", 1),
        ("appointments", "V1", 2, 2, "duration_minutes", 1),
        ("billing", "B1", 2, 2, "total_amount,patient_due,payment_status", 2),
    ),
    "parse_failure_report": make_expected_result(
        ("patients", "dob", 0, 2, 2, "06/05/1940"),
        ("doctors", "hire_date", 1, 1, 1, ""),
        ("doctors", "experience_years", 0, 2, 1, "ten"),
        ("lab_results", "result_value", 0, 3, 1, "dry"),
        where="failed_rows > 0",
    ),
    "voided_value_report": make_expected_result(
        ("doctors", "experience_years", 2, 1, -1, -1),
        ("doctors", "consultation_fee", 2, 1, 0, 0),
        ("appointments", "duration_minutes", 4, 2, 0, 500),
        ("billing", "total_amount", 3, 1, -20, -20),
        ("billing", "patient_due", 3, 1, -20, -20),
    ),
    "source_freshness": make_expected_result(
        ("patients", 5122, 4, 4, 4),
        ("doctors", 5122, 0, 0, 0),
        ("departments", 5122, 0, 0, 0),
        ("appointments", 5122, 4, 3, 3),
        ("lab_results", 5122, 4, 0, 0),
        ("billing", 732, 3, 2, 2),
        of="table_name age_hours dated_rows late_rows very_late_rows",
    ),
    "orphan_references": make_expected_result(
        ("fact_visits", "patient_key", 5, 0, 1, 1),
        ("fact_visits", "department_key", 5, 1, 0, 0),
        ("fact_billing", "date_key", 4, 0, 2, 1),
        ("fact_lab_results", "visit_key", 5, 0, 2, 1),
        where="null_rows + orphan_rows > 0",
    ),
    "fan_out_report": make_expected_result(
        *[
            (fact, "dim_patient", "P2", 2, 1, 1)
            for fact in ("fact_visits", "fact_billing", "fact_lab_results")
        ]
    ),
    "access_map_build": make_expected_result(("D1", "P1"), ("D1", "P2"), ("D2", "P9")),
    "row_policy_audit": make_expected_result(
        ("D1", "DEVELOPER", 3, 2), ("D2", "ANALYST", 5, 3), ("guest", "PUBLIC", 0, 0)
    ),
    "access_drift": make_expected_result(
        ("D1", 2, 2, 1, 1), ("D2", 1, 1, 1, 1), ("D0000001", 1, 0, 1, 0)
    ),
    "patient_sample_by_role": make_expected_result(
        *[(role, *REAL) for role in ("ACCOUNTADMIN", "ADMIN")],
        *[(role, *MASKED) for role in ("DEVELOPER", "ANALYST")],
        of="role_name email phone dob",
        where="sample_no = 1",
    ),
    "governed_doctor_worklist": make_expected_result(
        ("D1", "P1", "Ada Quill", *MASKED, 1, OCTOBER_3)
    ),
    "governed_sql": make_expected_result(
        ("ADMIN", REAL[2], 2, 1, 1, 1),
        *[(role, MASKED[2], 2, 1, 1, 1) for role in ("ANALYST", "DEVELOPER")],
        *[(role, None, 4, 1, 0, 0) for role in ("ADMIN", "ANALYST")],
    ),
    "department_monthly_activity": make_expected_result(
        ("Eye", "2024-03", 2, 2, 1, 1, 0.5, 2),
        (None, "2024-05", 1, 1, 1, 0, 0, 1),
        of="department_name year_month visits patients completed_visits no_shows no_show_rate visit_change",
    ),
    "doctor_scorecard": make_expected_result(
        ("D1", "Eye", 2, 2, 0.5, 40, 1),
        ("D2", "Eye", 1, 1, 1, None, 2),
        ("D3", None, 0, 0, None, None, 1),
    ),
    "top_diagnoses_by_age_group": make_expected_result(
        (2024, "Young Adult", "F", 1, "H10", 1)
    ),
    "daily_visit_calendar": make_expected_result(
        (MARCH_3, "Opd", True, 1, 2 / 7, 2),
        (date(2024, 3, 8), "Opd", False, 0, 1 / 7, 2),
        where="visit_type = 'Opd' AND full_date IN (DATE '2024-03-03', DATE '2024-03-08')",
    ),
    "revenue_rollup": make_expected_result(
        (2, 2024, None, None, 2, 220, 120, 100, 0, 120 / 220),
        (2, 2025, None, None, 1, -20, 0, -20, -20, 0),
        (3, None, None, None, 3, 200, 120, 80, -20, 0.6),
        where="rollup_level >= 2",
    ),
    "receivables_aging": make_expected_result(("Self-Pay", "High", "91+", 1, 60, 301)),
    "lab_abnormal_rates": make_expected_result(
        ("Eye", "Pressure", 2024, 3, 1, 2, 2 / 3, 3, 20, math.sqrt(52)),
        ("Eye", "Tear Film", 2024, 1, 1, 1, 1, 0, None, None),
    ),
    "lab_result_changes": make_expected_result(
        ("P1", "Pressure", OCTOBER_2, 22, True, None, None, 1),
        ("P1", "Pressure", OCTOBER_3, 26, True, OCTOBER_2, 4, 2),
    ),
    "visit_drill_across": make_expected_result(
        ("V1", MARCH_1, True, 3, 2, 1, 120, 4),
        ("V2", MARCH_3, False, 0, 0, 1, -20, 308),
        ("V3", date(2024, 5, 31), True, 0, 0, 0, 0, None),
    ),
    "patient_summary": make_expected_result(
        ("P1", "Young Adult", "Self-Pay", 1, 0, MARCH_1, 3, 2, 120),
        ("P2", "Elderly", None, 1, 1, None, 1, 1, -20),
    ),
}


def round_rows(rows):
    return to_multiset(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """The selected commands, started side by side, as each alone is too small to keep Spark busy."""
    folder = tmp_path_factory.mktemp("hospital")
    by_name = {command.__name__: command for command in list_commands()}
    for table, rows in TABLES.items():
        write_to_inbox(folder / "inbox", table, *rows).rename(
            folder / f"{table}.parquet"
        )

    def run(name):
        columns, condition, _ = EXPECTED_RESULTS[name]
        return collect_tuples(
            by_name[name](spark, str(folder)).filter(condition).select(columns)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run, name) for name in names}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_the_answer_is_the_one_worked_out_by_hand(results, name):
    assert round_rows(results[name].result()) == round_rows(EXPECTED_RESULTS[name][2])
