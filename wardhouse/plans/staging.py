"""Staging models: row-level type casting and standardisation of the string-typed landing tables.

A model drops only rows with a null primary key. Duplicates are kept, whitespace is not trimmed, and
unparseable values become null. No model shuffles, so each also works on streaming DataFrames.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import age_by_year, quarter_label
from wardhouse.functions.parsing import (
    safe_date,
    safe_decimal,
    safe_number,
    safe_timestamp,
)
from wardhouse.functions.rules import (
    age_group,
    collection_risk,
    flag_bool,
    flag_int,
    known_gender,
    classify_result_type,
    percentage,
)
from wardhouse.functions.text import full_name, title_case
from wardhouse.operators.frames import drop_null_keys
from wardhouse.settings import RUN_DATE
from wardhouse.sources.schemas import KEYS

_parse_amount = partial(safe_decimal, precision=12, scale=2)
_parse_small_amount = partial(safe_decimal, precision=10, scale=2)

# The parser for each typed column, by landing table.
PARSERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "patients": {
        "dob": safe_date,
        "effective_date": safe_date,
        "expiry_date": safe_date,
        "created_at": safe_timestamp,
    },
    "doctors": {
        "hire_date": safe_date,
        "experience_years": safe_number,
        "consultation_fee": _parse_small_amount,
        "created_at": safe_timestamp,
    },
    "departments": {"floor": safe_number},
    "appointments": {
        "visit_date": safe_date,
        "duration_minutes": safe_number,
        "created_at": safe_timestamp,
    },
    "lab_results": {"test_date": safe_date, "result_value": _parse_small_amount},
    "billing": {
        "billing_date": safe_date,
        "total_amount": _parse_amount,
        "insurance_covered": _parse_amount,
        "patient_due": _parse_amount,
    },
}

# The name and label columns to convert to title case.
_TITLE_CASE_COLUMNS = {
    "patients": ("first_name", "last_name", "city", "insurance_type"),
    "doctors": ("first_name", "last_name", "specialization", "department"),
    "departments": ("department_name", "building"),
    "appointments": ("department", "visit_type", "diagnosis_desc", "status"),
    "lab_results": ("department", "test_name"),
    "billing": ("visit_type", "insurance_type", "payment_status", "payment_method"),
}

# The columns of each staging model, in order.
STAGED_COLUMNS = {
    "patients": (
        "patient_id first_name last_name full_name dob age age_group gender city state zip_code insurance_type "
        "blood_group email phone effective_date expiry_date is_current created_at loaded_at"
    ).split(),
    "doctors": (
        "doctor_id first_name last_name full_name specialization department qualification hire_date "
        "experience_years consultation_fee is_active created_at loaded_at"
    ).split(),
    "departments": "department_id department_name floor building head_doctor_id loaded_at".split(),
    "appointments": (
        "visit_id patient_id doctor_id department visit_date visit_year visit_month visit_quarter visit_day_name "
        "visit_type diagnosis_code diagnosis_desc status is_completed duration_minutes follow_up_needed "
        "created_at loaded_at"
    ).split(),
    "lab_results": (
        "lab_id visit_id patient_id department test_name test_date result_value result_value_num result_type "
        "unit normal_range is_abnormal is_abnormal_flag reviewed_by loaded_at"
    ).split(),
    "billing": (
        "billing_id visit_id patient_id billing_date visit_type insurance_type total_amount insurance_covered "
        "patient_due coverage_pct payment_status payment_method is_paid collection_risk loaded_at"
    ).split(),
}


def _parse_columns(raw_df: DataFrame, table: str, **extra_columns: Column) -> DataFrame:
    """Parse and title-case a table's columns in one projection, evaluating ``extra_columns`` on the raw strings."""
    parsed_columns = {name: parse(name) for name, parse in PARSERS[table].items()}
    title_case_columns = {name: title_case(name) for name in _TITLE_CASE_COLUMNS[table]}
    return raw_df.withColumns(
        {
            **parsed_columns,
            **title_case_columns,
            **extra_columns,
            "loaded_at": F.col("_load_timestamp"),
        }
    )


def _to_staging_model(df: DataFrame, table: str, keep: tuple[str, ...]) -> DataFrame:
    return drop_null_keys(df, [KEYS[table]]).selectExpr(*STAGED_COLUMNS[table], *keep)


def stg_patients(
    patients: DataFrame, run_date: date = RUN_DATE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stage patient versions with the age reached in the run date's year. ``keep`` passes extra columns through."""
    typed_df = _parse_columns(
        patients,
        "patients",
        gender=known_gender(F.upper("gender")),
        state=F.upper("state"),
        blood_group=F.upper("blood_group"),
        email=F.lower("email"),
        is_current=flag_bool("is_current"),
    )
    age = age_by_year("dob", run_date)
    derived_columns = {
        "full_name": full_name("first_name", "last_name"),
        "age": age,
        "age_group": age_group(age),
    }
    return _to_staging_model(typed_df.withColumns(derived_columns), "patients", keep)


def stg_doctors(doctors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage active and inactive doctors without deduplicating."""
    typed_df = _parse_columns(
        doctors,
        "doctors",
        qualification=F.upper("qualification"),
        is_active=flag_bool("is_active"),
    )
    return _to_staging_model(
        typed_df.withColumn("full_name", full_name("first_name", "last_name")),
        "doctors",
        keep,
    )


def stg_departments(departments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage departments without deduplicating."""
    return _to_staging_model(
        _parse_columns(departments, "departments"), "departments", keep
    )


def standardise_visits(raw_df: DataFrame) -> DataFrame:
    """Apply the visit transformations shared by the nightly batch and the change feed. No rows are dropped."""
    typed_df = _parse_columns(
        raw_df,
        "appointments",
        diagnosis_code=F.upper("diagnosis_code"),
        is_completed=flag_bool("status", "Completed"),
        follow_up_needed=flag_bool("follow_up_needed"),
    )
    return typed_df.withColumns(
        {
            "visit_year": F.year("visit_date"),
            "visit_month": F.month("visit_date"),
            "visit_quarter": quarter_label("visit_date"),
            "visit_day_name": F.dayname("visit_date"),
        }
    )


def stg_appointments(appointments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage visits with their calendar fields and flags."""
    return _to_staging_model(standardise_visits(appointments), "appointments", keep)


def stg_lab_results(lab_results: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage lab results, keeping the raw result and adding its numeric value where it parses."""
    typed_df = _parse_columns(
        lab_results,
        "lab_results",
        result_value=F.col("result_value"),
        result_value_num=PARSERS["lab_results"]["result_value"]("result_value"),
        is_abnormal=flag_bool("is_abnormal"),
    )
    derived_columns = {
        "result_type": classify_result_type("result_value_num"),
        "is_abnormal_flag": flag_int("is_abnormal"),
    }
    return _to_staging_model(typed_df.withColumns(derived_columns), "lab_results", keep)


def stg_billing(billing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage bills with exact decimal amounts, insurance coverage percentage and collection risk."""
    typed_df = _parse_columns(
        billing,
        "billing",
        is_paid=flag_bool("payment_status", "Paid"),
        collection_risk=collection_risk("payment_status", any_case=True),
    )
    return _to_staging_model(
        typed_df.withColumn(
            "coverage_pct", percentage("insurance_covered", "total_amount")
        ),
        "billing",
        keep,
    )
