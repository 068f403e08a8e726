"""Validated silver tables: the staging models with invalid values set to null and lineage preserved.

A failed check nulls the value and never drops the row.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.parsing import safe_date, safe_timestamp
from wardhouse.functions.rules import between_or_null, bounded_or_null
from wardhouse.operators.frames import union_all
from wardhouse.plans import staging
from wardhouse.session import run_concurrently
from wardhouse.settings import RUN_DATE
from wardhouse.sources.schemas import SOURCE_TABLES
from wardhouse.sources.tables import read_table, get_versioned_table

# The minimum and maximum valid visit duration, in minutes.
VALID_DURATION_MINUTES = (1, 480)

_positive_or_null = partial(bounded_or_null, minimum=0, inclusive=False)
_non_negative_or_null = partial(bounded_or_null, minimum=0, inclusive=True)

# Validation checks on staged columns, per landing table. A check returns the value, or null if it is invalid.
CHECKS: dict[str, dict[str, Callable[[str], Column]]] = {
    "doctors": {
        "experience_years": _non_negative_or_null,
        "consultation_fee": _positive_or_null,
    },
    "appointments": {
        "duration_minutes": lambda minutes: between_or_null(
            minutes, *VALID_DURATION_MINUTES
        )
    },
    "billing": {
        "total_amount": _positive_or_null,
        "insurance_covered": _non_negative_or_null,
        "patient_due": _non_negative_or_null,
    },
}

# Per table, the two columns whose non-null counts show whether casting succeeded.
COMPLETENESS_COLUMNS = {
    "patients": ("age", "dob"),
    "doctors": ("hire_date", "consultation_fee"),
    "departments": ("floor", "floor"),
    "appointments": ("visit_date", "visit_quarter"),
    "lab_results": ("test_date", "is_abnormal_flag"),
    "billing": ("total_amount", "coverage_pct"),
}

_LINEAGE_COLUMNS = ("_source_file", "_ingestion_date")


def _apply_checks(staged: DataFrame, table: str, **extra_cols: Column) -> DataFrame:
    """Apply the table's checks, add or replace ``extra_cols``, and move the lineage columns to the end."""
    validated_cols = {
        name: check(name) for name, check in CHECKS.get(table, {}).items()
    }
    validated = staged.withColumns(
        {**validated_cols, **extra_cols, "ingestion_date": safe_date("_ingestion_date")}
    )
    data_cols = [
        name
        for name in validated.columns
        if name not in (*_LINEAGE_COLUMNS, "ingestion_date")
    ]
    return validated.select(*data_cols, "_source_file", "ingestion_date")


def silver_patients(patients: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Return the staged patient versions with lineage columns."""
    return _apply_checks(
        staging.stg_patients(patients, run_date, _LINEAGE_COLUMNS), "patients"
    )


def silver_doctors(doctors: DataFrame) -> DataFrame:
    """Return the staged doctors, with negative experience and non-positive fees set to null."""
    return _apply_checks(staging.stg_doctors(doctors, _LINEAGE_COLUMNS), "doctors")


def silver_departments(departments: DataFrame) -> DataFrame:
    """Return the staged departments with ``created_at`` as a date. This table has no lineage columns."""
    return staging.stg_departments(departments, ("created_at",)).withColumn(
        "created_at", safe_date("created_at")
    )


def silver_appointments(appointments: DataFrame) -> DataFrame:
    """Return the staged appointments, with ``visit_day`` added and out-of-range durations set to null."""
    return _apply_checks(
        staging.stg_appointments(appointments, _LINEAGE_COLUMNS),
        "appointments",
        visit_day=F.day("visit_date"),
    )


def silver_lab_results(lab_results: DataFrame) -> DataFrame:
    """Return the staged lab results with their creation timestamp and lineage columns."""
    staged = staging.stg_lab_results(lab_results, ("created_at", *_LINEAGE_COLUMNS))
    return _apply_checks(staged, "lab_results", created_at=safe_timestamp("created_at"))


def silver_billing(billing: DataFrame) -> DataFrame:
    """Return the staged bills, with non-positive totals and negative covered or due amounts set to null.

    Coverage is computed from the amounts as billed, before validation.
    """
    return _apply_checks(
        staging.stg_billing(billing, ("created_at", *_LINEAGE_COLUMNS)),
        "billing",
        collection_risk=F.upper("collection_risk"),
        created_at=safe_timestamp("created_at"),
    )


def store_silver(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    table: str,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Create or replace ``silver_<table>`` from its landing table, and return the stored rows."""
    models: dict[str, Callable[[DataFrame], DataFrame]] = {
        "patients": partial(silver_patients, run_date=run_date),
        "doctors": silver_doctors,
        "departments": silver_departments,
        "appointments": silver_appointments,
        "lab_results": silver_lab_results,
        "billing": silver_billing,
    }
    silver_table = get_versioned_table(spark, output_dir, f"silver_{table}")
    return silver_table.read(
        silver_table.replace(models[table](read_table(spark, landing_dir, table)))
    )


def build_silver(
    spark: SparkSession, landing_dir: str, output_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Create or replace all six silver tables, and return their stored rows keyed by landing table name."""
    jobs = [
        partial(store_silver, spark, landing_dir, output_dir, table, run_date)
        for table in SOURCE_TABLES
    ]
    return dict(zip(SOURCE_TABLES, run_concurrently(spark, jobs), strict=True))


def compute_completeness(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each silver table's row count and the non-null counts of its two ``COMPLETENESS_COLUMNS``."""
    return union_all(
        silver_tables[table].agg(
            F.lit(table.upper()).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count(first_col).alias("first_filled"),
            F.count(second_col).alias("second_filled"),
        )
        for table, (first_col, second_col) in COMPLETENESS_COLUMNS.items()
    )
