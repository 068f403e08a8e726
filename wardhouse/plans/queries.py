"""Entry points that run the load and the models on a data directory.

Those that write tables take an ``output_dir``, which defaults to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.layout import rebalance_partitions
from wardhouse.plans import ingest, marts, silver
from wardhouse.plans.warehouse import Warehouse, build_warehouse, summarise_models
from wardhouse.settings import RUN_DATE
from wardhouse.sources.schemas import SOURCE_COLUMNS
from wardhouse.sources.scratch import materialize, resolve_output_dir
from wardhouse.sources.tables import read_table, get_versioned_table


def patient_version_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate patients by trimmed id and effective date, preserving their history."""
    return ingest.dedup_patient_versions(read_table(spark, data_dir, "patients"))


def stg_patients(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the standardised patient versions, with age and age group, as a view."""
    return Warehouse(spark, data_dir, run_date).publish("stg_patients")


def stg_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised doctors as a view."""
    return Warehouse(spark, data_dir).publish("stg_doctors")


def stg_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised departments as a view."""
    return Warehouse(spark, data_dir).publish("stg_departments")


def stg_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised visits, with calendar fields and flags, as a view."""
    return Warehouse(spark, data_dir).publish("stg_appointments")


def stg_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised lab results, distinguishing numeric from qualitative results, as a view."""
    return Warehouse(spark, data_dir).publish("stg_lab_results")


def stg_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standardised bills, with coverage and collection risk, as a view."""
    return Warehouse(spark, data_dir).publish("stg_billing")


def dim_patient(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the patient dimension, with a surrogate key per version, as a view."""
    return Warehouse(spark, data_dir, run_date).publish("dim_patient")


def dim_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the doctor dimension as a view."""
    return Warehouse(spark, data_dir).publish("dim_doctor")


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the department dimension as a view."""
    return Warehouse(spark, data_dir).publish("dim_department")


def fact_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the visit fact, with foreign keys to patient, doctor, department and date, as a view."""
    return Warehouse(spark, data_dir).publish("fact_visits")


def fact_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the billing fact, with foreign keys to patient, visit and date, as a view."""
    return Warehouse(spark, data_dir).publish("fact_billing")


def fact_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lab results fact, with foreign keys to patient, visit and date, as a view."""
    return Warehouse(spark, data_dir).publish("fact_lab_results")


def visits_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to the patient version valid on the visit date, to report by insurer and state as of that date."""
    return marts.visits_point_in_time(
        *Warehouse(spark, data_dir).read("stg_appointments", "dim_patient")
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str | None = None,
    cluster_facts: bool = False,
) -> DataFrame:
    """Write all thirteen models in dependency order, and return the row and key counts of each."""
    output_dir = resolve_output_dir(spark, output_dir)
    return summarise_models(
        build_warehouse(
            spark, data_dir, output_dir, run_date, run_id, cluster_facts=cluster_facts
        )
    )


def silver_patients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the silver patient table: standardised versions with their source file and ingestion date."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "patients", run_date
    )


def silver_doctors_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver doctor table, with invalid experience and fee values set to null."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "doctors"
    )


def silver_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver department table, with each record's creation date."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "departments"
    )


def silver_appointments_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver visit table, with out-of-range durations set to null."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "appointments"
    )


def silver_lab_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver lab table: standardised results with their creation timestamp and lineage."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "lab_results"
    )


def silver_billing_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver billing table, with invalid amounts set to null."""
    return silver.store_silver(
        spark, data_dir, resolve_output_dir(spark, output_dir), "billing"
    )


def silver_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write all six silver tables, and report their completeness after type casting."""
    return silver.compute_completeness(
        silver.build_silver(
            spark, data_dir, resolve_output_dir(spark, output_dir), run_date
        )
    )
