"""Entry points that run data quality checks on the tables in a data directory."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.frames import union_all
from wardhouse.plans.silver import CHECKS
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality import data_tests, identity, integrity, profile, publishing
from wardhouse.quality.suites import MART_TESTS, SOURCE_TESTS
from wardhouse.settings import RUN_DATE
from wardhouse.sources.scratch import resolve_output_dir
from wardhouse.sources.tables import get_versioned_table

CHECK_TIME = datetime.combine(RUN_DATE, time(12))


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each landing table and the overall total, to verify a load."""
    return profile.row_count_audit(Warehouse(spark, data_dir).landing())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values per source column."""
    return profile.null_profile(Warehouse(spark, data_dir).landing())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and where their rows conflict, to show what deduplication would drop."""
    return profile.find_duplicate_keys(Warehouse(spark, data_dir).landing())


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail to parse and become null in staging."""
    tables = Warehouse(spark, data_dir).landing()
    return union_all(
        profile.profile_parse_failures(df, table) for table, df in tables.items()
    )


def voided_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed values that the silver layer nullifies as invalid, per checked column."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        profile.profile_nullified_values(warehouse[f"stg_{table}"], table)
        for table in CHECKS
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = CHECK_TIME
) -> DataFrame:
    """Report the time since each landing table was loaded and its number of late-arriving records."""
    tables = Warehouse(spark, data_dir).landing()
    return union_all(
        profile.measure_freshness(df, table, now) for table, df in tables.items()
    )


def source_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data tests on the landing tables, save the results and log whether all passed."""
    results_table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), "source_test_results"
    )
    return data_tests.run_and_save_suite(
        Warehouse(spark, data_dir).landing(), SOURCE_TESTS, results_table
    )


def mart_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the data tests on the star schema, save the results and log whether all passed."""
    results_table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), "mart_test_results"
    )
    return data_tests.run_and_save_suite(
        Warehouse(spark, data_dir).counted_marts(), MART_TESTS, results_table
    )


def tested_star_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid row per key in the star schema, quarantine the rest, and return counts of both."""
    marts = Warehouse(spark, data_dir).marts()
    output_dir = resolve_output_dir(spark, output_dir)
    publishing.publish_with_quarantine(spark, marts, MART_TESTS, output_dir)
    return publishing.build_publication_report(spark, output_dir, list(marts))


def failing_test_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that fail the source tests, for data stewards to fix at the source."""
    return data_tests.failing_values(
        Warehouse(spark, data_dir).landing(), SOURCE_TESTS, "_load_timestamp"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign keys in fact tables that have no matching dimension row or visit."""
    return integrity.orphan_references(Warehouse(spark, data_dir).counted_marts())


def fan_out_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient, doctor and department join keys that fan out fact rows and inflate totals."""
    warehouse = Warehouse(spark, data_dir)
    return integrity.measure_join_fan_out(
        warehouse.tables(warehouse.model_names("staging"))
    )


def patient_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose versions do not form a contiguous history with exactly one current row."""
    return integrity.check_patient_history(Warehouse(spark, data_dir)["stg_patients"])


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that belong to the same person, using transitive attribute matches."""
    return identity.build_identity_clusters(Warehouse(spark, data_dir)["stg_patients"])


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bills whose amounts do not reconcile or that are inconsistent with the billed visit."""
    return integrity.reconcile_billing(
        *Warehouse(spark, data_dir).read("stg_billing", "stg_appointments")
    )


def lab_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lab's abnormal flags with those derived from the results and normal ranges."""
    return integrity.audit_lab_flags(Warehouse(spark, data_dir)["stg_lab_results"])
