"""The end-to-end pipeline in one job: CSV exports, ingest, landing, the star schema and its data tests."""

from collections.abc import Mapping
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import sum_money
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.plans.ingest import run_ingest
from wardhouse.plans.landing import HISTORY_TABLE, LoadMismatch, to_landing
from wardhouse.plans.marts import CONTROL_FLAGS, CONTROL_MEASURES, FACT_DATES
from wardhouse.plans.warehouse import VISITS_TABLE, Warehouse, build_warehouse
from wardhouse.quality.data_tests import run_and_save_suite
from wardhouse.quality.suites import MART_TESTS, SOURCE_TESTS
from wardhouse.session import run_concurrently
from wardhouse.sources.schemas import SOURCE_TABLES
from wardhouse.sources.tables import get_versioned_table

RESULTS_TABLE = "test_results"


def run_platform(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_date: date,
    *,
    cluster_facts: bool = False,
) -> Warehouse:
    """Build and test the warehouse in ``output_dir`` from the six exports in ``source_dir``.

    Every stage overwrites its tables atomically and derives its timestamps from ``run_date``, so the job
    is idempotent and can be rerun after a failure at any point. Raises ``FileExistsError`` if the directory
    has since received incremental loads or merges, as their rows would be lost.
    """
    for name in (HISTORY_TABLE, VISITS_TABLE):
        if get_versioned_table(spark, output_dir, name).exists():
            raise FileExistsError(
                f"{output_dir} has a {name}; load new exports into it, or start a new folder"
            )
    ingested = run_ingest(spark, source_dir, output_dir, run_date)

    def load_landing_table(table: str) -> None:
        landing_df = to_landing(
            ingested[table].cleaned, table, datetime.combine(run_date, time())
        )
        observation = Observation()
        get_versioned_table(spark, output_dir, table).replace(
            landing_df.observe(observation, F.count("*").alias("rows"))
        )
        row_count = observation.get["rows"]
        distinct_keys = ingested[table].distinct_keys
        if row_count != distinct_keys:
            raise LoadMismatch(
                f"{table} holds {row_count} rows, but its export has {distinct_keys} keys"
            )

    run_concurrently(
        spark, [partial(load_landing_table, table) for table in SOURCE_TABLES]
    )
    return build_and_test(spark, output_dir, run_date, cluster_facts=cluster_facts)


def build_and_test(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    run_id: str | None = None,
    *,
    cluster_facts: bool = False,
) -> Warehouse:
    """Build all models and write all data test results to ``test_results``. Test failures do not fail the job."""
    warehouse = build_warehouse(
        spark, data_dir, data_dir, run_date, run_id, cluster_facts=cluster_facts
    )
    results_table = get_versioned_table(spark, data_dir, RESULTS_TABLE)
    run_and_save_suite(
        warehouse.landing() | warehouse.marts(),
        SOURCE_TESTS + MART_TESTS,
        results_table,
    )
    return warehouse


def compute_control_totals(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, patient-matched and flagged rows, and sum the main measure, per fact and year."""
    facts = union_all(
        marts[name].select(
            F.lit(name).alias("fact_name"),
            F.year(FACT_DATES[name]).alias("fact_year"),
            F.col(measure).cast("decimal(12,2)").alias("measure"),
            F.col(CONTROL_FLAGS[name]).alias("flag"),
            "patient_key",
        )
        for name, measure in CONTROL_MEASURES.items()
    )
    patient_keys = (
        marts["dim_patient"]
        .select("patient_key")
        .distinct()
        .withColumn("linked", F.lit(True))
    )
    return (
        lookup_join(facts, patient_keys, ["patient_key"])
        .groupBy("fact_name", "fact_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count("linked").alias("linked_rows"),
            F.count_if("flag").alias("flagged_rows"),
            sum_money("measure").alias("measure_total"),
        )
    )
