"""Entry points that build a table from a data directory, modify it, and return the result.

Tables are written to ``output_dir``, which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.dates import timestamp_literal
from wardhouse.maintenance import clustering, dimensions, recovery, visits
from wardhouse.maintenance.changes import delete_rows
from wardhouse.operators.frames import union_all
from wardhouse.plans.marts import CLUSTER_KEYS
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.scratch import resolve_output_dir
from wardhouse.sources.tables import get_versioned_table
from wardhouse.sources.versioned import VersionedTable

# Defaults for the delete predicate and the commit timestamps that split the feed into versions.
FIRST_MONTH = "visit_year = 2021 AND visit_month = 1"
COMMIT_TIMES = tuple(datetime(2025, 1, day) for day in (1, 3, 6, 11))


def _build_visit_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    commit_times: Sequence[datetime],
) -> VersionedTable:
    table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), visits.VISITS_TABLE
    )
    sources = Warehouse(spark, data_dir).read("stg_appointments", "appointment_feed")
    visits.backfill_versions(table, *sources, commit_times)
    return table


def _write_visit_fact(warehouse: Warehouse, output_dir: str | None) -> VersionedTable:
    fact_df = warehouse.clustered("fact_visits")
    output_dir = resolve_output_dir(warehouse.spark, output_dir)
    return clustering.store_fact(fact_df, output_dir, "fact_visits", presorted=True)


def appointments_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged visits, upsert the change feed into them, and return the merged table."""
    warehouse = Warehouse(spark, data_dir)
    table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), visits.VISITS_TABLE
    )
    visits.stage_visits(table, warehouse["appointments"])
    return visits.read_visits(
        table,
        visits.merge_inserts(
            table, visits.extract_feed_inserts(warehouse["appointment_feed"])
        ),
    )


def appointments_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = datetime(2025, 1, 7, 12),
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Merge the feed in several commits, then read the visits as of a timestamp."""
    table = _build_visit_history(spark, data_dir, output_dir, commit_times)
    return visits.read_visits(table, recovery.get_version_as_of(table, moment))


def version_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old: int = 2,
    new: int = 4,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Merge the feed in several commits, then list the visits inserted or updated between two versions."""
    table = _build_visit_history(spark, data_dir, output_dir, commit_times)
    return visits.get_status_changes(table, table.version(old), table.version(new))


def version_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = datetime(2025, 1, 11, 12),
    retention_days: int = recovery.RETENTION_DAYS,
    commit_times: Sequence[datetime] = COMMIT_TIMES,
) -> DataFrame:
    """Merge the feed in several commits, expire those outside the retention period, and list all versions."""
    return visits.expire_with_report(
        _build_visit_history(spark, data_dir, output_dir, commit_times),
        now,
        retention_days,
    )


def fact_visits_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the visit fact table, merge the feed into silver, and refresh only the affected fact rows."""
    warehouse, output_dir = Warehouse(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    silver, fact = (
        get_versioned_table(spark, output_dir, name)
        for name in (visits.VISITS_TABLE, "fact_visits")
    )
    visits.stage_visits(silver, warehouse["appointments"])
    visits.rebuild_fact(fact, silver, warehouse)
    visits.merge_inserts(
        silver, visits.extract_feed_inserts(warehouse["appointment_feed"])
    )
    return fact.read(visits.refresh_fact(fact, silver, warehouse))


def delete_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = FIRST_MONTH,
) -> DataFrame:
    """Write the visit fact table and delete rows matching a SQL condition. The previous version stays readable."""
    fact = _write_visit_fact(Warehouse(spark, data_dir), output_dir)
    return fact.read(delete_rows(fact, F.expr(condition)))


def restore_deleted_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = FIRST_MONTH,
) -> DataFrame:
    """Run a recovery drill: delete from the visit fact table, restore it, and report totals at each stage."""
    fact = _write_visit_fact(Warehouse(spark, data_dir), output_dir)
    stages = {
        "before_delete": fact.current(),
        "after_delete": delete_rows(fact, F.expr(condition)),
    }
    was_deleted = stages["after_delete"].operation == "delete"
    stages["after_recovery"] = fact.restore(
        recovery.get_version_before(fact, "delete") if was_deleted else fact.current()
    )
    return union_all(
        fact.read(version).agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct("visit_id").alias("visit_count"),
            total("duration_minutes").alias("total_minutes"),
        )
        for stage, version in stages.items()
    )


def clustered_fact_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three fact tables clustered on their common filter columns, and count their rows by month."""
    warehouse = Warehouse(spark, data_dir)
    facts = {name: warehouse.clustered(name) for name in CLUSTER_KEYS}
    tables = clustering.write_facts(
        spark, facts, resolve_output_dir(spark, output_dir), presorted=True
    )
    return clustering.count_fact_rows_by_month(
        {name: table.read() for name, table in tables.items()}
    )


def doctor_overwrite_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_until: datetime = datetime(2021, 1, 3),
) -> DataFrame:
    """Build the SCD type 1 doctor dimension from the initial load, then upsert the later batches."""
    doctors = Warehouse(spark, data_dir)["dim_doctor"]
    table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), dimensions.DOCTORS_TABLE
    )
    is_initial = F.col("loaded_at") < timestamp_literal(initial_until)
    dimensions.upsert_doctors(table, doctors.filter(is_initial))
    return table.read(dimensions.upsert_doctors(table, doctors.filter(~is_initial)))


def patient_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD type 2 history of patient addresses and insurance, and merge the patient feed into it."""
    warehouse = Warehouse(spark, data_dir)
    table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), dimensions.PATIENT_HISTORY_TABLE
    )
    dimensions.merge_patients(table, warehouse["stg_patients"])
    dimensions.merge_patient_feed(table, warehouse["patient_feed"])
    return dimensions.read_patient_history(table)
