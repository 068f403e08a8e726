"""Scheduled maintenance and recovery jobs for existing tables in a data directory.

Jobs that modify a table return its recent version history, newest first.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.maintenance import changes, clustering, dimensions, recovery, visits
from wardhouse.operators.frames import union_all
from wardhouse.plans.landing import BulkLoad
from wardhouse.plans.marts import CLUSTER_KEYS
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import run_concurrently
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.sources.versioned import utc_now


def merge_visit_feed(spark: SparkSession, feed_dir: str, data_dir: str) -> DataFrame:
    """Merge a visit feed batch into the silver table, initialising it from staged visits if needed."""
    table = visits.open_visits(Warehouse(spark, data_dir))
    visits.merge_inserts(
        table,
        visits.extract_feed_inserts(read_table(spark, feed_dir, "appointment_feed")),
    )
    return recovery.describe_history(table)


def merge_landed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge visits added to the landing table since the last run into the silver table."""
    table = visits.open_visits(Warehouse(spark, data_dir))
    visits.merge_landed_rows(table, BulkLoad(spark, data_dir))
    return recovery.describe_history(table)


def refresh_visit_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the visit fact table with the visits merged since the last refresh."""
    warehouse = Warehouse(spark, data_dir)
    fact = get_versioned_table(spark, data_dir, "fact_visits")
    visits.refresh_fact(fact, visits.open_visits(warehouse), warehouse)
    return recovery.describe_history(fact)


def merge_patient_feed(spark: SparkSession, feed_dir: str, data_dir: str) -> DataFrame:
    """Merge a patient feed batch into the SCD type 2 history, initialising it from staged patients if needed."""
    table = get_versioned_table(spark, data_dir, dimensions.PATIENT_HISTORY_TABLE)
    if not table.exists():
        dimensions.merge_patients(table, Warehouse(spark, data_dir)["stg_patients"])
    dimensions.merge_patient_feed(table, read_table(spark, feed_dir, "patient_feed"))
    return recovery.describe_history(table)


def table_history(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """List all versions of a table."""
    return recovery.describe_history(
        get_versioned_table(spark, data_dir, table), newest=None
    )


def table_as_of(
    spark: SparkSession, data_dir: str, table: str, moment: datetime
) -> DataFrame:
    """Read a table as of a UTC timestamp."""
    source = get_versioned_table(spark, data_dir, table)
    return source.read(recovery.get_version_as_of(source, moment))


def delete_from_table(
    spark: SparkSession, data_dir: str, table: str, condition: str
) -> DataFrame:
    """Delete rows matching a SQL condition. They remain readable in earlier versions."""
    target = get_versioned_table(spark, data_dir, table)
    changes.delete_rows(target, F.expr(condition))
    return recovery.describe_history(target)


def restore_table(
    spark: SparkSession, data_dir: str, table: str, version: int
) -> DataFrame:
    """Restore a table to an earlier version."""
    target = get_versioned_table(spark, data_dir, table)
    target.restore(target.version(version))
    return recovery.describe_history(target)


def compact_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Compact a table's pending upserts and small files to speed up reads."""
    target = get_versioned_table(spark, data_dir, table)
    changes.compact(target)
    return recovery.describe_history(target)


def expire_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    retention_days: int = recovery.RETENTION_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Expire versions outside the retention period and list the files referenced only by expired versions."""
    target = get_versioned_table(spark, data_dir, table)
    recovery.expire_versions(target, now or utc_now(), retention_days)
    return spark.createDataFrame(
        [(path,) for path in recovery.list_reclaimable_files(target)],
        "reclaimable_path string",
    )


def recluster_facts(
    spark: SparkSession, data_dir: str, max_depth: int = clustering.MAX_DEPTH
) -> DataFrame:
    """Rewrite poorly clustered ranges of the fact tables and report clustering health before and after."""

    def recluster_fact(name: str) -> DataFrame:
        health = clustering.recluster(
            get_versioned_table(spark, data_dir, name), max_depth
        )
        return health.select(F.lit(name).alias("fact_name"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(recluster_fact, name) for name in CLUSTER_KEYS]
        )
    )
