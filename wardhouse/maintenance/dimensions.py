"""Slowly changing dimensions: doctors are overwritten (type 1), patients keep their history (type 2).

Both resolve conflicts by column values rather than arrival order, so merges are idempotent and
independent of batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.keys import versioned_key
from wardhouse.maintenance.changes import upsert_with_resolver
from wardhouse.operators.frames import drop_null_keys
from wardhouse.operators.ranking import keep_first
from wardhouse.operators.timeline import build_scd2_history
from wardhouse.plans.staging import stg_patients
from wardhouse.sources.schemas import SOURCE_COLUMNS
from wardhouse.sources.versioned import Version, VersionedTable

DOCTORS_TABLE = "dim_doctor_current"
PATIENT_HISTORY_TABLE = "dim_patient_history"

# A change in any of these columns creates a new patient version.
TRACKED_COLUMNS = ("city", "state", "zip_code", "insurance_type")


def upsert_doctors(table: VersionedTable, updates: DataFrame) -> Version:
    """Upsert into the doctor dimension, keeping only the most recently loaded row per doctor."""
    tiebreakers = [
        name for name in updates.columns if name not in ("loaded_at", "created_at")
    ]
    order_by = [F.desc("loaded_at"), F.desc_nulls_last("created_at"), *tiebreakers]
    return upsert_with_resolver(
        table, updates, "doctor_id", lambda df: keep_first(df, ["doctor_id"], order_by)
    )


def merge_patients(table: VersionedTable, patients: DataFrame) -> Version:
    """Merge staged patient rows into the history, ignoring their source expiry dates and current flags."""
    return _merge_patient_snapshots(
        table, patients.withColumn("feed_seq", F.lit(None).cast("bigint"))
    )


def merge_patient_feed(table: VersionedTable, feed: DataFrame) -> Version:
    """Merge raw feed rows, including backdated ones, into the history. They override same-day nightly rows."""
    missing = {
        name: F.lit(None).cast("string")
        for name in SOURCE_COLUMNS["patients"]
        if name not in feed.columns
    }
    return _merge_patient_snapshots(
        table, stg_patients(feed.withColumns(missing), keep=("feed_seq",))
    )


def read_patient_history(table: VersionedTable) -> DataFrame:
    """Return one row per patient version, excluding the unchanged snapshots that the table also stores."""
    versions = table.read().filter(F.isnotnull("expiry_date"))
    key = versioned_key("patient_id", "effective_date").alias("patient_key")
    return versions.select(
        key,
        "patient_id",
        *TRACKED_COLUMNS,
        "effective_date",
        "expiry_date",
        "is_current"
    )


def _merge_patient_snapshots(table: VersionedTable, patients: DataFrame) -> Version:
    snapshot_keys = ["patient_id", "effective_date"]
    precedence = [
        F.isnull("feed_seq"),
        F.desc("loaded_at"),
        F.desc("feed_seq"),
        *TRACKED_COLUMNS,
    ]

    def build_history(df: DataFrame) -> DataFrame:
        return build_scd2_history(
            keep_first(df, snapshot_keys, precedence), *snapshot_keys, TRACKED_COLUMNS
        )

    updates = drop_null_keys(patients, snapshot_keys).select(
        *snapshot_keys, *TRACKED_COLUMNS, "loaded_at", "feed_seq"
    )
    return upsert_with_resolver(table, updates, "patient_id", build_history)
