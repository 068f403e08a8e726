"""Merge landed visits and the change feed into the silver visit table, and refresh the visit fact from it."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import timestamp_literal
from wardhouse.maintenance.changes import (
    ChangesUnavailableError,
    read_added_rows,
    read_upserted_rows,
    read_by_keys,
)
from wardhouse.maintenance.recovery import (
    count_by_version,
    describe_history,
    expire_versions,
    get_min_retained_version,
)
from wardhouse.operators.frames import conform_to_schema, drop_null_keys, union_all
from wardhouse.operators.layout import cluster_by_range
from wardhouse.operators.merge import MERGE_POSITION_COLUMNS, merge_upsert
from wardhouse.plans.landing import BulkLoad
from wardhouse.plans.marts import CLUSTER_KEYS, fact_visits
from wardhouse.plans.staging import STAGED_COLUMNS, standardise_visits, stg_appointments
from wardhouse.plans.warehouse import VISITS_TABLE, VISITS_VERSION, Warehouse
from wardhouse.sources.schemas import SOURCE_COLUMNS
from wardhouse.sources.tables import get_versioned_table
from wardhouse.sources.versioned import CommitMetadata, Version, VersionedTable

logger = logging.getLogger(__name__)

# Columns a feed row updates on an existing visit, and columns it leaves null on insert.
UPDATED_COLUMNS = ("status", "is_completed", "loaded_at")
INSERT_EXCLUDED_COLUMNS = ("visit_day_name", "diagnosis_desc", "created_at")

FEED_ORDER = ("loaded_at", "feed_seq")

_INSERTED_COLUMNS = [
    name
    for name in STAGED_COLUMNS["appointments"]
    if name not in INSERT_EXCLUDED_COLUMNS
]

# Commit metadata key for the last landing table version merged into the silver table.
_LANDED_VERSION = "landed_version"


def extract_feed_inserts(feed: DataFrame) -> DataFrame:
    """Return the feed's INSERT rows, standardised like staged visits. Rows with a null visit id are kept."""
    return standardise_visits(feed.filter(F.col("change_action") == "INSERT")).select(
        "feed_seq", *_INSERTED_COLUMNS
    )


def write_visits(
    table: VersionedTable,
    visits: DataFrame,
    commit_time: datetime | None = None,
    marks: CommitMetadata | None = None,
) -> Version:
    """Create or replace the silver visit table, clustered by the merge key ``visit_id``."""
    return table.replace(visits, cluster_by=["visit_id"], at=commit_time, marks=marks)


def stage_visits(
    table: VersionedTable, raw_visits: DataFrame, marks: CommitMetadata | None = None
) -> Version:
    """Stage raw visits and write them like ``write_visits``.

    Staging runs after the sort because a sort evaluates its input twice, first to sample range boundaries.
    """
    staged = stg_appointments(
        cluster_by_range(drop_null_keys(raw_visits, ["visit_id"]), ["visit_id"])
    )
    return table.replace(staged, cluster_by=["visit_id"], presorted=True, marks=marks)


def open_visits(warehouse: Warehouse) -> VersionedTable:
    """Return the warehouse's silver visit table, creating it from the landing table if it does not exist."""
    table = get_versioned_table(warehouse.spark, warehouse.data_dir, VISITS_TABLE)
    if not table.exists():
        loader = BulkLoad(warehouse.spark, warehouse.data_dir)
        version = loader.settled_version("appointments")
        raw_visits = (
            loader.tables["appointments"].read(version)
            if version.number
            else warehouse["appointments"]
        )
        # An unversioned source table becomes version 1 on the first load.
        stage_visits(table, raw_visits, marks={_LANDED_VERSION: version.number or 1})
    return table


def read_visits(table: VersionedTable, version: Version | None = None) -> DataFrame:
    """Read the silver visits without the internal merge position columns."""
    return table.read(version).drop(*MERGE_POSITION_COLUMNS)


def _apply_inserts(visits: DataFrame, inserts: DataFrame) -> DataFrame:
    return merge_upsert(visits, inserts, "visit_id", FEED_ORDER, UPDATED_COLUMNS)


def merge_inserts(
    table: VersionedTable,
    inserts: DataFrame,
    commit_time: datetime | None = None,
    marks: CommitMetadata | None = None,
) -> Version:
    """Upsert ``extract_feed_inserts`` rows in one commit: update existing visits' status and insert new visits.

    Only the affected visits are written, and no existing file is rewritten.
    """
    base = table.current()
    existing = read_by_keys(table, base, inserts.select("visit_id"))
    return table.upsert(
        base, _apply_inserts(existing, inserts), "visit_id", at=commit_time, marks=marks
    )


def merge_landed_rows(table: VersionedTable, loader: BulkLoad) -> Version:
    """Merge rows added to the landing table since it was last merged. Skip the commit if there are none.

    Rows are applied in load order regardless of timestamp, and within a load by load timestamp, creation
    time and the remaining columns. They override all earlier merges and are overridden by later feed rows.
    """
    base = table.current()
    landing = loader.tables["appointments"]
    settled = loader.settled_version("appointments")
    last_merged = base.marks.get(_LANDED_VERSION, 1)
    added = (
        read_added_rows(landing, landing.version(last_merged), settled)
        if settled.number > last_merged
        else None
    )
    if added is None or added.isEmpty():
        return base

    tiebreakers = [
        name for name in SOURCE_COLUMNS["appointments"] if name != "created_at"
    ]
    sequenced = added.withColumn(
        "place", F.struct("_added_by", "_load_timestamp", "created_at", *tiebreakers)
    )
    changes = standardise_visits(sequenced).select("place", *_INSERTED_COLUMNS)
    existing = read_by_keys(table, base, added.select("visit_id")).drop(
        *MERGE_POSITION_COLUMNS
    )
    merged = merge_upsert(
        existing, changes, "visit_id", ["place"], UPDATED_COLUMNS
    ).drop(*MERGE_POSITION_COLUMNS)
    return table.upsert(
        base,
        conform_to_schema(merged, base.schema),
        "visit_id",
        marks={_LANDED_VERSION: settled.number},
    )


def backfill_versions(
    table: VersionedTable,
    visits: DataFrame,
    feed: DataFrame,
    cutoffs: Sequence[datetime],
) -> None:
    """Commit one version at each cutoff time, containing the visits merged with the feed rows loaded before it."""
    inserts = extract_feed_inserts(feed)
    loaded_at = F.col("loaded_at")
    initial_batch = inserts.filter(loaded_at < timestamp_literal(cutoffs[0]))
    write_visits(
        table,
        visits if initial_batch.isEmpty() else _apply_inserts(visits, initial_batch),
        cutoffs[0],
    )
    for start, end in pairwise(cutoffs):
        is_in_batch = (loaded_at >= timestamp_literal(start)) & (
            loaded_at < timestamp_literal(end)
        )
        merge_inserts(table, inserts.filter(is_in_batch), end)


def get_status_changes(
    table: VersionedTable, old_version: Version, new_version: Version
) -> DataFrame:
    """Return the visit inserts, status updates and deletes between any two readable versions."""
    snapshots = union_all(
        table.read(version).select(
            "visit_id", "status", "loaded_at", F.lit(is_new).alias("is_new")
        )
        for version, is_new in ((old_version, False), (new_version, True))
    )
    is_new = F.col("is_new")
    visit_window = Window.partitionBy("visit_id")
    statuses = (
        drop_null_keys(snapshots, ["visit_id"])
        .groupBy("visit_id", "status")
        .agg(
            F.bool_or(~is_new).alias("was"),
            F.max(F.when(is_new, F.struct("loaded_at", "status"))).alias("now"),
        )
        .withColumns(
            {
                "was_known": F.bool_or("was").over(visit_window),
                "latest": F.max("now").over(visit_window),
            }
        )
    )
    is_inserted = ~F.col("was_known") & (F.col("now") == F.col("latest"))
    change_type = (
        F.when(is_inserted, "inserted")
        .when(F.isnull("latest"), "deleted")
        .otherwise("updated")
    )
    return statuses.filter(is_inserted | F.isnull("now")).select(
        "visit_id",
        change_type.alias("change_type"),
        F.when(F.col("was"), F.col("status")).alias("old_status"),
        F.col("latest.status").alias("new_status"),
        "latest.loaded_at",
    )


def expire_with_report(
    table: VersionedTable, now: datetime, retention_days: int
) -> DataFrame:
    """Expire old versions and report row counts for every version, counting the expiring ones before expiry.

    Counts for expired versions are saved in a sidecar table. They are null for versions expired by other means.
    """
    archive = VersionedTable(table.spark, f"{table.path}/_expired_counts")
    count_rows = partial(
        count_by_version,
        table,
        row_count=F.lit(True),
        completed_rows=F.col("is_completed"),
    )
    if expiring := range(
        table.oldest_retained(), get_min_retained_version(table, now, retention_days)
    ):
        archive.replace(
            union_all(
                [count_rows(expiring), *([archive.read()] if archive.exists() else [])]
            ).distinct()
        )
    expire_versions(table, now, retention_days)

    counts = count_rows(range(table.oldest_retained(), table.current().number + 1))
    counts = (
        counts.unionByName(archive.read()).distinct() if archive.exists() else counts
    )
    report = describe_history(table, newest=None).join(counts, "version_no", "left")
    return report.select(
        "version_no", "committed_at", "row_count", "completed_rows", "retained"
    )


def _build_fact_rows(
    visits: DataFrame, warehouse: Warehouse, cluster_by: Sequence[str] = ()
) -> DataFrame:
    return fact_visits(
        visits,
        *warehouse.read("stg_patients", "stg_doctors", "stg_departments"),
        cluster_by,
    )


def rebuild_fact(
    fact: VersionedTable, visits: VersionedTable, warehouse: Warehouse
) -> Version:
    """Fully rebuild the clustered visit fact table from the silver ``visits`` and the warehouse's dimensions."""
    source_version = visits.current()
    cluster_by = CLUSTER_KEYS["fact_visits"]
    fact_df = _build_fact_rows(
        read_visits(visits, source_version), warehouse, cluster_by
    )
    return fact.replace(
        fact_df,
        cluster_by=cluster_by,
        presorted=True,
        marks={VISITS_VERSION: source_version.number},
    )


def refresh_fact(
    fact: VersionedTable, visits: VersionedTable, warehouse: Warehouse
) -> Version:
    """Incrementally recompute the fact rows for visits merged since the last refresh.

    The refresh is idempotent and avoids a full scan of either table. It falls back to a full rebuild if
    the fact was not built from the silver table, or if silver has since had changes other than merges.
    """
    last_synced = fact.current().marks.get(VISITS_VERSION)
    source_version = visits.current()
    if last_synced is None:
        return rebuild_fact(fact, visits, warehouse)
    if last_synced == source_version.number:
        return fact.current()
    try:
        updates = _build_fact_rows(
            read_upserted_rows(visits, visits.version(last_synced), source_version),
            warehouse,
        )
    except ChangesUnavailableError as error:
        logger.warning("rebuilding %s in full: %s", fact.path, error)
        return rebuild_fact(fact, visits, warehouse)
    return fact.upsert(
        fact.current(),
        updates,
        "visit_id",
        marks={VISITS_VERSION: source_version.number},
    )
