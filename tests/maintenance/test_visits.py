from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_raw_df, collect_tuples
from wardhouse.maintenance import jobs, visits
from wardhouse.maintenance.changes import compact, delete_rows
from wardhouse.plans.staging import stg_appointments
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.tables import get_versioned_table


@pytest.fixture
def silver(spark, table):
    pending_visits = [
        {"visit_id": visit_id, "status": "Pending"} for visit_id in ("V1", "V2")
    ]
    visits.write_visits(
        table,
        stg_appointments(create_raw_df(spark, "appointments", *pending_visits)),
        datetime(2025, 1, 1),
    )
    return table


def merge_change(silver, feed_seq, visit_id, status, committed_at=None):
    change = {
        "feed_seq": feed_seq,
        "change_action": "INSERT",
        "visit_id": visit_id,
        "status": status,
    }
    return visits.merge_inserts(
        silver,
        visits.extract_feed_inserts(
            create_raw_df(silver.spark, "appointment_feed", change)
        ),
        committed_at,
    )


def collect_statuses(table):
    return to_multiset(table.read().select("visit_id", "status"))


def test_stage_visits_writes_sorted_files_with_disjoint_id_ranges(
    spark, table, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    visit_ids = [f"V{i * 37 % 200:03d}" for i in range(200)]
    raw_df = create_raw_df(
        spark,
        "appointments",
        *(
            {"visit_id": visit_id, "status": "pending"}
            for visit_id in [None, *visit_ids]
        ),
    )
    version = visits.stage_visits(table, raw_df)

    ids_per_file = [
        pq.read_table(path)["visit_id"].to_pylist()
        for path in sorted(table.paths(table.files(version.parts)))
    ]
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == sorted(visit_ids)
    assert version.cluster_by == ["visit_id"]
    assert to_multiset(table.read()) == to_multiset(stg_appointments(raw_df))


def test_merge_commits_one_version_without_rewriting_files_after_many_upserts(silver):
    empty_df = silver.read(merge_change(silver, 1, "V1", "booked")).limit(0)
    for _ in range(28):
        silver.upsert(silver.current(), empty_df, "visit_id")

    latest_version = merge_change(silver, 2, "V1", "completed")
    assert (
        latest_version.number,
        len(latest_version.upserts),
        latest_version.parts,
    ) == (31, 30, silver.version(1).parts)
    assert latest_version.cluster_by == ["visit_id"]
    assert collect_statuses(silver) == to_multiset(
        [("V1", "Completed"), ("V2", "Pending")]
    )


def test_status_changes_are_detected_across_delete_and_restore(silver):
    merge_change(silver, 1, "V1", None)
    merge_version = merge_change(silver, 2, "V3", "pending")
    delete_version = delete_rows(silver, F.col("visit_id") == "V2")
    restored_version = silver.restore(merge_version)

    expected_changes = [
        ("V1", "updated", "Pending", None),
        ("V3", "inserted", None, "Pending"),
    ]
    assert to_multiset(
        visits.get_status_changes(silver, silver.version(1), restored_version).drop(
            "loaded_at"
        )
    ) == to_multiset(expected_changes)
    assert to_multiset(
        visits.get_status_changes(silver, silver.version(1), delete_version).drop(
            "loaded_at"
        )
    ) == to_multiset([*expected_changes, ("V2", "deleted", "Pending", None)])


def test_expiry_report_includes_previously_expired_versions(silver):
    merge_change(silver, 1, "V1", "completed", datetime(2025, 1, 3))
    merge_change(silver, 2, "V3", "completed", datetime(2025, 1, 6))

    def expire(day):
        return sorted(
            collect_tuples(
                visits.expire_with_report(silver, datetime(2025, 1, day), 7).drop(
                    "committed_at"
                )
            )
        )

    assert expire(11) == [(1, 2, 0, False), (2, 2, 1, True), (3, 3, 2, True)]
    assert expire(31) == [(1, 2, 0, False), (2, 2, 1, False), (3, 3, 2, True)]


def test_fact_refresh_is_incremental_after_merges_and_full_after_delete(
    spark, silver, empty_dir, tmp_path
):
    fact_table = get_versioned_table(spark, str(tmp_path), "fact_visits")
    warehouse = Warehouse(spark, empty_dir)
    assert visits.refresh_fact(fact_table, silver, warehouse).operation == "replace"

    merge_change(silver, 1, "V1", "completed")
    merge_change(silver, 2, None, "no-show")
    refreshed_version = visits.refresh_fact(fact_table, silver, warehouse)
    assert collect_statuses(fact_table) == to_multiset(
        [("V1", "Completed"), ("V2", "Pending"), (None, "No-Show")]
    )
    assert fact_table.read(refreshed_version, refreshed_version.upserts).count() == 2
    assert visits.refresh_fact(fact_table, silver, warehouse) == refreshed_version

    delete_rows(silver, F.col("visit_id") == "V2")
    assert visits.refresh_fact(fact_table, silver, warehouse).operation == "replace"
    assert collect_statuses(fact_table) == to_multiset(
        [("V1", "Completed"), (None, "No-Show")]
    )


def test_newly_landed_visits_are_merged_once_regardless_of_load_timestamp(
    spark, tmp_path
):
    landing_table, silver = (
        get_versioned_table(spark, str(tmp_path), name)
        for name in ("appointments", visits.VISITS_TABLE)
    )

    def land_and_merge(day, **status_by_visit):
        load_metadata = {"_load_timestamp": datetime(2024, 1, day)}
        records = [
            load_metadata | {"visit_id": visit_id, "status": status}
            for visit_id, status in status_by_visit.items()
        ]
        landing_table.append(create_raw_df(spark, "appointments", *records))
        return jobs.merge_landed_visits(spark, str(tmp_path)).count()

    assert land_and_merge(9, V1="pending", V2="pending") == 1
    assert land_and_merge(2, V2="completed", V3="pending") == 2
    assert land_and_merge(3) == 2
    assert collect_statuses(silver) == to_multiset(
        [("V1", "Pending"), ("V2", "Completed"), ("V3", "Pending")]
    )
    assert silver.read(parts=silver.current().upserts).count() == 2


def test_silver_is_initialized_from_landing_table_not_stale_staging_table(
    spark, tmp_path
):
    landing_table, staging_table = (
        get_versioned_table(spark, str(tmp_path), name)
        for name in ("appointments", "stg_appointments")
    )
    staging_table.replace(
        stg_appointments(
            landing_table.read(
                landing_table.append(
                    create_raw_df(spark, "appointments", {"visit_id": "V1"})
                )
            )
        )
    )
    landing_table.append(create_raw_df(spark, "appointments", {"visit_id": "V2"}))

    jobs.merge_landed_visits(spark, str(tmp_path))
    assert collect_statuses(
        get_versioned_table(spark, str(tmp_path), visits.VISITS_TABLE)
    ) == to_multiset([("V1", None), ("V2", None)])
