"""Check that jobs minimise shuffle and write volume. The notes are synthetic random text."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.exports import RUN_DATE, write_exports
from tests.helpers import (
    to_multiset,
    get_final_plan,
    create_df,
    measure_shuffle_bytes,
    collect_tuples,
)
from wardhouse.maintenance.changes import read_by_keys
from wardhouse.maintenance.clustering import recluster
from wardhouse.maintenance.visits import rebuild_fact, stage_visits
from wardhouse.operators import sieve
from wardhouse.operators.frames import conform_to_schema
from wardhouse.operators.layout import cluster_by_range
from wardhouse.plans import jobs
from wardhouse.plans.ingest import run_ingest
from wardhouse.plans.marts import CLUSTER_KEYS
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality.data_tests import primary_key, run_suite, unique
from wardhouse.quality.profile import find_duplicate_keys
from wardhouse.quality.publishing import publish_with_quarantine
from wardhouse.sources.schemas import LANDING_SCHEMAS, SOURCE_COLUMNS
from wardhouse.sources.tables import read_table, get_versioned_table

NOTES = [(f"N{i:04}", random.Random(i).randbytes(500).hex()) for i in range(1000)]
NOTE_BYTES = sum(len(note) for _, note in NOTES)


def create_notes_df(spark, *extra_rows):
    return create_df(spark, "id string, note string", [*NOTES, *extra_rows])


def test_publishing_shuffles_only_rows_with_duplicate_keys(spark, tmp_path):
    models = {"notes": create_notes_df(spark, NOTES[1], ("N0002", "z"))}
    tests = primary_key("notes", "id")
    assert (
        measure_shuffle_bytes(
            spark, lambda: publish_with_quarantine(spark, models, tests, str(tmp_path))
        )
        < NOTE_BYTES / 4
    )
    assert to_multiset(
        read_table(spark, str(tmp_path), "published_notes")
    ) == to_multiset(NOTES)
    duplicates_df = read_table(spark, str(tmp_path), "quarantined_notes").filter(
        F.col("outcome") == "duplicate"
    )
    assert to_multiset(duplicates_df.select("id", "note")) == to_multiset(
        [NOTES[1], ("N0002", "z")]
    )


def test_changes_above_broadcast_threshold_do_not_shuffle_unchanged_rows(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    changed_rows = [("N0000", "first"), ("N0999", "last")]
    changes_df = create_df(spark, "id string, note string", changed_rows)
    version = table.upsert(
        table.replace(create_notes_df(spark, (None, "no id"))), changes_df, "id"
    )
    full_df = table.read()
    matched_df = read_by_keys(table, version, changes_df.select("id"))

    assert measure_shuffle_bytes(spark, full_df.collect) < NOTE_BYTES / 4
    assert measure_shuffle_bytes(spark, matched_df.collect) < NOTE_BYTES / 4
    assert (to_multiset(full_df), to_multiset(matched_df)) == (
        to_multiset([*changed_rows, *NOTES[1:-1], (None, "no id")]),
        to_multiset(changed_rows),
    )


def test_uniqueness_check_does_not_shuffle_unique_values(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    tables = {"notes": create_notes_df(spark, NOTES[1], ("a", None), ("b", None))}
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.extend(
            collect_tuples(run_suite(tables, unique("notes", "note")))
        ),
    )
    assert shuffle_bytes < NOTE_BYTES / 4
    assert results == [("notes", "note", "unique", 2, 1, False)]


def test_recluster_avoids_shuffling_hash_keys_and_preserves_mismatched_keys(
    spark, table
):
    key_expr = (
        "CASE id WHEN 1 THEN 'odd' WHEN 2 THEN NULL ELSE md5(string(id)) END AS lab_key"
    )
    df = spark.range(5000, numPartitions=1).selectExpr(
        key_expr, "string(id) AS lab_id", "id % 50 AS day"
    )
    table.replace(df, cluster_by=["day"])
    for _ in range(2):
        table.append(df)
    expected_rows = to_multiset(table.read())
    baseline_df = cluster_by_range(table.read(), ["day"])

    assert measure_shuffle_bytes(
        spark, lambda: recluster(table)
    ) < 0.6 * measure_shuffle_bytes(spark, baseline_df.toArrow)
    assert (table.current().operation, to_multiset(table.read())) == (
        "recluster",
        expected_rows,
    )


@pytest.fixture
def exports(tmp_path, configure):
    """Write the six exports. Lab results exceed the broadcast threshold and contain the notes plus one duplicate."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    export_dir = write_exports(tmp_path / "exports")
    records = [f"{lab_id},,,,,,{note},,,,," for lab_id, note in (*NOTES, NOTES[1])]
    (tmp_path / "exports/lab_results.csv").write_text(
        "\n".join([",".join(SOURCE_COLUMNS["lab_results"]), *records])
    )
    return export_dir


def test_ingest_shuffles_only_rows_with_duplicate_keys(spark, exports, tmp_path):
    assert (
        measure_shuffle_bytes(
            spark, lambda: jobs.ingest_exports(spark, exports, str(tmp_path), RUN_DATE)
        )
        < NOTE_BYTES / 4
    )
    assert to_multiset(
        read_table(spark, str(tmp_path), "cleaned_lab_results").select(
            "lab_id", "result_value"
        )
    ) == to_multiset(NOTES)
    report = read_table(spark, str(tmp_path), "quality_lab_results").first()
    assert (report.total_rows, report.duplicate_ids, report.null_counts["unit"]) == (
        1001,
        1,
        1001,
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build six-row landing tables with duplicate patient and doctor IDs. Some patients have no usable version."""
    landing_dir = tmp_path_factory.mktemp("landing")
    df = spark.range(6, numPartitions=1).selectExpr(
        *[f"id AS {name}_id" for name in ("visit", "lab", "billing", "department")],
        *[f"id % 4 AS {name}_id" for name in ("patient", "doctor")],
        *[
            f"make_date(2024, nullif(id, 0), 1) AS {name}_date"
            for name in ("visit", "test", "billing", "effective")
        ],
        "if(id = 3, 'N', 'Y') AS is_current",
    )
    for name, schema in LANDING_SCHEMAS.items():
        conform_to_schema(df, schema).write.parquet(
            str(landing_dir / f"{name}.parquet")
        )
    return Warehouse(spark, str(landing_dir))


@pytest.mark.parametrize("fact", CLUSTER_KEYS)
def test_clustered_fact_preserves_rows_and_hashes_keys_after_final_shuffle(
    warehouse, fact
):
    post_shuffle_plan, _, pre_shuffle_plan = get_final_plan(
        warehouse.clustered(fact)
    ).partition("Exchange rangepartitioning")
    assert (
        "md5" in post_shuffle_plan
        and pre_shuffle_plan
        and "md5" not in pre_shuffle_plan
    )
    assert to_multiset(warehouse.clustered(fact)) == to_multiset(warehouse[fact])


def test_visit_fact_rebuild_shuffles_less_than_total_hash_key_size(
    spark, warehouse, tmp_path
):
    silver_table, fact_table = (
        get_versioned_table(spark, str(tmp_path), name) for name in ("silver", "fact")
    )
    id_exprs = [
        f"concat('{name[0]}', id) AS {name}_id"
        for name in ("visit", "patient", "doctor")
    ]
    stage_visits(
        silver_table,
        conform_to_schema(
            spark.range(5000, numPartitions=1).selectExpr(*id_exprs),
            LANDING_SCHEMAS["appointments"],
        ),
    )

    assert (
        measure_shuffle_bytes(
            spark, lambda: rebuild_fact(fact_table, silver_table, warehouse)
        )
        < 5000 * 3 * 32
    )
    assert (
        fact_table.read()
        .filter("visit_key = md5(visit_id) AND patient_key = md5(patient_id)")
        .count()
        == 5000
    )


def test_csv_table_is_stored_as_gzip_with_header(spark, table):
    (path,) = table.paths(
        table.files(
            table.replace(create_notes_df(spark).coalesce(1), file_format="csv").parts
        )
    )
    assert gzip.decompress(Path(path).read_bytes()).decode().splitlines() == [
        "id,note",
        *map(",".join, NOTES),
    ]
    assert to_multiset(table.read()) == to_multiset(NOTES)


def find_duplicate_lab_keys(spark):
    df = create_notes_df(spark, ("N0002", "z"), (None, "a"), (None, "b")).toDF(
        "lab_id", "result_value"
    )
    return collect_tuples(
        find_duplicate_keys(
            {"lab_results": conform_to_schema(df, LANDING_SCHEMAS["lab_results"])}
        )
    )


def test_duplicate_report_shuffles_only_rows_with_duplicate_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    report = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: report.extend(find_duplicate_lab_keys(spark))
        )
        < NOTE_BYTES / 4
    )
    assert report == [("lab_results", "N0002", 2, 2, "result_value", 0)]


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        sieve, "_fingerprint", lambda key: F.pmod(F.xxhash64(key), F.lit(7))
    )
    assert find_duplicate_lab_keys(spark) == [
        ("lab_results", "N0002", 2, 2, "result_value", 0)
    ]


def test_export_cleaned_shuffles_only_rows_with_duplicate_keys(
    spark, exports, tmp_path
):
    upload_dir = tmp_path / "upload"
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: jobs.export_cleaned(
            spark, exports, str(upload_dir), RUN_DATE, max_rows=300
        ),
    )
    assert shuffle_bytes < NOTE_BYTES / 4
    lines_per_file = [
        path.read_text().splitlines()[1:]
        for path in upload_dir.glob("LAB_RESULTS/*.csv")
    ]
    assert sorted(
        line.partition(",")[0] for lines in lines_per_file for line in lines
    ) == [lab_id for lab_id, _ in NOTES]
    assert max(map(len, lines_per_file)) == 300


def test_small_export_ingest_writes_one_file_and_matches_large_export_results(
    spark, tmp_path, configure
):
    export_dir = write_exports(tmp_path / "exports")
    table_names = ["patients", "appointments", "lab_results", "billing"]

    def ingest():
        results = run_ingest(
            spark, export_dir, str(tmp_path), RUN_DATE, table_names
        ).values()
        return [
            (to_multiset(result.cleaned), result.report.first()) for result in results
        ]

    small_export_results = ingest()
    assert (
        len(read_table(spark, str(tmp_path), "cleaned_appointments").inputFiles()) == 1
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert ingest() == small_export_results
