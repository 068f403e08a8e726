"""Check the physical plan properties that jobs need to scale: pruned scans, no Python UDFs and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_final_plan
from wardhouse.governance import queries as governance
from wardhouse.operators.frames import conform_to_schema
from wardhouse.plans import marts, staging
from wardhouse.plans.warehouse import Warehouse
from wardhouse.quality import queries as quality
from wardhouse.reports import queries as reports
from wardhouse.sources.schemas import LANDING_SCHEMAS, SOURCE_TABLES

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
MAX_COMPILED_METHOD_BYTES = 8000

JOIN_QUERIES = [
    governance.governed_doctor_worklist,
    governance.row_policy_audit,
    governance.visits_row_policy,
    quality.billing_reconciliation,
    quality.duplicate_key_report,
    quality.fan_out_report,
    quality.orphan_references,
    reports.daily_visit_calendar,
    reports.department_monthly_activity,
    reports.doctor_scorecard,
    reports.missed_follow_ups,
    reports.patient_summary,
    reports.readmission_rates,
    reports.top_diagnoses_by_age_group,
    reports.visit_drill_across,
]


def capture_explain(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("query", JOIN_QUERIES, ids=lambda query: query.__name__)
def test_queries_use_equi_joins_without_forced_broadcast(
    spark, sample_dir, configure, capsys, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall(
        "Broadcast|Cartesian|Python|InPandas",
        capture_explain(query(spark, sample_dir), capsys),
    )


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_staging_uses_predicate_pushdown_without_shuffle(
    spark, sample_dir, capsys, name
):
    plan = capture_explain(Warehouse(spark, sample_dir)[f"stg_{name}"], capsys)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_report_prunes_columns_through_all_views(spark, sample_dir, capsys):
    plan = capture_explain(
        reports.visits_by_period(spark, sample_dir), capsys, "formatted"
    )
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", plan.replace(":string", ""))
    ) == {
        "visit_id,patient_id,doctor_id,department,visit_date,duration_minutes",
        "patient_id,is_current",
        "doctor_id",
        "department_id,department_name",
    }


def test_monthly_report_does_not_scan_patients_or_doctors(spark, sample_dir):
    files = reports.department_monthly_activity(spark, sample_dir).inputFiles()
    assert {path.rpartition("/")[2] for path in files} == {
        "appointments.parquet",
        "departments.parquet",
    }


def test_visits_avoid_shuffle_join_when_patients_and_doctors_exceed_broadcast_threshold(
    spark, medium_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2500"})
    assert "SortMergeJoin" in capture_explain(
        Warehouse(spark, medium_dir)["fact_billing"], capsys
    )
    assert "SortMergeJoin" not in capture_explain(
        reports.visits_by_period(spark, medium_dir), capsys
    )


def test_row_policy_applies_semi_joins_before_outer_joins(spark, sample_dir, capsys):
    joins_from_last_to_first = re.findall(
        "LeftOuter|LeftSemi",
        capture_explain(governance.visits_row_policy(spark, sample_dir), capsys),
    )
    assert joins_from_last_to_first == ["LeftOuter"] * 3 + ["LeftSemi"] * 2


@pytest.mark.parametrize(
    "model",
    ["dim_patient", "dim_doctor", "fact_visits", "fact_billing", "fact_lab_results"],
)
def test_codegen_method_size_stays_well_below_jit_limit(
    spark, sample_dir, configure, capsys, model
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        capture_explain(Warehouse(spark, sample_dir)[model], capsys, "codegen"),
    )
    assert max(map(int, method_sizes)) < 0.8 * MAX_COMPILED_METHOD_BYTES


def test_fact_join_splits_skewed_partition_even_when_followed_by_group_by_patient(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(60_000, numPartitions=8)
    labs_df = ids_df.selectExpr(
        "md5(string(id)) AS lab_id", "if(id % 3 = 0, 0, id) AS patient_id"
    )
    patients_df = ids_df.selectExpr("id AS patient_id", "'Y' AS is_current")
    fact_df = marts.fact_lab_results(
        staging.stg_lab_results(
            conform_to_schema(labs_df, LANDING_SCHEMAS["lab_results"])
        ),
        staging.stg_patients(
            conform_to_schema(patients_df, LANDING_SCHEMAS["patients"])
        ),
    )
    assert "skew=true" in get_final_plan(
        fact_df.groupBy("patient_id").agg(F.count("*"), F.max("lab_key"))
    )
