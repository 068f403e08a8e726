"""Compare approximate aggregates with exact results, on inputs too large for a sketch to retain every value."""

from collections import Counter

import pytest

from tests.compare import run_sql
from tests.helpers import to_multiset, collect_tuples
from wardhouse.reports import approximate, queries
from wardhouse.sql_specs import render_sql_spec

QUANTILES = (0.5, 0.9, 0.99)


@pytest.fixture
def visits(spark):
    return spark.range(600_000, numPartitions=3).selectExpr(
        "cast(NULL AS string) AS department",
        "cast(2021 + id DIV 200000 AS int) AS visit_year",
        "DATE '2021-01-01' AS visit_date",
        "concat('P', id % 250000) AS patient_id",
    )


def test_distinct_patients_rollup_counts_each_patient_once(visits):
    estimates = {
        year: (row_count, patient_count)
        for _, year, row_count, patient_count in collect_tuples(
            approximate.approx_distinct_patients(visits)
        )
    }
    assert estimates == {
        **dict.fromkeys(
            (2021, 2022, 2023), (200_000, pytest.approx(200_000, rel=0.05))
        ),
        None: (600_000, pytest.approx(250_000, rel=0.05)),
    }


def test_distinct_estimate_ignores_duplicates_and_row_order(visits):
    def collect_estimates(df):
        return to_multiset(approximate.approx_distinct_patients(df).drop("visit_rows"))

    assert collect_estimates(visits.union(visits).repartition(5)) == collect_estimates(
        visits
    )


def test_percentile_rank_error_is_within_tolerance(spark):
    bills_df = spark.range(-100, 300_001, numPartitions=6).selectExpr(
        "'Opd' AS visit_type",
        "cast(NULL AS string) AS insurance_type",
        "cast(id AS decimal(12,2)) AS total_amount",
    )
    assert [
        tuple(map(float, row[2:]))
        for row in collect_tuples(approximate.approx_bill_percentiles(bills_df))
    ] == [
        (
            300_000,
            *[pytest.approx(quantile * 300_000, abs=300) for quantile in QUANTILES],
        )
    ]


def test_finds_frequent_patients_in_high_cardinality_input(spark):
    df = spark.range(500_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 100 > 66 THEN 'a third'
                WHEN id % 100 = 1 AND id < 245000 THEN 'too rare' ELSE concat('P', id) END AS patient_id"""
    )
    frequent_df = approximate.approx_frequent_patients({"labs": df}, share=0.01)
    assert dict(
        collect_tuples(frequent_df.select("patient_id", "approx_rows"))
    ) == pytest.approx({"one percent": 5_000, "a third": 165_000}, abs=2_500)


def test_distinct_patients_accuracy_on_full_tables(spark, any_dir):
    exact = run_sql(
        f"""SELECT department, visit_year, count(*) AS n, count(DISTINCT patient_id) AS patients
            FROM ({render_sql_spec("stg_appointments")}) WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL
            GROUP BY department, ROLLUP (visit_year)""",
        any_dir,
    )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_distinct_patients(spark, any_dir))
    } == {
        (row["department"], row["visit_year"]): (
            row["n"],
            pytest.approx(row["patients"], rel=0.05),
        )
        for row in exact.to_pylist()
    }


def test_percentile_accuracy_on_full_tables(spark, any_dir):
    exact = run_sql(
        f"""SELECT visit_type, insurance_type, list(total_amount ORDER BY total_amount) AS amounts
            FROM ({render_sql_spec("stg_billing")}) WHERE total_amount > 0 GROUP BY ALL""",
        any_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_bill_percentiles(spark, any_dir))
    }
    assert len(estimates) == exact.num_rows
    for group in exact.to_pylist():
        row_count, *quantile_estimates = estimates[
            group["visit_type"], group["insurance_type"]
        ]
        assert row_count == len(group["amounts"])
        for quantile, estimate in zip(QUANTILES, quantile_estimates, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(group["amounts"], 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )


def test_frequent_patients_accuracy_on_full_tables(spark, any_dir):
    exact_counts = Counter(
        run_sql("FROM lab_results WHERE patient_id IS NOT NULL", any_dir)[
            "patient_id"
        ].to_pylist()
    )
    frequent_df = queries.approx_frequent_patients(spark, any_dir).filter(
        "table_name = 'lab_results'"
    )
    estimates = dict(collect_tuples(frequent_df.select("patient_id", "approx_rows")))
    margin = 0.005 * exact_counts.total()

    assert all(
        patient_id in estimates
        for patient_id, row_count in exact_counts.items()
        if row_count >= 2 * margin
    )
    assert all(
        exact_counts[patient_id] >= margin >= abs(estimate - exact_counts[patient_id])
        for patient_id, estimate in estimates.items()
    )
