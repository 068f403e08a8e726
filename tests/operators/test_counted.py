from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, collect_tuples
from wardhouse.operators.counted import get_row_weight, join_weighted, with_unit_weight
from wardhouse.plans.warehouse import Warehouse


def test_weighted_join_counts_duplicates_without_row_explosion(spark):
    duplicates_df = spark.range(100_000).select(F.lit("hot").alias("id"))
    joined_df = join_weighted(
        join_weighted(with_unit_weight(duplicates_df), duplicates_df, ["id"]),
        duplicates_df,
        ["id"],
    )
    assert collect_tuples(
        joined_df.agg(F.count("*"), F.sum(get_row_weight(joined_df)))
    ) == [(100_000, 100_000**3)]


@pytest.mark.parametrize(
    ("name", "patient_key"),
    [
        ("fact_visits", True),
        ("fact_visits", False),
        ("fact_billing", True),
        ("fact_lab_results", True),
    ],
)
def test_weighted_fact_expands_to_original_fact_rows(
    spark, awkward_dir, name, patient_key
):
    warehouse = Warehouse(spark, awkward_dir)
    row_counts = Counter()
    weighted_rows = collect_tuples(warehouse.counted(name, patient_key=patient_key))
    for *row, weight in weighted_rows:
        row_counts[tuple(row)] += weight

    assert row_counts == to_multiset(
        warehouse[name] if patient_key else warehouse[name].drop("patient_key")
    )
    assert len(weighted_rows) < row_counts.total()
