"""Approximate dashboard metrics from mergeable sketches, which need one scan and shuffle a few kilobytes per group."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import drop_null_keys, union_all

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_patients(visits: DataFrame) -> DataFrame:
    """Estimate distinct patients per department and year. A null year marks the total across all years.

    The total merges the yearly HLL sketches. Ids are hashed first because sketches ignore empty strings.
    """
    yearly_sketches = (
        drop_null_keys(visits, ["patient_id", "visit_date"])
        .groupBy("department", "visit_year")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), _HLL_LOG_REGISTERS).alias(
                "sketch"
            ),
        )
    )
    # An unmerged sketch's estimate depends on input order. A union with itself removes that dependency.
    merged_sketch = F.hll_union_agg("sketch")
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return yearly_sketches.groupingSets(
        [["department", "visit_year"], ["department"]], "department", "visit_year"
    ).agg(F.sum("rows").alias("visit_rows"), estimate.alias("approx_patients"))


def approx_bill_percentiles(bills: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of positive bill totals per visit type and insurance type."""
    quantiles = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        bills.filter(F.col("total_amount") > 0)
        .groupBy("visit_type", "insurance_type")
        .agg(
            F.count("*").alias("bill_rows"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_frequent_patients(
    tables: Mapping[str, DataFrame], share: float
) -> DataFrame:
    """Return every patient id with at least ``share`` of a table's rows, and none with less than half that.

    The sketch tracks enough ids to keep the frequency error below ``share / 10``, so a threshold of
    ``0.75 * share`` separates the two groups.
    """
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    frequent_items = F.expr(f"approx_top_k(patient_id, {top_k}, {max_items_tracked})")
    sketches = union_all(
        drop_null_keys(df, ["patient_id"]).agg(
            F.lit(table).alias("table_name"),
            frequent_items.alias("frequent"),
            F.count("*").alias("total_rows"),
        )
        for table, df in tables.items()
    )
    candidates = sketches.select(
        "table_name",
        F.inline("frequent").alias("patient_id", "approx_rows"),
        "total_rows",
    )
    return candidates.filter(
        F.col("approx_rows") >= F.col("total_rows") * (0.75 * share)
    )
