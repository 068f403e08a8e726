"""Revenue and accounts receivable reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import sum_money, total
from wardhouse.functions.dates import date_literal
from wardhouse.functions.rules import bucketize
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.operators.ranking import keep_first

# Aging buckets for open bills, and the lower bound in days of each bucket after the first.
AGE_BUCKETS = ("future", "0-30", "31-60", "61-90", "91+")
AGE_BUCKET_EDGES = (0, 31, 61, 91)


def revenue_rollup(bills: DataFrame) -> DataFrame:
    """Sum amounts by year, insurance type and visit type (level 0), and roll up to the grand total (level 3).

    Subtotals are computed from the finest grain, so each bill is aggregated once instead of four times.
    """
    group_columns = ["billing_year", "insurance_type", "visit_type"]
    base_totals = (
        bills.withColumn("billing_year", F.year("billing_date"))
        .groupBy(group_columns)
        .agg(
            F.count("*").alias("bill_rows"),
            F.sum("total_amount").alias("billed"),
            F.sum("insurance_covered").alias("covered"),
            F.sum("patient_due").alias("due"),
            F.sum(F.when(F.col("is_paid"), F.col("total_amount"))).alias("paid"),
        )
    )
    amounts = [
        sum_money(name).alias(name) for name in ("billed", "covered", "due", "paid")
    ]
    coverage_share = F.try_divide(
        sum_money("covered").cast("double"), sum_money("billed").cast("double")
    )
    rollup_level = F.bit_count(F.grouping_id()).alias("rollup_level")

    # A rollup of empty input has no grand total. A placeholder row guarantees one; its own groups are filtered out.
    placeholder = create_literal_df(
        bills.sparkSession, [{"bill_rows": 0}], "bill_rows bigint"
    )
    return (
        union_all([base_totals, placeholder])
        .rollup(*group_columns)
        .agg(
            rollup_level,
            total("bill_rows").alias("bill_rows"),
            *amounts,
            coverage_share.alias("coverage_share")
        )
        .filter(
            (F.col("bill_rows") > 0) | (F.col("rollup_level") == len(group_columns))
        )
        .select("rollup_level", *base_totals.columns, "coverage_share")
    )


def receivables_aging(bills: DataFrame, run_date: date) -> DataFrame:
    """Sum pending and overdue patient balances by insurance type, risk and age, using each bill's latest record."""
    tie_breakers = ("payment_status", "patient_due", "billing_date", "insurance_type")
    latest_bills = keep_first(
        bills,
        ["billing_id"],
        [F.desc("loaded_at"), *map(F.asc_nulls_last, tie_breakers)],
    )
    age_days = F.datediff(date_literal(run_date), "billing_date")
    age_bucket = F.when(age_days.isNull(), "undated").otherwise(
        bucketize(age_days, AGE_BUCKET_EDGES, AGE_BUCKETS)
    )
    return (
        latest_bills.filter(
            F.col("collection_risk").isin("High", "Medium") & (F.col("patient_due") > 0)
        )
        .groupBy("insurance_type", "collection_risk", age_bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("bills"),
            sum_money("patient_due").alias("amount_due"),
            F.max(age_days).alias("oldest_days"),
        )
    )
