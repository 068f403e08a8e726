"""Data profiling for the source exports and landing tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.dates import hours_between, timestamp_literal
from wardhouse.functions.parsing import parse_as, safe_date
from wardhouse.functions.text import null_if_word
from wardhouse.operators.frames import drop_null_keys, create_literal_df, union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.sieve import split_possible_duplicates
from wardhouse.plans.silver import CHECKS
from wardhouse.plans.staging import PARSERS
from wardhouse.session import run_concurrently
from wardhouse.sources.schemas import (
    KEYS,
    SOURCE_COLUMNS,
    SOURCE_SCHEMAS,
    get_source_columns,
)
from wardhouse.sources.scratch import materialize

# The business date column of each table. Doctors and departments have none.
BUSINESS_DATES = {
    "patients": "effective_date",
    "appointments": "visit_date",
    "lab_results": "test_date",
    "billing": "billing_date",
}

# A record is late, or very late, if it is loaded more than this many days after its business date.
LATE_DAYS = 1
VERY_LATE_DAYS = 30


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and percentage of each source column with nulls, using the ingest parsing rules."""

    def profile_table(table: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[table]
        non_null_counts = [
            F.count(parse_as(null_if_word(field.name, [""]), field.dataType)).alias(
                field.name
            )
            for field in schema
        ]
        counts_df = tables[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("total_rows"),
            *non_null_counts
        )
        return counts_df.unpivot(
            ["table_name", "total_rows"], schema.names, "column_name", "filled"
        )

    null_count = F.col("total_rows") - F.col("filled")
    return (
        union_all(map(profile_table, tables))
        .filter(null_count > 0)
        .select(
            "table_name",
            "column_name",
            null_count.alias("null_count"),
            "total_rows",
            (null_count * 100 / F.col("total_rows")).alias("null_pct"),
        )
    )


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, plus a ``TOTAL`` row. No columns are read."""
    counts_df = union_all(
        df.agg(F.lit(table.upper()).alias("table"), F.count("*").alias("rows"))
        for table, df in tables.items()
    )
    exploded_df = counts_df.select(
        F.explode(F.array("table", F.lit("TOTAL"))).alias("table_name"), "rows"
    )
    return exploded_df.groupBy("table_name").agg(F.sum("rows").alias("row_count"))


def _get_duplicate_candidates(rows: DataFrame, table: str) -> DataFrame:
    """Return the rows whose key may be duplicated, in a schema common to all tables."""
    candidates_df, _ = split_possible_duplicates(
        drop_null_keys(rows, [KEYS[table]]), KEYS[table]
    )
    return candidates_df.select(
        F.col(KEYS[table]).alias("key_value"),
        F.lit(table).alias("table_name"),
        F.array(*SOURCE_COLUMNS[table]).alias("fields"),
        "_load_timestamp",
    )


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per duplicate key with its row count, distinct variant count, differing columns and load count.

    Duplicates are detected from the key columns alone. Rows are then compared with the minimum row for their
    key rather than pairwise: a column has conflicting values if and only if some row differs from that one.
    """
    key_columns = ["key_value", "table_name"]
    spark = next(iter(tables.values())).sparkSession
    tasks = [
        partial(_get_duplicate_candidates, df, table) for table, df in tables.items()
    ]
    candidates_df = materialize(
        union_all(run_concurrently(spark, tasks)), "repeated-rows"
    )
    key_counts_df = candidates_df.groupBy(key_columns).agg(
        F.count("*").alias("copies"),
        F.count_distinct("_load_timestamp").alias("load_count"),
    )

    variants_df = candidates_df.select(*key_columns, "fields").distinct()
    field_indices = range(max(len(SOURCE_COLUMNS[table]) for table in tables))
    conflict_flags = F.array(
        *[
            F.bool_or(~F.equal_null(F.get("fields", index), F.get("least", index)))
            for index in field_indices
        ]
    )
    conflicts_df = (
        lookup_join(
            variants_df,
            variants_df.groupBy(key_columns).agg(F.min("fields").alias("least")),
            key_columns,
        )
        .groupBy(key_columns)
        .agg(F.count("*").alias("variants"), conflict_flags.alias("differs"))
    )

    differing_columns = F.filter(
        get_source_columns("table_name"), lambda _, index: F.get("differs", index)
    )
    duplicate_keys_df = key_counts_df.filter(F.col("copies") > 1)
    return duplicate_keys_df.join(conflicts_df, key_columns).select(
        "table_name",
        "key_value",
        "copies",
        "variants",
        F.array_join(differing_columns, ",").alias("differing_columns"),
        "load_count",
    )


def profile_parse_failures(rows: DataFrame, table: str) -> DataFrame:
    """Return null, parsed and failed counts and the most frequent unparseable value per column parsed in staging."""

    def build_parse_result(name: str) -> Column:
        unparseable_value = F.when(PARSERS[table][name](name).isNull(), F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(name).alias("is_null"),
            unparseable_value.alias("failure"),
        )

    results_df = drop_null_keys(rows, [KEYS[table]]).select(
        F.inline(F.array(*map(build_parse_result, PARSERS[table])))
    )
    column_names_df = create_literal_df(
        rows.sparkSession,
        [{"column_name": name} for name in PARSERS[table]],
        "column_name string",
    )
    row_count = F.col("count")
    is_null = F.col("is_null")
    is_failure = F.isnotnull("failure")
    return (
        union_all([results_df.groupBy(results_df.columns).count(), column_names_df])
        .groupBy(F.lit(table).alias("table_name"), "column_name")
        .agg(
            total(F.when(is_null, row_count)).alias("null_rows"),
            total(F.when(~is_null & ~is_failure, row_count)).alias("parsed_rows"),
            total(F.when(is_failure, row_count)).alias("failed_rows"),
            F.min(F.when(is_failure, F.struct(-row_count, "failure")))["failure"].alias(
                "top_failure"
            ),
        )
    )


def profile_nullified_values(staged_df: DataFrame, table: str) -> DataFrame:
    """Return the count and range of the values that the silver checks set to null, per affected column."""

    def profile_column(name: str) -> Column:
        nullified_value = F.when(CHECKS[table][name](name).isNull(), F.col(name)).cast(
            "decimal(12,2)"
        )
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked_values"),
            F.count(nullified_value).alias("voided_values"),
            F.min(nullified_value).alias("least_voided"),
            F.max(nullified_value).alias("greatest_voided"),
        )

    profiles_df = staged_df.agg(
        F.array(*map(profile_column, CHECKS[table])).alias("columns")
    )
    return profiles_df.select(F.inline("columns")).filter(F.col("voided_values") > 0)


def measure_freshness(rows: DataFrame, table: str, now: datetime) -> DataFrame:
    """Return one row with a landing table's last load time and its counts of late-arriving records."""
    business_date = (
        safe_date(BUSINESS_DATES[table])
        if table in BUSINESS_DATES
        else F.lit(None).cast("date")
    )
    load_lag_df = rows.select(
        "_load_timestamp",
        F.datediff(F.col("_load_timestamp").cast("date"), business_date).alias("lag"),
    )
    return load_lag_df.agg(
        F.lit(table).alias("table_name"),
        F.max("_load_timestamp").alias("last_loaded_at"),
        hours_between(F.max("_load_timestamp"), timestamp_literal(now)).alias(
            "age_hours"
        ),
        F.count("lag").alias("dated_rows"),
        F.count_if(F.col("lag") > LATE_DAYS).alias("late_rows"),
        F.count_if(F.col("lag") > VERY_LATE_DAYS).alias("very_late_rows"),
    )
