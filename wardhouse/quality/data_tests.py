"""Declarative data tests and a suite runner that evaluates all tests on a table together."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.operators.counted import get_row_weight, is_weighted
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.operators.sieve import flag_possible_duplicates
from wardhouse.sources.scratch import is_broadcastable
from wardhouse.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

_TEST_ID_COLUMNS = ["table_name", "column_name", "test_name"]


@dataclass(frozen=True)
class DataTest:
    """An assertion on one column. Only ``not_null`` fails on nulls; values are compared exactly."""

    table: str
    column: str
    kind: str
    values: tuple[str | int, ...] = ()


def not_null(table: str, *columns: str) -> list[DataTest]:
    """Declare a not-null test for each of the columns."""
    return [DataTest(table, column, "not_null") for column in columns]


def unique(table: str, column: str) -> list[DataTest]:
    """Declare a test that the column's non-null values are unique."""
    return [DataTest(table, column, "unique")]


def primary_key(table: str, column: str) -> list[DataTest]:
    """Declare not-null and uniqueness tests for the column."""
    return not_null(table, column) + unique(table, column)


def accepted_values(
    table: str, column: str, values: Sequence[str | int]
) -> list[DataTest]:
    """Declare a test that every non-null value in the column is one of ``values``."""
    return [DataTest(table, column, "accepted_values", tuple(values))]


def _is_failure_candidate(test: DataTest) -> Column:
    value = F.col(test.column)
    match test.kind:
        case "not_null":
            return value.isNull()
        case "unique":
            return value.isNotNull()
        case "accepted_values":
            return ~value.isin(*test.values)
    raise ValueError(f"unknown kind of test: {test.kind}")


def get_failed_row_tests(tests: Sequence[DataTest]) -> Column:
    """Return the names of the row-level tests that a row fails, such as ``not_null(age)``. Ignores ``unique`` tests."""
    row_level_tests = [test for test in tests if test.kind != "unique"]
    return F.array_compact(
        F.array(
            *[
                F.when(
                    _is_failure_candidate(test), F.lit(f"{test.kind}({test.column})")
                )
                for test in row_level_tests
            ]
        )
    )


def get_duplicate_flag_name(column: str) -> str:
    """Return the column name for a precomputed ``flag_possible_duplicates`` flag, which is reused if present."""
    return f"_repeats_{column}"


def _build_test_metadata(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    records = [
        {
            "test_no": test_no,
            "table_name": test.table,
            "column_name": test.column,
            "test_name": test.kind,
        }
        for test_no, test in enumerate(tests)
    ]
    schema = "test_no int, table_name string, column_name string, test_name string"
    return create_literal_df(tables[tests[0].table].sparkSession, records, schema)


def _is_large(df: DataFrame) -> bool:
    """Return whether duplicate prefiltering is worthwhile. Excludes weighted rows, as one may represent duplicates."""
    return not is_weighted(df) and not is_broadcastable(df)


def _aggregate_failures(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest], **min_columns: str
) -> DataFrame:
    """Return the ``row_count`` per test number and failing value, plus the minimums of ``min_columns`` (alias=column).

    A row yields an entry only for the tests that it may fail, so values that pass ``not_null`` and
    ``accepted_values`` tests never reach the shuffle, and equal values are pre-aggregated before it. In a
    large table, a prefilter on short hashes first removes the values that are definitely unique.
    """
    prefiltered_test_nos = [
        test_no
        for test_no, test in enumerate(tests)
        if test.kind == "unique" and _is_large(tables[test.table])
    ]

    def build_entry(test_no: int, test: DataTest) -> Column:
        value = F.col(test.column).cast("string")
        may_fail = (
            _is_failure_candidate(test) & F.col(get_duplicate_flag_name(test.column))
            if test_no in prefiltered_test_nos
            else _is_failure_candidate(test)
        )
        return F.when(
            may_fail, F.struct(F.lit(test_no).alias("no"), value.alias("value"))
        )

    def scan_table(table: str) -> DataFrame:
        entries = [
            build_entry(test_no, test)
            for test_no, test in enumerate(tests)
            if test.table == table
        ]
        df = tables[table]
        for column in (
            tests[test_no].column
            for test_no in prefiltered_test_nos
            if tests[test_no].table == table
        ):
            if get_duplicate_flag_name(column) not in df.columns:
                df = flag_possible_duplicates(
                    df, column, get_duplicate_flag_name(column)
                )
        candidates_df = df.withColumn("entry", F.explode(F.array(*entries))).filter(
            F.isnotnull("entry")
        )
        return candidates_df.select(
            "entry", get_row_weight(df).alias("row_count"), *min_columns.values()
        )

    def count_candidates(table_names: Sequence[str]) -> DataFrame:
        entries_df = union_all(map(scan_table, table_names))
        grouped = entries_df.groupBy(
            F.col("entry.no").alias("test_no"),
            F.col("entry.value").alias("failing_value"),
        )
        return grouped.agg(
            F.sum("row_count").alias("row_count"),
            *[F.min(min_columns[name]).alias(name) for name in min_columns],
        )

    # Small and prefiltered tables yield few entries and share one shuffle. Weighted tables emit every key, so each gets its own.
    tested_tables = dict.fromkeys(test.table for test in tests)
    unweighted_tables = [
        name for name in tested_tables if not is_weighted(tables[name])
    ]
    batches = [
        unweighted_tables,
        *([name] for name in tested_tables if name not in unweighted_tables),
    ]
    is_unique_test = F.col("test_no").isin(
        [test_no for test_no, test in enumerate(tests) if test.kind == "unique"]
    )
    candidate_counts_df = union_all(
        count_candidates(table_names) for table_names in batches if table_names
    )
    return candidate_counts_df.filter(~is_unique_test | (F.col("row_count") > 1))


def run_suite(tables: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its counts of failing rows and distinct failing values, and whether it ``passed``."""
    failure_counts_df = (
        _aggregate_failures(tables, tests)
        .groupBy("test_no")
        .agg(
            total("row_count").alias("failing_rows"),
            F.count("failing_value").alias("failing_values"),
        )
    )
    results_df = (
        _build_test_metadata(tables, tests)
        .join(failure_counts_df, "test_no", "left")
        .fillna(0)
    )
    return results_df.drop("test_no").withColumn("passed", F.col("failing_rows") == 0)


def failing_values(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest], loaded_at_column: str
) -> DataFrame:
    """Return each non-null failing value with its row count and earliest ``loaded_at_column`` value."""
    tests = [test for test in tests if test.kind != "not_null"]
    failures_df = _aggregate_failures(tables, tests, first_loaded_at=loaded_at_column)
    joined_df = failures_df.join(_build_test_metadata(tables, tests), "test_no")
    return joined_df.select(
        *_TEST_ID_COLUMNS, "failing_value", "row_count", "first_loaded_at"
    )


def suite_passed(results_df: DataFrame) -> bool:
    """Return whether every test in the ``run_suite`` results passed."""
    return results_df.filter(~F.col("passed")).isEmpty()


def run_and_save_suite(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest], target: VersionedTable
) -> DataFrame:
    """Run a suite, save its results as a new version of ``target``, log the outcome and return the results."""
    results_df = target.read(target.replace(run_suite(tables, tests)))
    if suite_passed(results_df):
        logger.info("all %d data tests passed", len(tests))
    else:
        logger.warning(
            "the suite of %d data tests failed; the results are in %s",
            len(tests),
            target.path,
        )
    return results_df
