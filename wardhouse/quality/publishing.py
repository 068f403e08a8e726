"""Publish the star schema rows that pass the data tests and quarantine the rest."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import sum_money
from wardhouse.operators.frames import union_all
from wardhouse.operators.ranking import keep_first
from wardhouse.operators.sieve import split_possible_duplicates
from wardhouse.plans.marts import CONTROL_MEASURES
from wardhouse.quality.data_tests import (
    DataTest,
    get_failed_row_tests,
    get_duplicate_flag_name,
    run_and_save_suite,
    suite_passed,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import ScratchFolder
from wardhouse.sources.tables import read_table, get_versioned_table
from wardhouse.sources.versioned import PARQUET_CODEC

RESULTS_TABLE = "published_test_results"
OUTCOMES = ("published", "invalid", "duplicate")


class PublishValidationError(RuntimeError):
    """Raised when the rows to publish fail a data test. Previously published tables are left unchanged."""


def publish_with_quarantine(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    output_dir: str,
) -> None:
    """Write every row of each model to either ``published_<model>`` or ``quarantined_<model>``.

    Rows that pass all row-level tests are deduplicated on the key (the model's first column), keeping
    the most recently loaded row; the other columns break ties. Quarantined rows get ``outcome`` and
    ``failed_tests`` columns. Neither table is written unless the rows to publish pass the full suite.

    Each model is computed once and screened for duplicates once. A single scan then extracts the rows
    that are invalid or may share a key. Only those rows are read to deduplicate and build the quarantine.
    """
    failed_tests = {
        name: get_failed_row_tests([test for test in tests if test.table == name])
        for name in models
    }

    def split_model(name: str) -> tuple[DataFrame, DataFrame]:
        df = scratch.keep(models[name], name, PARQUET_CODEC)
        key, *other_columns = df.columns
        order_by = (
            [F.desc("loaded_at"), *other_columns]
            if "loaded_at" in other_columns
            else other_columns
        )
        is_invalid = F.size(failed_tests[name]) > 0
        candidates, unique = split_possible_duplicates(df, key, also=is_invalid)
        candidates = scratch.keep(candidates, f"{name}-suspects", PARQUET_CODEC)
        invalid = candidates.filter(is_invalid)
        possible_duplicates = candidates.filter(~is_invalid)
        deduplicated = scratch.keep(
            keep_first(possible_duplicates, [key], order_by),
            f"{name}-winners",
            PARQUET_CODEC,
        )
        quarantined = [
            invalid.withColumns(
                {"outcome": F.lit("invalid"), "failed_tests": failed_tests[name]}
            ),
            possible_duplicates.exceptAll(deduplicated).withColumns(
                {
                    "outcome": F.lit("duplicate"),
                    "failed_tests": F.lit([f"unique({key})"]),
                }
            ),
        ]
        # A key that is unique in the model is unique in any subset, so the suite can skip its own duplicate prefilter.
        flagged = [
            unique.withColumn(get_duplicate_flag_name(key), F.lit(False)),
            deduplicated.withColumn(get_duplicate_flag_name(key), F.lit(True)),
        ]
        return union_all(flagged), union_all(quarantined)

    def write_model(name: str) -> None:
        published, quarantined = splits[name]
        get_versioned_table(spark, output_dir, f"quarantined_{name}").replace(
            quarantined
        )
        get_versioned_table(spark, output_dir, f"published_{name}").replace(
            published.select(models[name].columns)
        )

    with ScratchFolder(spark, "publish") as scratch:
        splits = dict(
            zip(
                models,
                run_concurrently(
                    spark, [partial(split_model, name) for name in models]
                ),
                strict=True,
            )
        )
        to_publish = {name: published for name, (published, _) in splits.items()}
        results_table = get_versioned_table(spark, output_dir, RESULTS_TABLE)
        if not suite_passed(run_and_save_suite(to_publish, tests, results_table)):
            raise PublishValidationError(
                f"the chosen rows still fail tests; see {results_table.path}"
            )
        run_concurrently(spark, [partial(write_model, name) for name in models])


def build_publication_report(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return the row count per model and outcome, plus the control measure total for fact tables."""

    def summarize_model(name: str) -> DataFrame:
        published = read_table(spark, output_dir, f"published_{name}").withColumn(
            "outcome", F.lit("published")
        )
        df = union_all(
            [published, read_table(spark, output_dir, f"quarantined_{name}")]
        )
        measure = (
            F.col(CONTROL_MEASURES[name]) if name in CONTROL_MEASURES else F.lit(0)
        ).cast("decimal(12,2)")
        totals = [
            F.struct(
                F.lit(name).alias("model_name"),
                F.lit(outcome).alias("outcome"),
                F.count_if(F.col("outcome") == outcome).alias("row_count"),
                sum_money(F.when(F.col("outcome") == outcome, measure)).alias(
                    "measure_total"
                ),
            )
            for outcome in OUTCOMES
        ]
        return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))

    return union_all(map(summarize_model, names))
