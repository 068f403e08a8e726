"""Ingest the source systems' CSV exports into cleaned CSV files with audit columns."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.aggregates import total
from wardhouse.functions.csv_fields import extract_unquoted_first_field
from wardhouse.functions.dates import age_by_days, date_literal, quarter_label
from wardhouse.functions.parsing import lenient_date
from wardhouse.functions.rules import (
    age_group,
    bounded_or_null,
    collection_risk,
    flag_int,
    known_gender,
)
from wardhouse.operators.frames import (
    drop_null_keys,
    create_literal_df,
    trim_strings,
    union_all,
)
from wardhouse.operators.sieve import split_possible_duplicates
from wardhouse.session import run_concurrently
from wardhouse.sources.csv_files import MAX_ROWS_PER_FILE, read_csv, write_csv
from wardhouse.sources.exports import IS_REJECTED, parse_records, read_exports
from wardhouse.sources.schemas import INGEST_DATES, KEYS, SOURCE_COLUMNS, SOURCE_TABLES
from wardhouse.sources.scratch import has_small_inputs
from wardhouse.sources.tables import get_versioned_table

logger = logging.getLogger(__name__)

# The version of the cleaning rules, recorded on every row.
INGEST_VERSION = "1.0.0"

_REPORT_SCHEMA = (
    "table_name string, total_rows long, null_keys long, duplicate_ids long, null_counts map<string, long>, "
    "rejected_rows long"
)


@dataclass(frozen=True)
class IngestResult:
    """Ingest output for one table: the cleaned rows, plus the quality report and distinct key count of the raw rows."""

    cleaned: DataFrame
    report: DataFrame
    distinct_keys: int


def _get_dedup_order(table: str, keys: list[str]) -> list[str]:
    """Return the sort columns for deduplication: ``created_at``, then all others as deterministic tie-breakers."""
    return [
        "created_at",
        *[name for name in SOURCE_COLUMNS[table] if name not in (*keys, "created_at")],
    ]


def add_audit_columns(df: DataFrame, source_file: str, run_date: date) -> DataFrame:
    """Add the source file, ingestion date and cleaning rules version to every row."""
    return df.withColumns(
        {
            "_source_file": F.lit(source_file),
            "_ingestion_date": date_literal(run_date),
            "_ingest_ver": F.lit(INGEST_VERSION),
        }
    )


def _business_rules(table: str, run_date: date) -> dict[str, Column]:
    """Return the columns that ingest validates or derives. Unlike in staging, label comparisons are case-sensitive."""
    match table:
        case "patients":
            age = age_by_days("dob", run_date)
            return {
                "gender": known_gender("gender"),
                "age": age,
                "age_group": age_group(age),
            }
        case "appointments":
            return {
                "visit_year": F.year("visit_date"),
                "visit_month": F.month("visit_date"),
                "visit_quarter": quarter_label("visit_date"),
                "is_completed": flag_int(F.col("status") == "Completed"),
            }
        case "lab_results":
            return {"is_abnormal_flag": flag_int(F.col("is_abnormal") == "Y")}
        case "billing":
            return {
                "total_amount": bounded_or_null("total_amount", 0, inclusive=True),
                "is_paid": flag_int(F.col("payment_status") == "Paid"),
                "collection_risk": F.upper(
                    collection_risk("payment_status", any_case=False)
                ),
            }
    return {}


def _aggregate_by_key(
    records: DataFrame, table: str, observation: Observation
) -> DataFrame:
    """Return one row per key of an export with its ``earliest`` record, collecting metrics in ``observation``."""
    keys = [KEYS[table]]
    columns = SOURCE_COLUMNS[table]
    is_accepted = ~F.col(IS_REJECTED)
    record = F.struct(*_get_dedup_order(table, keys))
    lines = records.select(
        "line_text", extract_unquoted_first_field("line_text").alias("bare_key")
    )
    # A small export is cheaper to shuffle than to rescan, which also keeps its output in one file.
    splits = (
        (lines, lines.limit(0))
        if has_small_inputs(lines)
        else split_possible_duplicates(lines, "bare_key")
    )
    possible_duplicates, unique_records = (
        parse_records(split, table) for split in splits
    )
    grouped = possible_duplicates.groupBy(*keys, IS_REJECTED).agg(
        F.min(record).alias("earliest"),
        F.count("*").alias("copies"),
        F.struct(*[F.count(name).alias(name) for name in columns]).alias("filled"),
    )
    passthrough = unique_records.select(
        *keys,
        IS_REJECTED,
        record.alias("earliest"),
        F.lit(1).cast("bigint").alias("copies"),
        F.struct(
            *[F.isnotnull(name).cast("bigint").alias(name) for name in columns]
        ).alias("filled"),
    )
    # Observe after the shuffle: Spark counts a retried task exactly once only in a job's final stage.
    return passthrough.unionByName(grouped).observe(
        observation,
        total("copies").alias("_records"),
        total(F.when(is_accepted, F.col("copies"))).alias("_rows"),
        F.count_if(is_accepted).alias("_keys"),
        *[total(f"filled.{name}").alias(name) for name in columns],
    )


def clean_records(
    records: DataFrame, table: str, run_date: date, observation: Observation
) -> DataFrame:
    """Parse an export, keep the earliest record per key, then trim, add audit columns and apply business rules.

    Keys are compared before trimming, so ids that differ only in padding are both kept. Writing the result
    populates ``observation`` for ``build_quality_report``. For a large export, only possible duplicates are
    shuffled, at the cost of three scans of the raw text: for the keys, the possible duplicates and the rest.
    The split uses only the first field, so each record is parsed once.
    """
    aggregated = drop_null_keys(
        _aggregate_by_key(records, table, observation), [KEYS[table]]
    )
    deduplicated = aggregated.select(KEYS[table], "earliest.*").select(
        *SOURCE_COLUMNS[table]
    )
    with_audit = add_audit_columns(trim_strings(deduplicated), f"{table}.csv", run_date)
    with_dates = with_audit.withColumns(
        {name: lenient_date(name) for name in INGEST_DATES.get(table, ())}
    )
    return with_dates.withColumns(_business_rules(table, run_date))


def build_quality_report(metrics: Mapping[str, int], table: str) -> dict[str, object]:
    """Report the counts of rows read, null keys, duplicate ids, nulls per column (if any) and rejected rows.

    Duplicates are the rows beyond the first of each key, with nulls counting as one key.
    """
    row_count = metrics["_rows"]
    return {
        "table_name": table,
        "total_rows": row_count,
        "null_keys": row_count - metrics[KEYS[table]],
        "duplicate_ids": row_count - metrics["_keys"],
        "null_counts": {
            name: row_count - metrics[name]
            for name in SOURCE_COLUMNS[table]
            if metrics[name] < row_count
        },
        "rejected_rows": metrics["_records"] - row_count,
    }


def distinct_keys(report: Mapping[str, object]) -> int:
    """Return the number of distinct non-null keys from a quality report. Cleaning keeps one row for each."""
    return report["total_rows"] - report["duplicate_ids"] - min(report["null_keys"], 1)


def _warn_on_rejected_rows(report: Mapping[str, object]) -> None:
    if report["rejected_rows"]:
        logger.warning(
            "%(rejected_rows)d badly quoted records of the %(table_name)s export were left out",
            report,
        )


def dedup_patient_versions(patients: DataFrame) -> DataFrame:
    """Return the earliest record of each patient version, with the version's record count in ``copies``.

    Unlike ``clean_records``, this trims first, so padded ids are merged, and includes the effective date
    in the key, so patient history is preserved.
    """
    columns = SOURCE_COLUMNS["patients"]
    keys = ["patient_id", "effective_date"]
    trimmed = drop_null_keys(
        trim_strings(patients.select(*columns), empty_as_null=True), ["patient_id"]
    )
    earliest = F.min(F.struct(*_get_dedup_order("patients", keys)))
    versions = trimmed.groupBy(*keys).agg(
        earliest.alias("earliest"), F.count("*").alias("copies")
    )
    return versions.select(*keys, "earliest.*", "copies").select(*columns, "copies")


def run_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_date: date,
    tables: Sequence[str] = SOURCE_TABLES,
) -> dict[str, IngestResult]:
    """Ingest exports concurrently, overwriting the output of any previous run.

    The cleaned rows go to the gzipped CSV table ``cleaned_<table>`` and the report to ``quality_<table>``.
    """
    exports = read_exports(spark, source_dir, tables, parsed=False)

    def ingest_export(table: str) -> IngestResult:
        cleaned_table, quality_table = (
            get_versioned_table(spark, output_dir, f"{prefix}_{table}")
            for prefix in ("cleaned", "quality")
        )
        observation = Observation()
        version = cleaned_table.replace(
            clean_records(exports[table], table, run_date, observation),
            file_format="csv",
        )
        report = build_quality_report(observation.get, table)
        _warn_on_rejected_rows(report)
        stored_report = quality_table.read(
            quality_table.replace(create_literal_df(spark, [report], _REPORT_SCHEMA))
        )
        return IngestResult(
            cleaned_table.read(version), stored_report, distinct_keys(report)
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(ingest_export, table) for table in tables]
            ),
            strict=True,
        )
    )


def ingest_table(
    spark: SparkSession, source_dir: str, output_dir: str, table: str, run_date: date
) -> IngestResult:
    """Ingest one table's export."""
    return run_ingest(spark, source_dir, output_dir, run_date, [table])[table]


def summarise_ingest(results: Mapping[str, IngestResult]) -> DataFrame:
    """Summarise key quality per table, before and after cleaning. Trimming can reintroduce duplicate ids."""
    before = union_all(
        result.report.drop("null_counts", "rejected_rows")
        for result in results.values()
    )
    after = union_all(
        result.cleaned.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("written_rows"),
            (F.count("*") - F.count_distinct(KEYS[table])).alias("duplicates_after"),
        )
        for table, result in results.items()
    )
    return before.join(after, "table_name")


def export_cleaned_csv(
    spark: SparkSession,
    source_dir: str,
    export_dir: str,
    run_date: date,
    max_rows: int = MAX_ROWS_PER_FILE,
    *,
    observations: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Clean each export into a new directory of CSV files of at most ``max_rows`` rows, and return row and file counts.

    Evaluating the result reads the files back. Pass ``observations``, one per table, to get the
    ``clean_records`` metrics without that extra read.
    """
    exports = read_exports(spark, source_dir, parsed=False)

    def export_table(table: str) -> DataFrame:
        table_dir = f"{export_dir}/{table.upper()}"
        observation = observations[table] if observations else Observation()
        cleaned = clean_records(exports[table], table, run_date, observation)
        write_csv(cleaned, table_dir, max_rows)
        _warn_on_rejected_rows(build_quality_report(observation.get, table))
        rows_per_file = (
            read_csv(spark, [table_dir], cleaned.schema)
            .groupBy("_metadata.file_path")
            .count()
        )
        return rows_per_file.agg(
            F.lit(table.upper()).alias("table_name"),
            total("count").alias("total_rows"),
            F.count("*").alias("file_count"),
            F.coalesce(F.max("count"), F.lit(0)).alias("max_file_rows"),
        )

    return union_all(
        run_concurrently(spark, [partial(export_table, table) for table in exports])
    )
