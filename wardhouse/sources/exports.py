"""Read the source systems' CSV exports using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.csv_fields import split_fields
from wardhouse.functions.parsing import parse_as
from wardhouse.sources.csv_records import CsvRecords
from wardhouse.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, get_source_columns
from wardhouse.sources.scratch import ScratchFolder

# Flags records with malformed quoting. All other columns of a flagged row are null.
IS_REJECTED = "_is_rejected"


def read_exports(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = SOURCE_TABLES,
    *,
    parsed: bool = True,
) -> dict[str, DataFrame]:
    """Read each ``<table>.csv`` export (a file or directory) into a DataFrame with one row per record.

    Empty strings and missing fields become null, an invalid value nulls only its own field, and blank lines
    are skipped. A header that does not match the schema fails the job, as values would load into the wrong columns.

    If ``parsed`` is false, return the raw ``line_text`` so callers can filter records before ``parse_records``.
    """
    paths = {table: [f"{source_dir}/{table}.csv"] for table in tables}
    reader = CsvRecords(ScratchFolder(spark, "exports"), source_dir, paths)
    if (
        mismatch := reader.files()
        .filter(~F.equal_null("header", get_source_columns("target_table")))
        .first()
    ):
        raise ValueError(
            f"the header does not conform to the schema of {mismatch.target_table} in {mismatch.file_name}"
        )
    raw_dfs = {table: reader.of([table]) for table in tables}
    return (
        {table: parse_records(raw_dfs[table], table) for table in tables}
        if parsed
        else raw_dfs
    )


def parse_records(records_df: DataFrame, table: str) -> DataFrame:
    """Parse each record's ``line_text`` into the table's declared columns and ``IS_REJECTED``."""
    schema = SOURCE_SCHEMAS[table]
    fields = F.col("fields")
    split_df = records_df.filter(F.trim("line_text") != "").withColumn(
        "fields", split_fields("line_text")
    )
    # A multiline record with the wrong field count was joined by unbalanced quotes.
    is_valid = ~F.col("line_text").contains("\n") | (
        F.array_size(fields) == len(schema)
    )
    untyped_df = split_df.select(F.when(is_valid, fields).alias("fields")).select(
        *[
            F.nullif(F.get(fields, index), F.lit("")).alias(name)
            for index, name in enumerate(schema.names)
        ],
        fields.isNull().alias(IS_REJECTED),
    )
    return untyped_df.withColumns(
        {field.name: parse_as(field.name, field.dataType) for field in schema}
    )
