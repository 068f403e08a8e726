"""Narrow DataFrame transformations. None of these trigger a shuffle."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, it needs no Python workers and has a known size."""
    rows = F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, using a predicate that can be pushed down to the scan."""
    return df.filter(
        reduce(
            lambda left, right: left & right, [F.col(key).isNotNull() for key in keys]
        )
    )


def trim_strings(df: DataFrame, *, empty_as_null: bool = False) -> DataFrame:
    """Trim leading and trailing spaces from every string column. Other whitespace is preserved."""
    trimmed = {name: F.trim(name) for name, dtype in df.dtypes if dtype == "string"}
    if empty_as_null:
        trimmed = {name: F.nullif(expr, F.lit("")) for name, expr in trimmed.items()}
    return df.withColumns(trimmed)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, filling missing columns with null and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )
