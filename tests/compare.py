"""Compare a DataFrame with the result of a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows (including duplicates) match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
