"""Read and write this library's CSV files, which include a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum data rows per output file, to stay within common upload limits.
MAX_ROWS_PER_FILE = 400_000

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel uses Unicode
# noncharacters, which do not occur in normal text. An unquoted empty field is still read as null.
_SENTINEL = "\ufffe\uffff"


def write_csv(
    df: DataFrame,
    path: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Write CSV files with headers to a new directory in parallel. Fails if the directory already exists."""
    if max_rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    df.write.options(**_OPTIONS, lineSep="\n", maxRecordsPerFile=max_rows_per_file).csv(
        path, compression=compression
    )


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output losslessly, distinguishing empty strings from nulls."""
    reader = spark.read.options(
        **_OPTIONS, lineSep="\n", multiLine=True, nullValue=_SENTINEL
    )
    return reader.schema(schema).csv(list(paths))
