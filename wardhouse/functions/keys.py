"""Deterministic surrogate keys. Each is derived from the row alone, so no sequence table is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Return the MD5 hex digest of a natural key without normalising it, or null if the key is null."""
    return F.md5(natural_key)


def versioned_key(natural_key: ColumnOrName, effective_date: ColumnOrName) -> Column:
    """Hash the concatenated natural key and effective date of a record version. Return null if either is null."""
    return surrogate_key(
        F.concat(natural_key, as_column(effective_date).cast("string"))
    )


def date_key(date_column: ColumnOrName) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return F.year(date_column) * 10000 + F.month(date_column) * 100 + F.day(date_column)
