"""Parsers from strings to typed values. Invalid input returns null and never fails a job.

Spark's casts accept more formats than the source systems are allowed to write (``2021-1-5 junk``,
``NaN``, ``1d``), so every parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from wardhouse.functions.columns import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PREFIX_PATTERN = r"\A(\d{1,4})-(\d{1,2})-(\d{1,2})(?!\d)"
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?+\d++"


def safe_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def lenient_date(text: ColumnOrName) -> Column:
    """Parse a valid date from a string that starts with year-month-day, such as ``2021-1-5 10:30``."""
    parts = [
        F.lpad(F.regexp_extract(text, _DATE_PREFIX_PATTERN, group), width, "0")
        for group, width in enumerate((4, 2, 2), start=1)
    ]
    return F.coalesce(safe_date(text), safe_date(F.concat_ws("-", *parts)))


def safe_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def safe_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half away from zero to ``scale`` places. Return null on overflow."""
    text = as_column(text)
    decimal_type = f"decimal({precision},{scale})"
    # Exact rescaling of a value such as 1e-999999999 would stall the task, and it rounds to zero anyway.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    return (
        F.when(text.rlike(rf"\A *+{_MANTISSA} *+\z"), text)
        .when(
            text.rlike(rf"\A *+{_MANTISSA}{_EXPONENT} *+\z"),
            F.when(is_near_zero, "0").otherwise(text),
        )
        .try_cast(decimal_type)
    )


def safe_number(text: ColumnOrName) -> Column:
    """Parse a number as an int, rounding half away from zero: ``12.5`` becomes 13."""
    return safe_decimal(text, 10, 0).try_cast("int")


def safe_integer(text: ColumnOrName) -> Column:
    """Parse an int, accepting only digits with an optional sign."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?+\d++\z"), text.try_cast("int"))


def safe_double(text: ColumnOrName) -> Column:
    """Parse a number as a double, without rounding."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A *+{_MANTISSA}(?:{_EXPONENT})?+ *+\z"), text.try_cast("double")
    )


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a CSV field as the type declared in its schema: string, int or double."""
    parsers = {
        StringType(): as_column,
        IntegerType(): safe_integer,
        DoubleType(): safe_double,
    }
    if data_type not in parsers:
        raise ValueError(
            f"a source column cannot be declared as {data_type.simpleString()}"
        )
    return parsers[data_type](text)
