"""Age and calendar expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column


def date_literal(value: date) -> Column:
    """Create a date literal. Casting from a string keeps very old dates from shifting between calendars."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a wall-clock time."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Create an interval of whole days for timestamp arithmetic."""
    return F.make_dt_interval(F.lit(num_days))


def age_by_days(dob: ColumnOrName, on: date) -> Column:
    """Calculate age as the number of complete 365-day periods from ``dob`` to ``on``."""
    return F.floor(F.datediff(date_literal(on), dob) / 365).cast("int")


def age_by_year(dob: ColumnOrName, on: date) -> Column:
    """Calculate the age reached in the calendar year of ``on``."""
    return on.year - F.year(dob)


def quarter_label(date_column: ColumnOrName) -> Column:
    """Format a date's quarter as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(date_column).cast("string"))


def year_month(date_column: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date_column).cast("string"), 1, 7)


def day_of_week(date_column: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_column) - 1


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this avoids a time zone conversion."""
    parts = [extract(moment) for extract in (F.year, F.month, F.day, F.hour)]
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the unrounded wall-clock hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / 3600


def descending_time_key(moment: ColumnOrName) -> Column:
    """Build a sort key that orders dates or timestamps latest first, for use inside a struct."""
    return timestamp_literal(datetime(1970, 1, 1)) - as_column(moment).cast(
        "timestamp_ntz"
    )
