"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Ingestion
must reject such records and use each file's own header, so it parses the raw text instead.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column
from wardhouse.functions.text import NULL_MARKERS


@dataclass(frozen=True)
class CsvDialect:
    """CSV format of a source file. Quotes in quoted fields are escaped by doubling; backslashes are literal."""

    delimiter: str = ","
    quote: str = '"'
    null_words: tuple[str, ...] = NULL_MARKERS


STANDARD_CSV = CsvDialect()


def _build_patterns(dialect: CsvDialect) -> tuple[str, str]:
    """Build regexes for a field with its delimiter, and for a quoted field without its closing quote.

    Neither pattern backtracks, so matching time is linear in the line length.
    """
    delimiter = re.escape(dialect.delimiter)
    quote = re.escape(dialect.quote)
    open_field_pattern = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
    return (
        f"({open_field_pattern}{quote}|(?!{quote})[^{delimiter}]*+){delimiter}",
        open_field_pattern,
    )


def has_unclosed_quote(line: Column, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Check whether an otherwise well-formed line ends inside a quoted field."""
    field_pattern, open_field_pattern = _build_patterns(dialect)
    return line.rlike(rf"\A(?:{field_pattern})*+{open_field_pattern}\z")


def _split_raw_fields(line: Column, dialect: CsvDialect) -> Column:
    """Split a line into fields, preserving quotes. Return null unless each quoted field ends at its closing quote."""
    delimiter, (field_pattern, _) = re.escape(dialect.delimiter), _build_patterns(
        dialect
    )
    terminated_line = F.concat(line, F.lit(dialect.delimiter))
    return F.when(~line.contains(dialect.quote), F.split(line, delimiter)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern})++\z"),
        F.regexp_extract_all(terminated_line, F.lit(field_pattern)),
    )


def count_fields(line: ColumnOrName, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Count the fields in a line, or return null if its quoting is malformed. An empty line has one field."""
    return F.array_size(_split_raw_fields(as_column(line), dialect))


def split_fields(line: ColumnOrName, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2),
            F.lit(dialect.quote * 2),
            F.lit(dialect.quote),
        )
        return F.when(field.startswith(dialect.quote), unescaped).otherwise(field)

    fields = _split_raw_fields(line, dialect)
    return F.when(line.contains(dialect.quote), F.transform(fields, unquote)).otherwise(
        fields
    )


def extract_unquoted_first_field(
    line: ColumnOrName, dialect: CsvDialect = STANDARD_CSV
) -> Column:
    """Extract the first field without splitting the rest. Strip all quotes so that quoting cannot affect the result."""
    delimiter, (_, open_field_pattern) = re.escape(dialect.delimiter), _build_patterns(
        dialect
    )
    return F.replace(
        F.regexp_extract(line, rf"\A(?:{open_field_pattern}|[^{delimiter}]*+)", 0),
        F.lit(dialect.quote),
    )


def parse_header(line: ColumnOrName, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Parse a header into trimmed, lower-case column names, or return null if its quoting is malformed."""
    return F.transform(
        split_fields(line, dialect), lambda field: F.lower(F.trim(field))
    )
