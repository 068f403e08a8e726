"""Tests for CSV field splitting. All lines are synthetic, and many are intentionally malformed."""

import itertools

from tests.helpers import apply_to_values
from wardhouse.functions.csv_fields import CsvDialect, count_fields, split_fields


def reference_split(line: str) -> list[str] | None:
    fields, start = [], 0
    while start <= len(line):
        if line.startswith('"', start):
            end = start + 1
            while end < len(line) and (line[end] != '"' or line.startswith('""', end)):
                end += 2 if line[end] == '"' else 1
            end += 1
            if end > len(line) or line[end : end + 1] not in ("", ","):
                return None
            fields.append(line[start + 1 : end - 1].replace('""', '"'))
        else:
            end = f"{line},".index(",", start)
            fields.append(line[start:end])
        start = end + 1
    return fields


def test_split_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    expected = {line: reference_split(line) for line in lines}
    assert apply_to_values(spark, split_fields, lines) == expected
    assert apply_to_values(spark, count_fields, lines) == {
        line: fields and len(fields) for line, fields in expected.items()
    }


def test_only_leading_quote_opens_quoted_field(spark):
    expected = {
        '"a, ""b""", c ,': ['a, "b"', " c ", ""],
        ' "a",b"c': [' "a"', 'b"c'],
        '"a" ,b': None,
        "": [""],
    }
    assert apply_to_values(spark, split_fields, expected) == expected


def test_split_supports_custom_dialect(spark):
    expected = {
        "'a|b'|'it''s'": ["a|b", "it's"],
        "a|b,c": ["a", "b,c"],
        "'open|b": None,
    }
    assert (
        apply_to_values(
            spark, lambda line: split_fields(line, CsvDialect("|", "'")), expected
        )
        == expected
    )


def test_count_fields_handles_very_long_lines(spark):
    many_quotes = '"' + 'a""' * 100_000 + '",b'
    many_fields = '"a",' * 100_000
    expected = {many_quotes: 2, many_fields: 100_001, many_fields + '"': None}
    assert apply_to_values(spark, count_fields, expected) == expected
