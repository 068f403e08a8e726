"""Tests for date, timestamp and number parsing. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType

from tests.helpers import apply_to_values
from wardhouse.functions import parsing


@pytest.fixture(params=["true", "false"], ids=["ansi", "lax"], autouse=True)
def either_cast_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_safe_date_requires_exact_format_and_valid_date(spark):
    invalid_values = [
        "2021-1-5",
        "2021-01-05 junk",
        " 2021-01-05",
        "2021-01-05\n",
        "2023-02-29",
        "0000-01-01",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid_values) | {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date.max,
    }
    assert apply_to_values(spark, parsing.safe_date, expected) == expected


def test_lenient_date_parses_date_prefix(spark):
    invalid_values = [
        "2021-13-01",
        "2021-02-30",
        "2021-01-055",
        "01/05/2021",
        "0-1-1",
        "abc",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid_values) | {
        "2021-1-5": date(2021, 1, 5),
        "2021-01-05 junk": date(2021, 1, 5),
        "2021-01-05T10:00": date(2021, 1, 5),
        "21-01-05": date(21, 1, 5),
    }
    assert apply_to_values(spark, parsing.lenient_date, expected) == expected


def test_safe_timestamp_preserves_wall_clock_time_in_dst_gap(spark):
    invalid_values = [
        "2021-01-05",
        "2021-01-05T10:00:00",
        "2021-01-05 24:00:00",
        "2021-01-05 10:00:00.5",
        None,
    ]
    expected = dict.fromkeys(invalid_values) | {
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30)
    }
    assert apply_to_values(spark, parsing.safe_timestamp, expected) == expected


def test_safe_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    invalid_values = [
        "1,200.50",
        "$5",
        "NaN",
        "Infinity",
        "1d",
        "\t5",
        "١٢",
        ".",
        "999.995",
        "1e999999999",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid_values) | {
        "0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00499999999999999999999": Decimal("0.00"),
        " +1.5E2 ": Decimal("150.00"),
        ".5": Decimal("0.50"),
        "999.994": Decimal("999.99"),
        "0e99": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
    }
    assert (
        apply_to_values(
            spark, lambda column: parsing.safe_decimal(column, 5, 2), expected
        )
        == expected
    )


def test_safe_number_rounds_fractional_values(spark):
    expected = {
        "12.5": 13,
        "-2.5": -3,
        " 7 ": 7,
        "1e2": 100,
        "2147483647.4": 2**31 - 1,
        "2147483648": None,
        "B1": None,
    }
    assert apply_to_values(spark, parsing.safe_number, expected) == expected


def test_safe_integer_accepts_only_digits_with_optional_sign(spark):
    expected = {
        "+007": 7,
        "-3": -3,
        "12.0": None,
        " 7": None,
        "1e2": None,
        "2147483648": None,
    }
    assert apply_to_values(spark, parsing.safe_integer, expected) == expected


def test_safe_double_preserves_precision(spark):
    expected = {
        " 0.125 ": 0.125,
        "1.5E3": 1500.0,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
    }
    assert apply_to_values(spark, parsing.safe_double, expected) == expected


def test_parse_as_rejects_unsupported_type():
    with pytest.raises(ValueError, match="date"):
        parsing.parse_as("value", DateType())
