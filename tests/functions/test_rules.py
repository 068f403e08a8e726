from datetime import date, datetime
from decimal import Decimal
from functools import partial

from tests.helpers import apply_to_values, create_df, collect_tuples
from wardhouse.functions import dates, masks, rules


def test_age_group_includes_lower_bound_and_maps_null_to_elderly(spark):
    expected = {
        -1: "Pediatric",
        17: "Pediatric",
        18: "Young Adult",
        40: "Middle Aged",
        79: "Senior",
        None: "Elderly",
    }
    assert apply_to_values(spark, rules.age_group, expected, "int") == expected


def test_age_uses_elapsed_days_for_ingest_and_calendar_years_for_staging(spark):
    birth_dates = [date(2000, 1, 1), date(2000, 12, 31), date(2024, 7, 1)]
    as_of_date = date(2024, 6, 30)
    assert list(
        apply_to_values(
            spark, partial(dates.age_by_days, on=as_of_date), birth_dates, "date"
        ).values()
    ) == [24, 23, -1]
    assert list(
        apply_to_values(
            spark, partial(dates.age_by_year, on=as_of_date), birth_dates, "date"
        ).values()
    ) == [24, 24, 0]


def test_flag_bool_ignores_case_but_not_whitespace(spark):
    expected = {
        "Y": True,
        "y": True,
        "Y ": False,
        "Yes": False,
        "N": False,
        None: False,
    }
    assert apply_to_values(spark, rules.flag_bool, expected) == expected


def test_unrecognized_gender_maps_to_unknown(spark):
    expected = {"F": "F", "f": "U", "X": "U", None: "U"}
    assert apply_to_values(spark, rules.known_gender, expected) == expected


def test_collection_risk_case_sensitivity(spark):
    statuses = ["Overdue", "OVERDUE", "Pending", "Paid", None]
    case_sensitive, case_insensitive = (
        apply_to_values(
            spark, partial(rules.collection_risk, any_case=ignore_case), statuses
        )
        for ignore_case in (False, True)
    )
    assert list(case_sensitive.values()) == ["High", "Low", "Medium", "Low", "Low"]
    assert list(case_insensitive.values()) == ["High", "High", "Medium", "Low", "Low"]


def test_range_checks_return_null_for_out_of_range_values(spark):
    def get_valid_values(check):
        return [
            value
            for value in apply_to_values(
                spark, check, [-1, 0, 1, 480, 481], "int"
            ).values()
            if value is not None
        ]

    assert get_valid_values(partial(rules.between_or_null, low=1, high=480)) == [1, 480]
    assert get_valid_values(
        partial(rules.bounded_or_null, minimum=0, inclusive=True)
    ) == [0, 1, 480, 481]
    assert get_valid_values(
        partial(rules.bounded_or_null, minimum=0, inclusive=False)
    ) == [1, 480, 481]


def test_percentage_rounds_half_away_from_zero_and_is_null_for_zero_total(spark):
    amounts = [
        ("2.01", "200.00"),
        ("-2.01", "200.00"),
        ("9999999999.99", "0.01"),
        ("1.00", "0.00"),
    ]
    bills = create_df(
        spark,
        "part decimal(12,2), whole decimal(12,2)",
        [tuple(map(Decimal, pair)) for pair in amounts],
    )
    percentages = bills.select(rules.percentage("part", "whole"))
    assert collect_tuples(percentages) == [
        (1.01,),
        (-1.01,),
        (99999999999900.0,),
        (None,),
    ]


def test_hour_start_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30)
    hour_starts = apply_to_values(
        spark, dates.hour_start, [dst_gap_timestamp], "timestamp_ntz"
    )
    assert list(hour_starts.values()) == [datetime(2021, 3, 14, 2)]


def test_masks_preserve_nulls_and_handle_multibyte_characters(spark):
    # The contact details are synthetic.
    emails = {
        "ada@post.example": "a***@***.***",
        "😀@post.example": "😀***@***.***",
        "": "***@***.***",
        None: None,
    }
    phones = {
        "(555) 010-4477": "***-***-4477",
        "77": "***-***-77",
        "": "***-***-",
        None: None,
    }
    birth_dates = {date(1984, 12, 31): date(1984, 1, 1), None: None}
    assert apply_to_values(spark, masks.mask_email, emails) == emails
    assert apply_to_values(spark, masks.mask_phone, phones) == phones
    assert (
        apply_to_values(spark, masks.mask_birth_date, birth_dates, "date")
        == birth_dates
    )
