"""Column-level business rules: allowed values, ranges, buckets, flags and percentages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column

# Accepted gender codes, and the fallback for any other value.
GENDERS = ("M", "F", "O")
UNKNOWN_GENDER = "U"

# Age group labels, and the inclusive lower bound of each group after the first.
AGE_GROUPS = ("Pediatric", "Young Adult", "Middle Aged", "Senior", "Elderly")
AGE_GROUP_EDGES = (18, 40, 60, 80)

# Risk of non-payment by payment status.
RISK_BY_STATUS = {"Overdue": "High", "Pending": "Medium"}
DEFAULT_RISK = "Low"


def allowed_or_default(
    value: ColumnOrName, allowed: Sequence[str], default: str
) -> Column:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    value = as_column(value)
    return F.when(value.isin(*allowed), value).otherwise(default)


def between_or_null(value: ColumnOrName, low: float, high: float) -> Column:
    """Return the value if it is between ``low`` and ``high`` inclusive, otherwise null."""
    value = as_column(value)
    return F.when(value.between(low, high), value)


def bounded_or_null(value: ColumnOrName, minimum: float, *, inclusive: bool) -> Column:
    """Return the value if it exceeds ``minimum`` (or equals it when ``inclusive``), otherwise null."""
    value = as_column(value)
    return F.when(value >= minimum if inclusive else value > minimum, value)


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Assign a bucket label using ``edges`` as exclusive upper bounds. Null and unmatched values get the last label."""
    value = as_column(value)
    cases = [
        F.when(value < edge, label)
        for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return F.coalesce(*cases, F.lit(labels[-1]))


def map_values(value: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Map values by exact match, returning ``default`` for null and unmapped values."""
    value = as_column(value)
    return F.coalesce(
        *[F.when(value == old, new) for old, new in mapping.items()], F.lit(default)
    )


def flag_bool(text: ColumnOrName, word: str = "Y") -> Column:
    """Check whether the text equals ``word``, ignoring case. Return false for null."""
    return F.upper(text).eqNullSafe(word.upper())


def flag_int(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(as_column(condition), 1).otherwise(0)


def classify_result_type(numeric_value: ColumnOrName) -> Column:
    """Return ``NUMERIC`` if the result was parsed as a number, otherwise ``TEXT``."""
    return F.when(as_column(numeric_value).isNotNull(), "NUMERIC").otherwise("TEXT")


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Calculate a percentage, rounded half away from zero to ``scale`` places. Return null if ``denominator`` is 0."""
    return F.round(F.try_divide(as_column(numerator) * 100, denominator), scale).cast(
        "double"
    )


def known_gender(gender: ColumnOrName) -> Column:
    """Return M, F or O unchanged, and U for any other value."""
    return allowed_or_default(gender, GENDERS, UNKNOWN_GENDER)


def age_group(age: ColumnOrName) -> Column:
    """Map an age to its reporting group. A null age falls into the last group."""
    return bucketize(age, AGE_GROUP_EDGES, AGE_GROUPS)


def collection_risk(payment_status: ColumnOrName, *, any_case: bool) -> Column:
    """Return High for overdue bills, Medium for pending bills and Low otherwise."""
    if not any_case:
        return map_values(payment_status, RISK_BY_STATUS, DEFAULT_RISK)
    risk_by_upper_status = {
        status.upper(): risk for status, risk in RISK_BY_STATUS.items()
    }
    return map_values(F.upper(payment_status), risk_by_upper_status, DEFAULT_RISK)
