"""PII masking functions. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName

# Placeholders for the redacted parts of email addresses and phone numbers.
EMAIL_MASK = "***@***.***"
PHONE_MASK = "***-***-"


def mask_email(email: ColumnOrName) -> Column:
    """Mask all but the first character."""
    return F.concat(F.left(email, F.lit(1)), F.lit(EMAIL_MASK))


def mask_phone(phone: ColumnOrName) -> Column:
    """Mask all but the last four characters."""
    return F.concat(F.lit(PHONE_MASK), F.right(phone, F.lit(4)))


def mask_birth_date(dob: ColumnOrName) -> Column:
    """Truncate a birth date to 1 January of its year."""
    return F.trunc(dob, "year")
