"""String standardisation for names and labels."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import ColumnOrName, as_column

# Strings that source systems use for missing values.
NULL_MARKERS = ("NULL", "null", "None", "")

# Word delimiters in addition to the space: ASCII whitespace and punctuation, except ' ` and =.
_WORD_DELIMITERS = re.escape(
    "".join(c for c in string.whitespace + string.punctuation if c not in " '`=")
)
_TITLE_CASE_PATTERN = rf"\A(?:[A-Z0-9][a-z0-9']*+(?:[ {_WORD_DELIMITERS}]++|\z))*+\z"

# Inserted after every delimiter. The hyphen is itself a delimiter, so the marked text contains no other "- ".
_DELIMITER_MARKER = "- "


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every word, including after punctuation: ``NO-SHOW`` becomes ``No-Show``.

    ``initcap`` only splits words on spaces, so a temporary marker ending in a space is inserted after
    other delimiters. Most labels are already in title case, and detecting that is cheaper than converting.
    """
    text = as_column(text)
    marked_text = F.regexp_replace(
        text, f"[{_WORD_DELIMITERS}]", f"$0{_DELIMITER_MARKER}"
    )
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        F.replace(F.initcap(marked_text), F.lit(_DELIMITER_MARKER))
    )


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, or return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def null_if_word(text: ColumnOrName, words: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of ``words`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*words), text)
