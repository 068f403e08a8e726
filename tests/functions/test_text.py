import itertools
import string

from pyspark.sql import functions as F

from tests.helpers import apply_to_values
from wardhouse.functions.text import full_name, null_if_word, title_case

WORD_DELIMITERS = set(string.whitespace + string.punctuation) - set("'`=")


def reference_title_case(text: str) -> str:
    pairs = itertools.pairwise(f" {text.lower()}")
    return "".join(
        char.upper() if prev_char in WORD_DELIMITERS else char
        for prev_char, char in pairs
    )


def test_title_case_capitalizes_after_punctuation_but_not_apostrophes(spark):
    expected = {
        "NO-SHOW": "No-Show",
        "WOMEN'S health": "Women's Health",
        "lesion (QRL)": "Lesion (Qrl)",
        "école NAÏVE/lung": "École Naïve/Lung",
        " padded\tlabel ": " Padded\tLabel ",
        "24H scan": "24h Scan",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, title_case, expected) == expected


def test_title_case_matches_reference_implementation(spark):
    texts = ["".join(chars) for chars in itertools.product("aZé1 -'\n", repeat=4)]
    texts += [f"aB{char}cD" for char in map(chr, range(128))]
    assert apply_to_values(spark, title_case, texts) == {
        text: reference_title_case(text) for text in texts
    }


def test_title_case_handles_very_long_text(spark):
    notes = ["Well-Formed Note " * 50_000, "Well-Formed Note " * 50_000 + "until-here"]
    assert apply_to_values(spark, title_case, notes) == {
        note: reference_title_case(note) for note in notes
    }


def test_full_name_propagates_null(spark):
    # The names are synthetic.
    expected = {"Ada": "Ada Quill", "": " Quill", None: None}
    assert (
        apply_to_values(
            spark, lambda first_name: full_name(first_name, F.lit("Quill")), expected
        )
        == expected
    )


def test_only_exact_null_sentinels_become_null(spark):
    expected = {
        "NULL": None,
        "null": None,
        "None": None,
        "": None,
        "Null": "Null",
        " NULL": " NULL",
        " ": " ",
    }
    assert apply_to_values(spark, null_if_word, expected) == expected
