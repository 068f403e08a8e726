"""Helpers for building small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "one",
        " two  Words\n",
        "a\x00b \x00",
        "no\xa0break\u2003here\x1c\x85",
    ),
    *(
        "ÉCOLE d'été İß 😀 日本語",
        "e\u0301 \u0301x ▁ <unk> <s> <|endoftext|>",
        "w" * 5000,
        "ha " * 200,
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_in(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words specific to the seed."""
    rng = random.Random(seed)
    syllables = (
        "an",
        "be",
        "co",
        "del",
        "er",
        "fi",
        "go",
        "hum",
        "is",
        "ka",
        "lo",
        "mer",
        "né",
        "or",
        "pu",
        "st",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions, adding extra columns to test name collisions."""
    docs = create_df(spark, "doc_id long, text string", rows).coalesce(3)
    return docs.select("*", *(F.lit("extra").alias(name) for name in extra_columns))
