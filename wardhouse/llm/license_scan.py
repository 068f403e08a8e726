"""License detection using the Dice coefficient of word bigrams between passages and templates.

Implemented entirely in Spark SQL. Template bigrams are broadcast, and only the bigrams that a passage
shares with a template of compatible size are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.license_templates import TEMPLATES, Template
from wardhouse.operators.frames import create_literal_df
from wardhouse.operators.joins import lookup_join

# Limits the broadcast size. This is several times the size of the full SPDX list.
MAX_TEMPLATE_CHARS = 20_000_000

# The text hash distinguishes rows that share an id.
_PASSAGE_KEY = ["doc_id", "text_hash", "scope", "position"]

_SENTENCE_BREAK = r"[.!?][ \t]+(?=\S)"
_PARAGRAPH_BREAK = r"\n[ \t\r\n]*\n"


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return the best ``license`` for each passage whose Dice coefficient with a template is at least ``percent``.

    Passages are lines, sentences from multi-sentence lines, multi-line paragraphs and multi-paragraph
    texts. ``scope`` is the passage type and ``position`` is its zero-based index.
    Matching uses lowercased alphanumeric tokens, with "licence" normalized to "license".
    Ties are broken by ascending license name. Null and single-word texts never match,
    and duplicate rows count once.
    """
    keyed_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _normalise_text("text").alias("text"),
    )
    bigrams = _explode_bigrams(
        keyed_df.select(
            "doc_id", "text_hash", F.inline(_split_passages(F.col("text")))
        ),
        _PASSAGE_KEY,
    )

    # Size filter: Dice is at most 2 * min(a, b) / (a + b), reached when one set contains the other.
    size = F.col("size")
    template_size = F.col("template_size")
    size_filter = 200 * F.least(size, template_size) >= percent * (size + template_size)
    shared_bigrams = bigrams.join(
        F.broadcast(_build_template_bigrams(docs.sparkSession, templates)), "bigram"
    ).filter(size_filter)
    overlaps = shared_bigrams.groupBy(
        *_PASSAGE_KEY, "template", "license", "size", "template_size"
    ).agg(F.count_distinct("bigram").alias("shared"))

    dice = 2 * F.col("shared") / (size + template_size)
    matches = overlaps.filter(200 * F.col("shared") >= percent * (size + template_size))
    best_matches = matches.groupBy(_PASSAGE_KEY).agg(
        F.min(F.struct((-dice).alias("rank"), "license")).alias("best")
    )
    return best_matches.select(
        *_PASSAGE_KEY, "best.license", (-F.col("best.rank")).alias("dice")
    )


def license_report(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice``, all matched ``licenses``, and ``n_passages``.

    Unmatched rows get null ``license`` and ``dice``, an empty list and a count of 0. Each row is matched
    on its own text, even when ids are null or duplicated. Other columns are ignored.
    """
    join_key = F.concat_ws(" ", "text_hash", "doc_id").alias("key")
    matches_by_doc = find_licenses(docs, templates, percent).groupBy(join_key)
    summaries = matches_by_doc.agg(
        F.min(F.struct(-F.col("dice"), "license"))["license"].alias("license"),
        F.max("dice").alias("dice"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.count("*").alias("n_passages"),
    )
    keyed_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).select(
        "doc_id", join_key
    )
    return lookup_join(keyed_df, summaries, ["key"]).select(
        "doc_id",
        "license",
        "dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
    )


def _normalise_text(col_name: str) -> Column:
    return F.replace(F.lower(col_name), F.lit("licence"), F.lit("license"))


def _split_passages(text: Column) -> Column:
    """Split text into (scope, position, passage) structs, omitting those redundant with a line or paragraph."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    lines = F.split(text, "\n")

    def enumerate_passages(scope: str, parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.struct(
                F.lit(scope).alias("scope"), i.alias("position"), part.alias("passage")
            ),
        )

    by_line = F.transform(lines, lambda line: F.split(line, _SENTENCE_BREAK))
    sentences = F.flatten(
        F.transform(
            by_line,
            lambda parts: F.when(F.size(parts) > 1, parts).otherwise(F.lit([""])),
        )
    )
    paragraphs = enumerate_passages("paragraph", F.split(trimmed, _PARAGRAPH_BREAK))
    return F.concat(
        F.filter(
            enumerate_passages("sentence", sentences),
            lambda part: part["passage"] != "",
        ),
        enumerate_passages("line", lines),
        F.filter(paragraphs, lambda part: part["passage"].contains("\n")),
        F.filter(
            enumerate_passages("text", F.array(trimmed)),
            lambda part: part["passage"].rlike(_PARAGRAPH_BREAK),
        ),
    )


def _explode_bigrams(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per distinct ``bigram`` hash in each ``passage``, with the ``size`` of its bigram set."""
    words = F.col("words")
    tokenized_df = passages.select(
        *keys,
        F.regexp_extract_all("passage", F.lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    # The first word has no predecessor, so its pair is dropped by the slice below.
    pair_hashes = F.transform(
        words, lambda word, i: F.xxhash64(F.get(words, i - 1), word)
    )
    bigram_sets = tokenized_df.select(
        *keys,
        F.explode(
            F.array(F.array_distinct(F.slice(pair_hashes, 2, F.size(words))))
        ).alias("set"),
    )
    return bigram_sets.select(
        *keys,
        F.size("set").cast("long").alias("size"),
        F.explode("set").alias("bigram"),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates are broadcast, and may hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    records = (
        {"template": i, **template._asdict()} for i, template in enumerate(templates)
    )
    templates_df = create_literal_df(
        spark, records, "template int, license string, text string"
    )
    bigrams = _explode_bigrams(
        templates_df.withColumn("passage", _normalise_text("text")),
        ["template", "license"],
    )
    return bigrams.withColumnRenamed("size", "template_size")
