import random
from collections import Counter

import pytest

from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)
from wardhouse.llm import substring_dedup
from wardhouse.llm.substring_dedup import remove_duplicate_spans


def brute_force(rows, size):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_ngram |= dict.fromkeys(extract_ngrams(text), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_positions), tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def generate_repeated_anchor_rows():
    """Generate texts whose anchors recur in many contexts, so the first occurrence is rarely the correct match."""
    rng = random.Random(0)
    passage = generate_text(1, 90)
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 300, rng),
        "ha " * 30,
        "ha ho " * 40,
        "ho ha " * 9,
    ]
    texts += [
        f"{generate_text(n, n % 7)} {apply_random_edits(passage, n % 5, rng)} {generate_text(-n, n % 3)}"
        for n in range(10, 90)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(40)]
    rows = [(rng.choice([None, *range(-20, 150)]), text) for text in texts]
    return [*rows, *rows[::15], (None, passage), (2**63 - 1, passage)]


@pytest.mark.parametrize(("min_words", "anchor_words"), [(13, None), (50, 2), (4, 4)])
def test_removed_words_match_brute_force(spark, min_words, anchor_words):
    rows = generate_repeated_anchor_rows()
    deduplicated_rows = remove_duplicate_spans(
        create_documents_df(spark, rows), min_words, anchor_words
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduplicated_rows
    )
    assert actual == Counter(brute_force(rows, min_words))


def test_removes_maximal_spans_and_preserves_rest_of_row(spark):
    texts = [
        "a b c x c d e",
        " keep\n\nthis  a b\tc d e and\nthis\n",
        "a b c, a b c",
        "a  b c\nrest",
        "c d e",
        None,
    ]
    deduplicated_df = remove_duplicate_spans(
        create_documents_df(spark, enumerate(texts), "spans", "n_words", "document"),
        min_words=3,
    )

    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "spans",
        "document",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert [
        (row.text, list(map(tuple, row.removed)))
        for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [
        (texts[0], []),
        (" keep\n\nthis  and\nthis\n", [(2, 7)]),
        ("a b c,", [(3, 6)]),
        ("rest", [(0, 3)]),
        ("", [(0, 3)]),
        (None, []),
    ]


def test_passage_lookup_and_match_extension_reuse_one_text_shuffle(
    spark, sample_dir, configure, monkeypatch
):
    plans = {}
    original_write_step = substring_dedup.write_step

    def capture_plan_and_write(scratch, df, name):
        plans[name] = get_final_plan(df.select("*"))
        return original_write_step(scratch, df, name)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(substring_dedup, "write_step", capture_plan_and_write)
    remove_duplicate_spans(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert plans["extended"].count("ReadSchema: struct<doc_id:bigint,text:string>") == 1


def test_rejects_anchor_longer_than_min_words(spark):
    with pytest.raises(ValueError, match="an anchor must have"):
        remove_duplicate_spans(create_documents_df(spark, []), 5, 6)
