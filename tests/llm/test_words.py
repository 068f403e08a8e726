import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_words_in,
    generate_text,
    split_words,
)
from wardhouse.llm.execution import with_computed_columns
from wardhouse.llm.vocabularies import PieceCache
from wardhouse.llm.words import WordSpans, words_of


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n\t\x0e", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    strings = words.strings().to_pylist()
    hashes = words.hashes.tolist()

    assert (strings, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))
    assert words.starts_window(3).tolist() == [
        i + 3 <= len(doc_words) for doc_words in expected for i in range(len(doc_words))
    ]


def test_lowercasing_handles_sliced_arrow_arrays():
    sliced_texts = pa.array([generate_text(0, 500), *EDGE_CASE_TEXTS[1:]])[1:]
    assert WordSpans(sliced_texts, lower=True).strings().to_pylist() == sum(
        map(lower_words_in, EDGE_CASE_TEXTS), []
    )


def test_spark_word_splitting_matches_reference(spark):
    result_rows = (
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(words_of("text"))
        .collect()
    )
    assert [row[0] for row in result_rows] == [
        split_words(text) for text in EDGE_CASE_TEXTS
    ]


def test_computed_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    docs_df = create_documents_df(
        spark, enumerate(EDGE_CASE_TEXTS), "Count", "_row", "a.b"
    )
    counts_df = with_computed_columns(
        docs_df,
        lambda texts: {"count": WordSpans(texts).counts},
        ["text"],
        "count long",
        slice_bytes=10,
    )

    assert counts_df.columns == ["doc_id", "text", "_row", "a.b", "count"]
    assert to_multiset(counts_df.select("text", "count")) == to_multiset(
        (text, len(split_words(text))) for text in EDGE_CASE_TEXTS
    )
    assert (
        get_final_plan(counts_df.filter(F.col("count") > 1)).count("ArrowEvalPython")
        == 1
    )


def test_full_cache_evicts_pieces_without_changing_token_ids():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces)
        or [list(piece.encode()) for piece in pieces],
        capacity=400,
    )
    for start in (0, 0, 10, 20, 30, 20):
        pieces = [str(number) for number in range(start, start + 12)] * 2
        assert cache.encode(pa.array(pieces), np.array([0, 0, 24])).to_pylist() == [
            [],
            list("".join(pieces).encode()),
        ]
    assert (cache_misses.count("0"), cache_misses.count("25")) == (1, 2)
