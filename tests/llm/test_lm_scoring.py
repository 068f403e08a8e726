import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_words_in,
    generate_text,
)
from wardhouse.llm import context_mixing
from wardhouse.llm.context_mixing import (
    BLOCK_BYTES,
    Mixer,
    compute_code_lengths,
    extract_events,
)
from wardhouse.llm.lm_scoring import score_texts, train_language_model
from wardhouse.llm.words import WordSpans

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 90, 300) for seed in range(100)),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, enumerate(TRAINING_TEXTS), "count"),
        table_size=1 << 20,
    )


def compute_text_bits(model, *texts, mixer=None):
    return compute_code_lengths(
        model.counters.value,
        mixer or model.mixer,
        *extract_events(WordSpans(pa.array(texts), lower=True)),
    )


@pytest.mark.parametrize(
    "max_frequent_tokens",
    [1, 1000, 1 << 22],
    ids=["all joined", "some joined", "all broadcast"],
)
def test_unigram_baseline_matches_brute_force(spark, model, max_frequent_tokens):
    train_counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lower_words_in(text), None]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500, 20_000),
        "unseen ONE one",
        "unseen ONE one",
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts], "row", "score", "bits"
    )
    scores = sorted(
        score_texts(docs_df, model, max_frequent_tokens).collect(),
        key=lambda row: row.n_bytes,
    )

    def count_bytes(text):
        return len(" ".join(lower_words_in(text)).encode()) + 1

    for row, text in zip(scores, sorted(texts, key=count_bytes), strict=True):
        token_counts = [train_counts[token] for token in [*lower_words_in(text), None]]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in token_counts
        )
        assert row[:5] == (
            None,
            len(token_counts),
            np.count_nonzero(token_counts),
            train_counts.total(),
            pytest.approx(base_score),
        )
        assert row.n_bytes == count_bytes(text)
        assert row.score == pytest.approx(
            -compute_text_bits(model, text or "")[0] * math.log10(2), rel=1e-5, abs=1e-3
        )
        assert row.score < 0


@pytest.mark.parametrize("length", [1, 40, 3 * BLOCK_BYTES + 5])
def test_next_byte_probabilities_sum_to_one(model, length):
    events = extract_events(WordSpans(pa.array([generate_text(600, 200)])))[0][
        : length + 1
    ]
    continuations = np.tile(events, (256, 1))
    continuations[:, -1] = events[-1] & 0xFFFFFFFF | np.arange(256) << 32

    def compute_bits(sequences):
        offsets = sequences.shape[1] * np.arange(len(sequences) + 1)
        return compute_code_lengths(
            model.counters.value, model.mixer, sequences.ravel(), offsets
        )

    assert np.exp2(
        compute_bits(events[None, :-1]) - compute_bits(continuations)
    ).sum() == pytest.approx(1, abs=1e-3)


def test_held_out_text_compresses_better_than_when_reversed_or_with_untrained_mixer(
    model,
):
    text = generate_text(700, 2000)
    bits_per_char, reversed_bits_per_char = compute_text_bits(
        model, text, text[::-1]
    ) / len(text)
    assert bits_per_char < 2.0 < 4.0 < reversed_bits_per_char
    assert bits_per_char < compute_text_bits(model, text, mixer=Mixer())[0] / len(text)


def test_gains_adapt_to_out_of_distribution_text(model, monkeypatch):
    text = generate_text(800, 2000)[::-1]
    adapted_bits = compute_text_bits(model, text)
    monkeypatch.setattr(context_mixing, "GAIN_RATE", 0.0)
    assert adapted_bits < 0.9 * compute_text_bits(model, text)


def test_model_trained_on_empty_corpus_predicts_uniformly(spark):
    scores_df = score_texts(
        create_documents_df(spark, [(1, "any text")]),
        train_language_model(create_documents_df(spark, []), 1 << 10),
    )
    assert collect_tuples(
        scores_df.select(
            "n_known", "train_tokens", "base_score", F.round("bits_per_byte", 4)
        )
    ) == [(0, 0, 0, 8)]
