"""All texts are synthetic, and the low-quality examples are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from wardhouse.llm import queries
from wardhouse.llm.quality_classifier import (
    classify_quality,
    filter_by_classifier,
    fit_preferences,
    fit_ranker,
    with_features,
)

CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:30]}\n" * 20,
)
ROWS = [
    (
        n,
        (
            generate_text(n, 60 + n)
            if n % 4
            else CORRUPTIONS[n % 3](generate_text(n, 60 + n))
        ),
    )
    for n in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    assert fit_preferences(
        np.where(first_preferred[:, None], feature_diffs, -feature_diffs)
    ) == pytest.approx(true_weights, abs=0.1)


def test_unlabelled_and_edge_case_rows_are_scored_by_text_only(spark):
    edge_case_rows = [(1000, text) for text in EDGE_CASE_TEXTS] + [
        (None, ROWS[1][1]),
        ROWS[1],
    ]
    labels_df = create_labels_df(
        spark,
        [*LABELS, *LABELS[:5], (None, 0), (61, None), (62, 0), (62, 1), (5000, 0)],
    )
    scores = collect_tuples(
        classify_quality(
            create_documents_df(
                spark, ROWS + edge_case_rows, "features", "quality", "score"
            ),
            labels_df,
        )
    )

    assert len(scores) == len(ROWS + edge_case_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert all(
        predicted == (doc_id % 4 > 0)
        for doc_id, _, predicted in scores
        if doc_id in range(120)
    )
    assert len({score for doc_id, score, _ in scores if doc_id in (None, 1)}) == 1


def test_explicit_quantile_sets_fraction_of_documents_rejected(spark):
    docs_df = create_documents_df(spark, ROWS, "features")
    filtered_df = filter_by_classifier(
        docs_df,
        fit_ranker(
            with_features(docs_df),
            create_labels_df(spark, LABELS),
            0.1,
            max_examples=10,
        ),
    )
    assert filtered_df.columns == ["doc_id", "text", "features"]
    assert 108 <= filtered_df.count() <= 112


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1)]])
def test_keeps_all_documents_without_preference_pairs(spark, labels):
    docs_df = create_documents_df(spark, ROWS[:8])
    assert to_multiset(
        filter_by_classifier(
            docs_df, fit_ranker(with_features(docs_df), create_labels_df(spark, labels))
        )
    ) == to_multiset(ROWS[:8])


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert sorted(
        quality for quality, recall in collect_tuples(recall_df) if recall >= 0.9
    ) == [0, 1]
