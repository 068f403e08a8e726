"""Document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, a document with raw score ``a`` is preferred to one with raw score ``b`` with
probability ``sigmoid(a - b)``. The raw score is linear in the features, so training is a logistic
regression on pairwise feature differences. Documents below a raw score quantile are rejected.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import pack_lists, unpack_lists
from wardhouse.llm.execution import with_computed_columns, write_step
from wardhouse.llm.measurements import byte_histograms, compute_measurements
from wardhouse.llm.words import WordSpans
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import ScratchFolder

# Minimum passing score, assigned to a document whose raw score equals the ranker's threshold.
SCORE_THRESHOLD = 0.3
_LOG_ODDS_THRESHOLD = math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))

# Features: these (numerator, denominator) ratios and the relative frequency of each punctuation character.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_dup_line_words", "n_words"),
    ("n_repeat_words", "n_words"),
)
_PUNCTUATION_BYTES = list(string.punctuation.encode())
FEATURE_COUNT = 3 * len(_RATIO_FEATURES) + len(_PUNCTUATION_BYTES) + 1

# Bin width of the raw score histogram. Features are in [0, 1] and the weights are
# regularised, so the number of bins does not depend on the number of documents.
_STEP = 0.01


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model: feature weights and the raw score threshold at ``quantile`` of the fitted corpus."""

    weights: tuple[float, ...]
    quantile: float
    threshold: float

    def score(self) -> Column:
        """Return the sigmoid score (0 to 1) of ``features``, shifted to equal SCORE_THRESHOLD at the threshold."""
        log_odds = _raw_score(self.weights) - self.threshold + _LOG_ODDS_THRESHOLD
        return 1 / (1 + F.exp(-log_odds))


def with_features(docs: DataFrame) -> DataFrame:
    """Add or replace ``features``, computed solely from the full ``text``. Null text is treated as empty."""
    return with_computed_columns(
        docs, _extract_features, ["text"], "features array<float>"
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Train on ``labels`` and return the ``doc_id``, ``score`` and ``predicted`` label for every row.

    Text is read once and never shuffled. Rows with null or empty text, or with null or duplicate ids,
    are scored normally. See ``fit_ranker`` for details on ``labels`` and ``quantile``.
    """
    scratch = ScratchFolder(docs.sparkSession, "quality")
    features_df = write_step(
        scratch, with_features(docs).select("doc_id", "features"), "features"
    )
    scored_df = features_df.select(
        "doc_id", fit_ranker(features_df, labels, quantile).score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def filter_by_classifier(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return the rows the ranker accepts, unchanged and without a shuffle. Null text is treated as empty."""
    features_df = with_features(docs.select("text", F.struct("*").alias("document")))
    return features_df.filter(ranker.score() >= SCORE_THRESHOLD).select("document.*")


def fit_ranker(
    features_df: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_examples: int = 5_000,
    n_pairs: int = 40_000,
) -> Ranker:
    """Fit a ranker on document ``features``, where ``labels`` assigns a subset a ``quality`` of 0 or 1.

    Weights are trained on ``n_pairs`` positive/negative pairs, sampled from at most ``max_examples``
    documents per class. The threshold is the ``quantile`` of all documents' raw scores, defaulting to
    the quantile that best separates all labelled documents. Documents with equal raw scores are kept
    or rejected together. Null labels and ids with conflicting labels are ignored. If either class is
    empty, there are no pairs to train on and the ranker accepts every document.
    """
    if quantile is not None and not 0 <= quantile < 1:
        raise ValueError(f"the quantile must be at least 0 and below 1, not {quantile}")
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.when(F.min("quality") == F.max("quality"), F.min("quality")).alias("quality")
    )
    with ScratchFolder(features_df.sparkSession, "ranker") as scratch:
        docs = write_step(
            scratch,
            lookup_join(
                features_df.select("doc_id", "features"), doc_labels, ["doc_id"]
            ),
            "rows",
        )
        pos, neg = (
            _sample_examples(docs.filter(F.col("quality") == quality), max_examples)
            for quality in (1, 0)
        )
        if not len(pos) or not len(neg):
            return Ranker(
                (0.0,) * FEATURE_COUNT, quantile=0.0, threshold=_LOG_ODDS_THRESHOLD
            )
        randint = np.random.default_rng(0).integers
        weights = tuple(
            fit_preferences(
                pos[randint(len(pos), size=n_pairs)]
                - neg[randint(len(neg), size=n_pairs)]
            ).tolist()
        )
        return Ranker(weights, *_compute_threshold(docs, weights, quantile))


def fit_preferences(differences: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Fit L2-regularised logistic regression on preferred-minus-rejected feature rows using Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(50):
        misrank_prob = 0.5 - 0.5 * np.tanh(differences @ weights / 2)
        gradient = penalty * weights - differences.T @ misrank_prob / n_pairs
        hessian = (
            penalty * np.eye(n_features)
            + (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sample_examples(labelled_df: DataFrame, limit: int) -> np.ndarray:
    """Return the features of at most ``limit`` documents, sampled by hash for reproducibility."""
    row_hash = F.xxhash64("doc_id", "features")
    n_rows = labelled_df.count()
    # Pre-filter by hash so that a single task does not have to merge the top rows of every partition.
    sampled_df = (
        labelled_df.filter(F.pmod(row_hash, F.lit(max(n_rows, 1))) < 2 * limit)
        .orderBy(row_hash)
        .limit(limit)
    )
    values, _ = unpack_lists(sampled_df.select("features").toArrow()["features"])
    return values.to_numpy().astype(np.float64).reshape(-1, FEATURE_COUNT)


def _compute_threshold(
    docs: DataFrame, weights: tuple[float, ...], quantile: float | None
) -> tuple[float, float]:
    """Return the quantile and its raw score threshold, computed from a histogram over all documents."""
    histogram = docs.groupBy(F.floor(_raw_score(weights) / _STEP).alias("step")).agg(
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    bins, n_docs, n_pos, n_neg = (
        column.to_numpy() for column in histogram.toArrow().sort_by("step").columns
    )
    # Place a candidate threshold midway between each bin and the previous one, and compute its quantile.
    thresholds = _STEP * np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2])
    quantiles = (np.cumsum(n_docs) - n_docs) / n_docs.sum()
    if quantile is None:
        gains = SCORE_THRESHOLD * (np.cumsum(n_neg) - n_neg) - (1 - SCORE_THRESHOLD) * (
            np.cumsum(n_pos) - n_pos
        )
        best = np.flatnonzero(gains == gains.max())
        max_margin_index = best[
            np.abs(thresholds[best] - thresholds[best[[0, -1]]].mean()).argmin()
        ]
        quantile = quantiles[max_margin_index] if gains.max() > 0 else 0.0
    return float(quantile), float(
        thresholds[np.searchsorted(quantiles, quantile, "right") - 1]
    )


def _raw_score(weights: tuple[float, ...]) -> Column:
    terms = F.zip_with(
        "features", F.lit(list(weights)), lambda feature, weight: feature * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _extract_features(texts: pa.Array) -> dict[str, pa.Array]:
    words = WordSpans(texts)
    histograms = byte_histograms(words)
    counts = compute_measurements(words, histograms)
    ratios = np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom in _RATIO_FEATURES
        ]
    )
    punct_ratios = (
        histograms[:, _PUNCTUATION_BYTES] / np.maximum(counts["word_chars"], 1)[:, None]
    )
    inv_sqrt_len = 1 / np.sqrt(1 + counts["n_words"])
    features = np.column_stack(
        [np.sqrt(ratios), ratios, ratios**2, np.sqrt(punct_ratios), inv_sqrt_len]
    ).astype(np.float32)
    return {
        "features": pack_lists(
            features.ravel(), FEATURE_COUNT * np.arange(len(texts) + 1)
        )
    }
