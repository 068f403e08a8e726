"""Text scoring with a context-mixing language model and a unigram baseline.

Spark counts every word and every (context, byte) pair in the training corpus. Those counts are
aggregated into hashed bit counters and sharded to train the mixer online. Scoring reads each
text once and shuffles only its rare words.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import mix64, counts_to_offsets, pack_lists, sum_segments
from wardhouse.llm.context_mixing import (
    Mixer,
    compute_code_lengths,
    get_counter_indices,
    extract_events,
)
from wardhouse.llm.execution import map_slices, with_computed_columns, write_step
from wardhouse.llm.words import WordSpans
from wardhouse.sources.scratch import ScratchFolder

_END_TOKEN = 0
_EVENTS_PER_SHARD, _EVENTS_PER_STEP = 1 << 17, 512
_SLICE_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: fixed-size bit counters and mixer, plus a DataFrame with the ``count`` of each ``token``."""

    counters: Broadcast
    mixer: Mixer
    token_counts: DataFrame
    total_tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, table_size: int = 1 << 22) -> LanguageModel:
    """Train on the full, ASCII-lowercased ``text`` of every row, treating null as empty.

    Duplicate rows are all counted. With empty input, the model assigns every bit a probability of 0.5.
    The hash table has ``table_size`` slots of 8 bytes, regardless of corpus size.
    """
    spark = docs.sparkSession
    partial_counts = map_slices(
        docs.select("text"),
        _count,
        "is_token boolean, key long, count long",
        _SLICE_BYTES,
    )
    counts = partial_counts.groupBy("is_token", "key").agg(
        F.sum("count").alias("count")
    )
    counts = write_step(ScratchFolder(spark, "language-model"), counts, "counts")
    is_token = F.col("is_token")
    total_tokens, distinct_tokens, distinct_events = counts.agg(
        F.sum(F.when(is_token, F.col("count"))),
        F.count_if(is_token),
        F.count_if(~is_token),
    ).first()

    events = counts.filter(~is_token).select("key", "count")
    counters = spark.sparkContext.broadcast(_bit_counters(events, table_size))
    mixer = (
        _train_mixer(events, distinct_events, counters) if distinct_events else Mixer()
    )
    token_counts = counts.filter(is_token).select(F.col("key").alias("token"), "count")
    return LanguageModel(
        counters, mixer, token_counts, total_tokens or 0, distinct_tokens
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_frequent_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and the scores for its full ``text``.

    - ``score`` is the model's log10 probability of the ``n_bytes`` of normalized text: lowercased,
      space-separated words plus an end marker. ``bits_per_byte`` is the length-normalized equivalent.
    - ``base_score`` is the log10 probability of its ``n_tokens`` (words plus an end marker) under a unigram
      model with add-one smoothing. ``n_known`` of them occur among the ``train_tokens``.

    Null text is treated as empty and has only the end marker. Texts are scored independently, so ids may be
    null or duplicated. Other columns are ignored. Counts are broadcast for up to ``max_frequent_tokens`` tokens
    (relative frequency >= ``1 / max_frequent_tokens``) and joined for the rest; the result is the same.
    """
    spark = docs.sparkSession
    counters = model.counters
    mixer = model.mixer
    is_frequent = F.col("count") >= math.ceil(model.total_tokens / max_frequent_tokens)
    tokens, counts = (
        column.to_numpy()
        for column in model.token_counts.filter(is_frequent).toArrow().columns
    )
    frequent_log_counts = spark.sparkContext.broadcast(
        pd.Series(np.log10(counts + 1), tokens)
    )

    schema = "n_bytes long, bits double, n_tokens long, frequent_logs double, rare_tokens array<long>"
    scored_df = with_computed_columns(
        docs.select("doc_id", "text"),
        lambda texts: _score(texts, counters.value, mixer, frequent_log_counts.value),
        ["text"],
        schema,
        _SLICE_BYTES,
    )
    keyed_df = scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    scored_df = write_step(
        ScratchFolder(spark, "scores"),
        keyed_df.withColumn("n_rare", F.size("rare_tokens")),
        "texts",
    )

    rare_tokens = scored_df.select("row", F.explode("rare_tokens").alias("token"))
    rare_stats = rare_tokens.join(
        model.token_counts.filter(~is_frequent), "token"
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_total = math.log10(model.total_tokens + model.distinct_tokens + 1)
    return (
        scored_df.join(rare_stats, "row", "left")
        .fillna(0, ["n_known", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.col("n_known")).alias("n_known"),
            F.lit(model.total_tokens).cast("long").alias("train_tokens"),
            (
                F.col("frequent_logs")
                + F.col("rare_logs")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("bits") * -math.log10(2)).alias("score"),
            "n_bytes",
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _bit_counters(events: DataFrame, table_size: int) -> np.ndarray:
    """Build the hash table of bit counts, collecting at most one row per counter to the driver."""
    increments = map_slices(
        events,
        partial(_raise_counters, table_size=table_size),
        "counter int, count long",
        1 << 18,
    )
    totals = increments.groupBy("counter").agg(F.sum("count").cast("float"))
    indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    table = np.zeros(2 * table_size, np.float32)
    table[indices] = counts
    return table


def _train_mixer(events: DataFrame, distinct_events: int, counters: Broadcast) -> Mixer:
    """Train one mixer online per shard of events, in hash order, and merge the results."""

    def train_shard(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_numpy()
        repeats = shard["count"].to_numpy()
        mixer = Mixer()
        for batch in np.array_split(
            np.argsort(mix64(keys.view(np.uint64))), len(keys) // _EVENTS_PER_STEP + 1
        ):
            mixer.learn(counters.value, keys[batch], repeats[batch])
        return pa.table({"evidence": [mixer.evidence()]})

    shard_id = F.pmod(
        F.xxhash64("key"), F.lit(math.ceil(distinct_events / _EVENTS_PER_SHARD))
    )
    shard_stats = (
        events.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(train_shard, "evidence array<double>")
    )
    merged_stats = (
        shard_stats.select(F.posexplode("evidence"))
        .groupBy("pos")
        .agg(F.sum("col").alias("evidence"))
    )
    return Mixer.from_evidence(
        merged_stats.toArrow().sort_by("pos")["evidence"].to_numpy()
    )


def _tokens(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word hashes, with an end token appended to each text, and the per-text offsets."""
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, counts_to_offsets(words.counts + 1)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordSpans(texts, lower=True)
    tokens, events = (
        np.unique(keys, return_counts=True)
        for keys, _ in (_tokens(words), extract_events(words))
    )
    keys, counts = np.concatenate([tokens, events], axis=1)
    return {
        "is_token": np.arange(len(keys)) < len(tokens[0]),
        "key": keys,
        "count": counts,
    }


def _raise_counters(
    events: pa.Array, repeats: pa.Array, table_size: int
) -> dict[str, np.ndarray]:
    indices = get_counter_indices(events.to_numpy(), table_size)
    return {
        "counter": indices.ravel(),
        "count": np.broadcast_to(repeats.to_numpy()[:, None], indices.shape).ravel(),
    }


def _score(
    texts: pa.Array, counters: np.ndarray, mixer: Mixer, frequent_log_counts: pd.Series
) -> dict[str, object]:
    words = WordSpans(texts, lower=True)
    (tokens, offsets), (events, event_offsets) = _tokens(words), extract_events(words)
    log_counts = frequent_log_counts.reindex(tokens, fill_value=0).to_numpy()
    return {
        "n_bytes": np.diff(event_offsets),
        "bits": compute_code_lengths(counters, mixer, events, event_offsets),
        "n_tokens": np.diff(offsets),
        "frequent_logs": sum_segments(log_counts, offsets),
        "rare_tokens": pack_lists(
            tokens[log_counts == 0],
            counts_to_offsets(sum_segments(log_counts == 0, offsets)),
        ),
    }
