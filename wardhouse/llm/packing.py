"""Retrieval-based packing of lexically similar documents into training sequences.

Each context window starts with a seed document and is filled with unused documents retrieved by BM25.
See Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(ACL 2024). The index is built per shard of consecutively stored documents, which avoids token shuffles
and key skew. BM25 statistics are still computed over the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    pack_bytes,
    concat_ranges,
)
from wardhouse.llm.execution import write_step
from wardhouse.llm.tokenising import DocumentTokenizer, with_token_ids
from wardhouse.sources.scratch import ScratchFolder

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per token id and mean document length in tokens."""

    idf: np.ndarray
    mean_length: float


class ShardIndex:
    """Inverted index over a shard's token ids, with BM25-weighted postings."""

    def __init__(self, documents: list[np.ndarray], statistics: CorpusStatistics):
        terms, counts = zip(
            *(np.unique(ids.astype(np.int32), return_counts=True) for ids in documents),
            strict=True
        )
        self.lengths = np.array([len(ids) for ids in documents])
        self._offsets = counts_to_offsets([len(doc_terms) for doc_terms in terms])
        self._terms, counts, doc_indices = (
            np.concatenate(terms),
            np.concatenate(counts),
            offsets_to_segment_ids(self._offsets),
        )
        saturation = K1 * (1 - B + B * self.lengths / statistics.mean_length)
        self._weights = (
            statistics.idf[self._terms]
            * counts
            * (K1 + 1)
            / (counts + saturation[doc_indices])
        )

        term_order = np.argsort(self._terms.astype(documents[0].dtype), kind="stable")
        self._posted_docs, self._posted_weights = (
            doc_indices[term_order],
            self._weights[term_order],
        )
        self._posting_counts = np.bincount(self._terms)
        self._posting_starts = counts_to_offsets(self._posting_counts)

    def scores(self, seed: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score, using the seed document's highest-weighted terms as the query."""
        seed_slice = slice(self._offsets[seed], self._offsets[seed + 1])
        query = self._terms[seed_slice][
            np.argsort(-self._weights[seed_slice], kind="stable")[:query_terms]
        ]
        postings = concat_ranges(
            self._posting_starts[query], self._posting_counts[query]
        )
        return np.bincount(
            self._posted_docs[postings],
            self._posted_weights[postings],
            len(self.lengths),
        )


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    window: int = 4096,
    shard_tokens: int = 1 << 21,
    query_terms: int = 64,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of ``window`` tokens.

    Returns one row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian uint32 values. A
    document that overflows a window seeds the next, so only a shard's last sequence can be short.

    Every row is packed exactly once, without truncation. Null or empty text yields just the end token, and
    null or duplicate ids get no special handling. Ties go to the earlier row. Other columns are ignored.
    The output is deterministic for the same input and partitioning.
    """
    tokenised = with_token_ids(docs, tokenizer).select(
        F.col("doc_id").cast("long"), "ids"
    )
    tokens = write_step(
        ScratchFolder(docs.sparkSession, "packing"), tokenised, "tokens"
    )
    statistics = _compute_corpus_statistics(
        tokens, tokenizer.id_count, tokenizer.id_type
    )
    id_type = tokenizer.id_type

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each partition is a fixed slice of the materialised tokens, so task retries assign the same sequence ids.
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            next_sequence_id = partition_id << 32
            for doc_ids, documents in _iter_shards(
                partition_batches, id_type, shard_tokens
            ):
                order = order_by_retrieval(
                    ShardIndex(documents, statistics), window, query_terms
                )
                pieces = _split_into_pieces(
                    doc_ids.take(order),
                    [documents[i] for i in order],
                    window,
                    next_sequence_id,
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return tokens.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_shards, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence, with ``ids`` padded to ``window`` and its pieces' ``doc_ids`` and ``lengths``."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def order_by_retrieval(index: ShardIndex, window: int, query_terms: int) -> list[int]:
    """Return document indices in packing order: each window's seed, then its top-scoring unused neighbours."""
    is_used = np.zeros(len(index.lengths), bool)
    scores = np.zeros(len(index.lengths))
    order, window_offset = [], 0
    while len(order) < len(is_used):
        doc_index = int(scores.argmax() if window_offset else is_used.argmin())
        if not window_offset or window_offset + index.lengths[doc_index] > window:
            scores = np.where(is_used, -1, index.scores(doc_index, query_terms))
        order.append(doc_index)
        is_used[doc_index], scores[doc_index] = True, -1
        window_offset = (window_offset + index.lengths[doc_index]) % window
    return order


def _compute_corpus_statistics(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> CorpusStatistics:
    """Compute corpus-wide BM25 statistics. Each task emits, and the driver collects, at most one row per token id."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two elements hold the document count and the token count.
        counts = np.zeros(vocab_size + 2, np.int64)
        for batch in batches:
            for packed_ids in batch["ids"].to_pylist():
                ids = np.frombuffer(packed_ids, id_type).astype(np.intp)
                counts[ids] += 1
                counts[-2:] += 1, len(ids)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_terms, "place long, count long"
    )
    indices, sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("place").sum("count").toArrow().columns
    )
    totals = np.bincount(indices, sums, vocab_size + 2)
    doc_freqs, (n_docs, n_tokens) = totals[:-2], totals[-2:]
    return CorpusStatistics(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        n_tokens / max(n_docs, 1),
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, shard_tokens: int
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Yield shards of consecutive documents, closing each shard once it has at least ``shard_tokens`` tokens."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        for doc_id, packed_ids in zip(
            batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            doc_ids.append(doc_id)
            documents.append(np.frombuffer(packed_ids, id_type))
            n_tokens += len(documents[-1])
            if n_tokens >= shard_tokens:
                yield pa.array(doc_ids, pa.int64()), documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield pa.array(doc_ids, pa.int64()), documents


def _split_into_pieces(
    doc_ids: pa.Array, documents: list[np.ndarray], window: int, first_sequence_id: int
) -> pa.RecordBatch:
    """Concatenate the documents and split at every document and window boundary."""
    offsets = counts_to_offsets([len(ids) for ids in documents])
    boundaries = np.union1d(offsets, np.arange(0, offsets[-1], window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "ids": pack_bytes(np.concatenate(documents, dtype="<u4"), boundaries).cast(
                pa.binary()
            ),
        }
    )
