"""Exact cross-document substring deduplication using seed-and-extend matching.

1. Seed. Winnowing (Schleimer et al., SIGMOD 2003) selects a short word n-gram, the anchor, in every
   window; identical windows select the same anchor. Each occurrence of an anchor is joined to its
   origin, a single occurrence in the earliest document, giving n - 1 seeds instead of n * n pairs.
2. Extend. Seeds with the same alignment between two documents form a chain. The origin's words around
   the chain are joined to the later document, where the match is extended in both directions.
3. Resolve unmatched windows. A window that differs from its origin can only equal other windows that
   differ from that origin. These few windows are grouped by content, which makes the result exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    intervals_to_mask,
    offsets_to_segment_ids,
    pack_bytes,
    pack_records,
    concat_ranges,
    find_true_runs,
    unpack_lists,
)
from wardhouse.llm.execution import map_slices, with_computed_columns, write_step
from wardhouse.llm.words import WordSpans, words_of
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import ScratchFolder

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ORIGIN_KEY = ["origin_id", "origin_hash"]

# Each chain is limited to one page of its origin. Pages are looked up with a join that Spark can split
# on skew, so a passage repeated in a third of the corpus does not bottleneck on a single task.
_PAGE_WORDS = 128

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Returns every row with its remaining ``text`` (spacing preserved), the original ``n_words``,
    ``n_removed``, and ``removed``, the maximal duplicate spans as ``[start, end)`` word positions.
    Existing columns with those names are replaced. Duplicates are detected before any text is removed.

    Null text stays null. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id have no ordering and are not deduplicated. ``anchor_words`` defaults to half
    of ``min_words`` and affects performance only, never the result.
    """
    anchor_words = anchor_words or (min_words + 1) // 2
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"an anchor must have from 1 to {min_words} words, not {anchor_words}"
        )
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    keyed = docs.select(
        "text",
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        metadata,
    )
    spans = _find_duplicate_spans(
        keyed.drop("document").dropna(), min_words, anchor_words
    )
    schema = f"text string, n_words long, n_removed long, removed {_SPANS_TYPE}"
    deduped = with_computed_columns(
        lookup_join(keyed, spans, _DOCUMENT_KEY),
        _remove_spans,
        ["text", "spans"],
        schema,
    )

    new_cols = ["n_words", "n_removed", "removed"]
    document = F.col("document").withField("text", F.col("text"))
    return deduped.select(
        *(
            document[name].alias(name)
            for name in docs.columns
            if name.lower() not in new_cols
        ),
        *new_cols,
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the possibly overlapping ``spans`` to remove from each document that has duplicates."""
    with ScratchFolder(texts.sparkSession, "seeds") as scratch:
        chains = _chain_seeds(scratch, texts, min_words, anchor_words)

        # Fetch the passages and extend the matches in one step so that both reuse one shuffle of the texts.
        passages = _with_origin_passages(chains, texts, min_words, anchor_words)
        chain = F.struct("start", "end", "is_later", "passage_start", "passage")
        doc_chains = passages.groupBy(_DOCUMENT_KEY).agg(
            F.collect_list(chain).alias("chains")
        )
        schema = f"matches {_SPANS_TYPE}, unsettled array<struct<start: int, head: long, whole: long>>"
        extend = partial(_extend_chains, min_words=min_words, anchor_words=anchor_words)
        extended = with_computed_columns(
            lookup_join(texts, doc_chains, _DOCUMENT_KEY, "inner"),
            extend,
            ["text", "chains"],
            schema,
        )
        extended = write_step(scratch, extended.drop("text", "chains"), "extended")

        matches = extended.select(*_DOCUMENT_KEY, F.inline("matches"))
        residual = _find_duplicate_windows(
            extended.select(*_DOCUMENT_KEY, F.inline("unsettled")), min_words
        )
        spans = (
            matches.unionByName(residual)
            .groupBy(_DOCUMENT_KEY)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        )
        return write_step(ScratchFolder(texts.sparkSession, "repeats"), spans, "spans")


def _chain_seeds(
    scratch: ScratchFolder, texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Chain seeds by origin page and word offset (``shift``), returning the word range their windows can cover."""
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = map_slices(
        texts, winnow, "anchor long, doc_id long, text_hash long, position int"
    )
    origins = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("origin_id"),
        F.min_by("text_hash", "doc_id").alias("origin_hash"),
        F.min_by("position", "doc_id").alias("origin_position"),
        (F.max("doc_id") > F.min("doc_id")).alias("is_shared"),
    )
    # Any occurrence in the earliest document is a valid origin. Materialise the choice so all tasks agree on it.
    origins = write_step(
        scratch, origins.filter("is_shared").drop("is_shared"), "origins"
    )

    shift = (F.col("position") - F.col("origin_position")).alias("shift")
    page = F.floor(F.col("origin_position") / _PAGE_WORDS).cast("int").alias("page")
    seeds = anchors.join(origins, "anchor").filter(
        "doc_id > origin_id OR text_hash != origin_hash OR position != origin_position"
    )
    chains = seeds.groupBy(*_DOCUMENT_KEY, *_ORIGIN_KEY, shift, page).agg(
        (F.min("position") - (min_words - anchor_words)).alias("start"),
        (F.max("position") + min_words).alias("end"),
    )
    return write_step(scratch, chains, "chains")


def _with_origin_passages(
    chains: DataFrame, texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Add each chain's aligned origin ``passage`` and its start position in the chain's own document."""
    # Rename the chains' join keys rather than the texts', otherwise Spark cannot reuse the texts' shuffle.
    origin_keys = [
        F.col(origin).alias(name)
        for origin, name in zip(_ORIGIN_KEY, _DOCUMENT_KEY, strict=True)
    ]
    required_pages = chains.groupBy(origin_keys).agg(
        F.collect_set("page").alias("pages")
    )
    origin_docs = lookup_join(texts, required_pages, _DOCUMENT_KEY, "inner")
    page_start = F.greatest(
        F.col("page") * _PAGE_WORDS - (min_words - anchor_words), F.lit(0)
    )
    page_words = F.slice(
        "words", page_start + 1, _PAGE_WORDS + 2 * min_words - anchor_words
    )
    pages = (
        origin_docs.withColumn("words", words_of("text"))
        .withColumn("page", F.explode("pages"))
        .select(*_DOCUMENT_KEY, "page", F.concat_ws(" ", page_words))
        .toDF(*_ORIGIN_KEY, "page", "page_text")
        .distinct()
    )

    start = F.greatest("start", "shift")
    passage = F.slice(
        F.split("page_text", " "),
        start - F.col("shift") - page_start + 1,
        F.col("end") - start,
    )
    return lookup_join(chains, pages, [*_ORIGIN_KEY, "page"], "inner").select(
        *_DOCUMENT_KEY,
        "start",
        "end",
        (F.col("doc_id") > F.col("origin_id")).alias("is_later"),
        start.alias("passage_start"),
        F.concat_ws(" ", passage).alias("passage"),
    )


def _find_duplicate_windows(windows: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of windows whose hash pair also occurs in an earlier document."""
    id_ranges = windows.groupBy("whole", "head").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared = lookup_join(
        windows, id_ranges.filter("first_id < last_id"), ["whole", "head"], "inner"
    )
    return shared.filter("doc_id > first_id").select(
        *_DOCUMENT_KEY, "start", (F.col("start") + min_words).alias("end")
    )


def _winnow(
    texts: pa.Array,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    min_words: int,
    anchor_words: int,
) -> dict[str, object]:
    """Select the anchor with the minimum hash in each window, taking the leftmost on ties."""
    words = WordSpans(texts)
    hashes = words.window_hashes(anchor_words)
    max_offset = min_words - anchor_words
    # Store the anchor's offset within the window in the rank's low bits, so the minimum also gives its position.
    offset_mask = np.uint64((1 << max_offset.bit_length()) - 1)
    ranks = hashes & ~offset_mask
    min_ranks = ranks.copy()
    for offset in range(1, max_offset + 1):
        np.minimum(
            min_ranks[:-offset], ranks[offset:] + offset, out=min_ranks[:-offset]
        )

    window_starts = np.flatnonzero(words.starts_window(min_words))
    anchor_starts = window_starts + (min_ranks[window_starts] & offset_mask).view(
        np.int64
    )
    anchor_starts = anchor_starts[np.diff(anchor_starts, prepend=-1) > 0]
    doc_idx = words.owners[anchor_starts]
    return {
        "anchor": hashes[anchor_starts].view(np.int64),
        "doc_id": doc_ids.take(doc_idx),
        "text_hash": text_hashes.take(doc_idx),
        "position": anchor_starts - words.offsets[doc_idx],
    }


def _extend_chains(
    texts: pa.Array, chain_lists: pa.Array, min_words: int, anchor_words: int
) -> dict[str, pa.Array]:
    """Compare each chain with its origin word by word, returning the matching spans and unmatched windows."""
    chains, chain_offsets = unpack_lists(chain_lists)
    *fields, passages = chains.flatten()
    starts, ends, is_later, passage_starts = (
        column.to_numpy(zero_copy_only=False) for column in fields
    )
    words = WordSpans(texts)
    origin = WordSpans(passages)
    doc_idx = offsets_to_segment_ids(chain_offsets)

    starts = np.maximum(starts, 0)
    lengths = np.minimum(ends, words.counts[doc_idx]) - starts
    chain_idx = np.repeat(np.arange(len(chains)), lengths)
    word_idx = concat_ranges(words.offsets[doc_idx] + starts, lengths)
    origin_pos = concat_ranges(starts - passage_starts, lengths)
    is_match = (origin_pos >= 0) & (origin_pos < origin.counts[chain_idx])
    is_match[is_match] = (
        words.hashes[word_idx[is_match]]
        == origin.hashes[(origin.offsets[chain_idx] + origin_pos)[is_match]]
    )

    run_starts, run_ends = find_true_runs(is_match, chain_idx)
    run_starts, run_ends = (
        run_starts[run_ends - run_starts >= min_words],
        run_ends[run_ends - run_starts >= min_words],
    )
    is_duplicate = is_later[chain_idx[run_starts]]

    is_window_start = concat_ranges(min_words - lengths, lengths) <= 0
    is_unmatched = np.zeros(len(words.starts), bool)
    is_unmatched[
        word_idx[
            is_window_start
            & ~intervals_to_mask(run_starts, run_ends - min_words + 1, len(word_idx))
        ]
    ] = True
    unmatched = np.flatnonzero(is_unmatched)
    return {
        "matches": _pack_spans(
            words,
            word_idx[run_starts[is_duplicate]],
            word_idx[run_ends[is_duplicate] - 1] + 1,
        ),
        "unsettled": pack_records(
            words.owners[unmatched],
            len(texts),
            start=unmatched - words.offsets[words.owners[unmatched]],
            head=words.window_hashes(anchor_words)[unmatched].view(np.int64),
            whole=words.window_hashes(min_words)[unmatched].view(np.int64),
        ),
    }


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> dict[str, object]:
    """Merge overlapping or adjacent spans, and remove each along with the whitespace on one side of it."""
    words, (spans, span_offsets) = WordSpans(texts), unpack_lists(span_lists)
    starts, ends = (
        words.offsets[offsets_to_segment_ids(span_offsets)] + column.to_numpy()
        for column in spans.flatten()
    )
    run_starts, run_ends = find_true_runs(
        intervals_to_mask(starts, ends, len(words.starts)), words.owners
    )
    doc_idx = words.owners[run_starts]

    is_prefix = run_starts == words.offsets[doc_idx]
    is_suffix = run_ends == words.offsets[doc_idx + 1]
    byte_starts = np.where(
        is_suffix & ~is_prefix, words.ends[run_starts - 1], words.starts[run_starts]
    )
    byte_ends = np.where(
        is_suffix, words.ends[run_ends - 1], words.starts.take(run_ends, mode="clip")
    )
    line_feeds = words.text_offsets[1:] - 1
    drop_idx = np.sort(
        np.concatenate(
            [concat_ranges(byte_starts, byte_ends - byte_starts), line_feeds]
        ),
        kind="stable",
    )
    deduped = pack_bytes(
        np.delete(words.data, drop_idx),
        words.text_offsets - np.searchsorted(drop_idx, words.text_offsets),
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduped.view(pa.large_string()), None),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_idx, run_ends - run_starts, len(texts)).astype(
            np.int64
        ),
        "removed": _pack_spans(words, run_starts, run_ends),
    }


def _pack_spans(words: WordSpans, first: np.ndarray, after: np.ndarray) -> pa.Array:
    doc_idx = words.owners[first]
    doc_offsets = words.offsets[doc_idx]
    return pack_records(
        doc_idx, len(words.counts), start=first - doc_offsets, end=after - doc_offsets
    )
