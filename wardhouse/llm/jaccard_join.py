"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

All links are found by the pivot and window partitioning in ``metric_join``. Pivots cannot separate
unrelated texts, which are all at distance 1 from each other. The input is therefore pre-partitioned
into many regions that no link can cross:

- a text is pruned if too many of its shingles are unique to it to reach the threshold;
- linked texts share a shingle that is among the rarest of both (prefix filtering; Chaudhuri et al.,
  ICDE 2006), so texts not transitively connected by such shingles start in different regions.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import mix64, counts_to_offsets, pack_lists, sum_segments
from wardhouse.llm.execution import with_computed_columns, write_step
from wardhouse.llm.metric_join import CAPACITY, MetricJoin
from wardhouse.llm.words import WORD_PATTERN, WordSpans
from wardhouse.operators.components import connected_components, build_group_edges
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import ScratchFolder


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    capacity: int = CAPACITY,
    *,
    count_links: bool = True
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are the distinct ``shingle_words``-word n-grams of the full, ASCII-lowercased text; a shorter
    text forms one shingle. For each input row, return ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``n_links`` (the number of other rows linked to it).

    Null texts and texts without words have no links. Duplicate rows are treated like any other copies.
    Rows with null ids are linked, but do not determine the component id. Other columns are ignored.
    ``capacity`` (shingles per task) affects performance but never the result. Disabling ``count_links``
    omits ``n_links`` and makes very large near-duplicate clusters much cheaper to process.
    """
    texts = _group_similar_texts(
        docs, shingle_words, MetricJoin(percent, count_links, capacity)
    )
    has_words = F.col("n_shingles") > 0
    labelled_df = lookup_join(
        docs.select("doc_id", _text_digest()), texts, ["digest"], "inner"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
    return labelled_df if count_links else labelled_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, capacity: int = CAPACITY
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each ``jaccard_join`` component, unchanged.

    Rows with the same id and text count as one. Texts without words are never near-duplicates and are kept.
    """
    texts = _group_similar_texts(
        docs, shingle_words, MetricJoin(percent, False, capacity)
    )
    canonical_keys = texts.filter("is_first").select(
        F.concat_ws(" ", "digest", "component_id").alias("key"), "is_first"
    )
    keyed_df = docs.select(
        F.concat_ws(" ", _text_digest(), "doc_id").alias("key"),
        F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False)).alias("has_words"),
        F.to_json(F.struct("*").dropFields("text")).alias("details"),
        F.struct("*").alias("document"),
    )
    # Copies have different ids and duplicate rows are dropped before the shuffle, so there is no key skew.
    ranked_df = keyed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("details"))
    )
    flagged_df = ranked_df.filter("copy = 1").join(canonical_keys, "key", "left")
    return flagged_df.filter("is_first OR NOT has_words").select("document.*")


def _text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 224).alias("digest")


def _group_similar_texts(
    docs: DataFrame, shingle_words: int, join: MetricJoin
) -> DataFrame:
    """Return one row per distinct text with its component, link count and canonical flag (``is_first``)."""
    with ScratchFolder(docs.sparkSession, "jaccard") as scratch:
        texts = _deduplicate_texts(scratch, docs, shingle_words, join)
        candidates = texts.filter("may_link").select("digest", "node", "copies")
        candidate_texts = lookup_join(
            docs.select(_text_digest(), "text"), candidates, ["digest"], "inner"
        ).dropDuplicates(["node"])
        shingle_sets = write_step(
            scratch,
            _with_shingles(candidate_texts, shingle_words).select(
                "node", "copies", "shingles"
            ),
            "sets",
        )
        links = join.join(
            scratch,
            shingle_sets.join(
                _assign_initial_regions(scratch, shingle_sets, join.percent), "node"
            ),
        )
        return write_step(
            ScratchFolder(docs.sparkSession, "duplicates"),
            _label_components(texts, links),
            "texts",
        )


def _deduplicate_texts(
    scratch: ScratchFolder, docs: DataFrame, shingle_words: int, join: MetricJoin
) -> DataFrame:
    """Assign each distinct text a ``node``, and set ``may_link`` if few enough sampled shingles are unique to it."""
    # Sampling a fraction of the hash space is enough to prune most texts for having too many unique shingles.
    sampled_df = _with_shingles(
        docs.select("doc_id", "text"), shingle_words, share=min(1.6 * join.radius, 1)
    )
    texts = sampled_df.groupBy(_text_digest()).agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("shingles").alias("probes"),
    )
    with ScratchFolder(docs.sparkSession, "probes") as probe_scratch:
        texts = write_step(
            probe_scratch,
            texts.withColumn("node", F.monotonically_increasing_id()),
            "texts",
        )
        by_shingle = texts.select("node", F.explode("probes").alias("shingle")).groupBy(
            "shingle"
        )
        unique_shingles = by_shingle.agg(
            F.count("*").alias("holders"), F.min("node").alias("node")
        ).filter("holders = 1")
        counts_df = texts.drop("probes").join(
            unique_shingles.groupBy("node").count(), "node", "left"
        )

        size = F.col("n_shingles")
        may_link = (size > 0) & (
            100 * (size - F.coalesce("count", F.lit(0))) >= join.percent * size
        )
        return write_step(
            scratch, counts_df.withColumn("may_link", may_link).drop("count"), "texts"
        )


def _assign_initial_regions(
    scratch: ScratchFolder, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Assign a ``region`` to each ``node`` whose prefix (its rarest shingles) overlaps another node's prefix."""
    postings = shingle_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = write_step(
        scratch, postings.groupBy("shingle").count().filter("count > 1"), "shared"
    )
    # A link requires at least this many shared shingles, so the rarest of them has rank >= min_overlap.
    min_overlap = F.ceil(F.col("size").cast("long") * percent / 100)
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    prefixes = (
        postings.join(shared_shingles, "shingle")
        .withColumn("rank", rank)
        .filter(F.col("rank") >= min_overlap)
    )
    prefixes = write_step(scratch, prefixes.select("node", "shingle"), "rarest")

    members = connected_components(
        build_group_edges(prefixes, "node", "shingle")
    ).withColumnRenamed("parent", "region")
    return members.unionByName(
        members.select(F.col("region").alias("node"), "region").distinct()
    )


def _label_components(texts: DataFrame, links: DataFrame) -> DataFrame:
    parents = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = texts.join(parents, "node", "left").withColumn(
        "group", F.coalesce("parent", "node")
    )
    sort_key = F.struct(
        F.col("first_id").isNull().alias("is_last"), "first_id", "digest"
    )
    canonical_texts = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    return lookup_join(
        members.join(degrees, "node", "left"), canonical_texts, ["group"], "inner"
    ).select(
        "digest",
        "n_shingles",
        F.col("first.first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("first.digest") == F.col("digest")).alias("is_first"),
    )


def _with_shingles(docs: DataFrame, size: int, share: float = 1) -> DataFrame:
    """Add ``n_shingles`` and ``shingles``, the 64-bit hashes within a fixed fraction (``share``) of the hash space."""
    shingle_fn = partial(_compute_shingles, size=size, share=share)
    return with_computed_columns(
        docs, shingle_fn, ["text"], "n_shingles long, shingles array<long>"
    )


def _compute_shingles(texts: pa.Array, size: int, share: float) -> dict[str, object]:
    words = WordSpans(texts, lower=True)
    hashes = words.window_hashes(size)
    is_shingle = words.starts_window(size)
    is_short = (words.counts > 0) & (words.counts < size)
    short_starts = words.offsets[:-1][is_short]
    short_lengths = words.counts[is_short]
    hashes[short_starts], is_shingle[short_starts] = 0, True
    for i in range(size - 1):
        active_starts = short_starts[short_lengths > i]
        hashes[active_starts] = mix64(
            hashes[active_starts] + words.hashes[active_starts + i]
        )

    hashes = hashes[is_shingle]
    offsets = counts_to_offsets(sum_segments(is_shingle, words.offsets))
    is_distinct = np.ones(len(hashes), bool)
    for start, end in pairwise(offsets):
        text_hashes = hashes[start:end]
        text_hashes.sort()
        is_distinct[start + 1 : end] = text_hashes[1:] != text_hashes[:-1]
    is_sampled = is_distinct & (hashes >> 48 < int(share * (1 << 16)))
    return {
        "n_shingles": sum_segments(is_distinct, offsets),
        "shingles": pack_lists(
            hashes[is_sampled].view(np.int64),
            counts_to_offsets(sum_segments(is_sampled, offsets)),
        ),
    }
