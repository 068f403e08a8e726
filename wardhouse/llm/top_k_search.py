"""Exact top-k search by inner product, with block-max pruning.

Vectors are clustered by similarity into blocks. Each block stores the minimum and maximum of each
term (component) and a forward index of its vectors. A query visits blocks in descending order of
upper bound and stops when the bound is below its k-th score. See Mallia et al., "Faster
Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024). Terms may be negative here, so the
bound uses the block's minimum wherever the query weight is negative.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    concat_ranges,
    unpack_lists,
)
from wardhouse.llm.execution import prepare_workers, write_step
from wardhouse.sources.scratch import ScratchFolder

_INDEX_SCHEMA = "shard long, vec_ids array<long>, maxima array<long>, minima array<long>, forward array<long>"
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_CHUNK_SIZE = 256


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    A row is dropped if its id or embedding is null, if a component is null or not finite, or if
    the scaled norm is so large (3e9 or more) that its scores could overflow a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null; NaN and infinity compare as greater than any number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 9e18)
    )
    return valid_embeddings.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_size: int = 32,
    shard_size: int = 16_384,
    batch_size: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantise``. Vectors with the query's own id are
    excluded, and ties go to the smaller id. Rows are deduplicated, queries with the same id share one
    ranking, and shorter vectors are zero-padded. A query with no candidates produces no rows.

    Neither side is broadcast or collected. Each task searches one shard of about ``shard_size`` vectors
    for one batch of about ``batch_size`` queries, and emits up to ``k`` rows per query.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, vectors = (
        df.select(F.col("vec_id").cast("long"), "vector") for df in (queries, vectors)
    )
    n_batches = math.ceil(queries.count() / batch_size) or 1
    n_shards = math.ceil(vectors.count() / shard_size) or 1
    index = write_step(
        ScratchFolder(vectors.sparkSession, "search"),
        build_index(vectors, n_shards, block_size),
        "index",
    )

    def search_shard(batch: pa.Table, blocks: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64), *_search_shard(batch, blocks, k)]
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    replicated_queries = queries.distinct().withColumns(
        {"batch": _hash_bucket(n_batches), "shard": _explode_range(n_shards)}
    )
    replicated_index = index.withColumn("batch", _explode_range(n_batches))
    cogrouped = replicated_queries.groupBy("shard", "batch").cogroup(
        replicated_index.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def build_index(vectors: DataFrame, n_shards: int, block_size: int) -> DataFrame:
    """Build one index row per block, with its shard, vector ids, per-term maxima and minima, and flattened vectors."""
    prepare_workers(vectors.sparkSession)

    def index_shard(rows: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(rows["vector"])
        blocks = list(_split_into_blocks(matrix, np.arange(len(matrix)), block_size))
        order = np.concatenate(blocks)
        offsets = counts_to_offsets([len(block) for block in blocks])
        matrix, term_offsets = matrix[order], matrix.shape[1] * np.arange(
            len(blocks) + 1
        )
        return pa.table(
            {
                "shard": rows["shard"][: len(blocks)],
                "vec_ids": pack_lists(rows["vec_id"].to_numpy()[order], offsets),
                "maxima": pack_lists(
                    np.maximum.reduceat(matrix, offsets[:-1]).ravel(), term_offsets
                ),
                "minima": pack_lists(
                    np.minimum.reduceat(matrix, offsets[:-1]).ravel(), term_offsets
                ),
                "forward": pack_lists(matrix.ravel(), matrix.shape[1] * offsets),
            }
        )

    return (
        vectors.distinct()
        .withColumn("shard", _hash_bucket(n_shards))
        .groupBy("shard")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_padded_matrix(lists: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list or ``min_width``, whichever is greater."""
    values, offsets = unpack_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = (
        values.to_numpy()
    )
    return matrix


def _split_into_blocks(
    matrix: np.ndarray, rows: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Split rows by bisecting k-means until each group fits in a block, which keeps the bounds tight."""
    if len(rows) <= block_size:
        yield rows
        return
    points = matrix[rows] - matrix[rows].mean(axis=0)
    margins = points[:, points.var(axis=0).argmax()]
    for _ in range(3):
        if margins.min() < 0 < margins.max():
            left_centroid = points[margins < 0].mean(axis=0)
            right_centroid = points[margins >= 0].mean(axis=0)
            margins = (points - (left_centroid + right_centroid) / 2) @ (
                right_centroid - left_centroid
            )

    # Split on a block boundary, with at least a tenth of the blocks on each side to limit recursion depth.
    n_blocks = math.ceil(len(rows) / block_size)
    rows = rows[np.argsort(margins, kind="stable")]
    min_blocks = math.ceil(n_blocks / 10)
    split_idx = block_size * min(
        max(round(np.count_nonzero(margins < 0) / block_size), min_blocks),
        n_blocks - min_blocks,
    )
    yield from _split_into_blocks(matrix, rows[:split_idx], block_size)
    yield from _split_into_blocks(matrix, rows[split_idx:], block_size)


def _search_shard(batch: pa.Table, blocks: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield the query ids, vector ids and scores of a shard's top ``k`` hits for each query in a batch."""
    if not len(batch) or not len(blocks):
        return
    vec_ids, maxima, minima = (
        _to_padded_matrix(blocks[name]) for name in ("vec_ids", "maxima", "minima")
    )
    (n_blocks, n_slots), n_terms = vec_ids.shape, maxima.shape[1]
    is_filled = (
        np.arange(n_slots) < np.diff(unpack_lists(blocks["vec_ids"])[1])[:, None]
    )
    forward = _to_padded_matrix(blocks["forward"], n_slots * n_terms).reshape(
        n_blocks, n_slots, n_terms
    )
    all_ids, all_weights = (
        batch["vec_id"].to_numpy(),
        _to_padded_matrix(batch["vector"], n_terms)[:, :n_terms],
    )

    # Use the fastest dtype that represents every sum exactly.
    max_abs_score = int(np.abs(all_weights).sum(axis=1).max()) * int(
        max(maxima.max(), -minima.min())
    )
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )
    forward, maxima, minima, all_weights = (
        values.astype(dtype) for values in (forward, maxima, minima, all_weights)
    )

    for start in range(0, len(batch), _QUERY_CHUNK_SIZE):
        query_ids = all_ids[start:][:_QUERY_CHUNK_SIZE]
        weights = all_weights[start:][:_QUERY_CHUNK_SIZE]
        upper_bounds = (
            np.maximum(weights, 0) @ maxima.T + np.minimum(weights, 0) @ minima.T
        )
        best_scores = np.full((len(weights), k), _NO_SCORE)
        best_ids = np.zeros((len(weights), k), np.int64)
        active = np.arange(len(weights))
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            block_idx = next_blocks[active]
            scores = _score_blocks(forward[block_idx], weights[active])
            scores[
                ~is_filled[block_idx] | (vec_ids[block_idx] == query_ids[active, None])
            ] = _NO_SCORE

            can_improve = scores.max(axis=1) >= best_scores[active, -1]
            update_idx = active[can_improve]
            scores = np.hstack([best_scores[update_idx], scores[can_improve]])
            ids = np.hstack([best_ids[update_idx], vec_ids[block_idx[can_improve]]])
            top_idx = np.lexsort((ids, ~scores))[:, :k]
            best_scores[update_idx], best_ids[update_idx] = (
                np.take_along_axis(values, top_idx, 1) for values in (scores, ids)
            )
        is_hit = best_scores != _NO_SCORE
        yield np.stack(
            [
                np.repeat(query_ids, is_hit.sum(axis=1)),
                best_ids[is_hit],
                best_scores[is_hit],
            ]
        )


def _score_blocks(forward: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the inner product of each query with every vector in its corresponding block."""
    return (forward @ weights[:, :, None])[:, :, 0].astype(np.int64)
