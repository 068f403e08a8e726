import math
import random

import pyarrow as pa
import pytest

from tests.helpers import to_multiset, create_df, collect_tuples
from wardhouse.llm import top_k_search
from wardhouse.llm.top_k_search import build_index, quantise, search_top_k

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, vectors, k):
    for query_id, query_vector in queries:
        candidates = {
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        }
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1)
        )


@pytest.mark.parametrize(
    "largest", [1, 100_000, 10**9], ids=["many ties", "beyond floats", "beyond doubles"]
)
def test_results_match_brute_force_across_shards_and_batches(spark, largest):
    rng = random.Random(largest)
    lengths = rng.choices([0, 3, 6], [1, 2, 30], k=400)
    vectors = [
        (n - 50, [rng.randint(-largest, largest) for _ in range(length)])
        for n, length in enumerate(lengths)
    ]
    vectors += [(n, vectors[0][1]) for n in range(1000, 1200)] + vectors[:30]
    queries = vectors[::10]

    result_df = search_top_k(
        create_df(spark, SCHEMA, queries),
        create_df(spark, SCHEMA, vectors),
        5,
        8,
        250,
        40,
    )
    assert to_multiset(result_df) == to_multiset(set(brute_force(queries, vectors, 5)))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = create_df(
        spark, f"{SCHEMA}, shard string", [(0, [1], "extra"), (1, [-2], "extra")]
    )
    assert to_multiset(search_top_k(vectors_df, vectors_df, 5)) == to_multiset(
        [(0, 1, 1, -2), (1, 1, 0, -2)]
    )
    assert search_top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_prunes_most_blocks_for_clustered_vectors(spark, monkeypatch):
    vectors = [
        (n, [100 * (dim == n % 8) + n * (dim + 3) % 7 for dim in range(8)])
        for n in range(1024)
    ]
    blocks = build_index(create_df(spark, SCHEMA, vectors), 1, 16).toArrow()
    score_calls = []
    original_score_blocks = top_k_search._score_blocks
    monkeypatch.setattr(
        top_k_search,
        "_score_blocks",
        lambda *args: score_calls.append(1) or original_score_blocks(*args),
    )

    (hits,) = top_k_search._search_shard(
        pa.table({"vec_id": [3], "vector": [vectors[3][1]]}), blocks, 5
    )
    assert hits[1].tolist() == [
        vec_id for _, _, vec_id, _ in brute_force([vectors[3]], vectors, 5)
    ]
    assert len(score_calls) <= len(blocks) / 3


def test_quantise_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, []),
        (None, [1.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
    ]
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>", [*rows, (7, [3e38])]
    )
    assert collect_tuples(quantise(embeddings_df)) == [(1, [128, -1]), (2, [])]
