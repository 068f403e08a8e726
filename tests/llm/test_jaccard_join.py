import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    lower_words_in,
    generate_text,
)
from wardhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from wardhouse.llm.metric_join import MetricJoin
from wardhouse.sources.scratch import ScratchFolder


def find_neighbours(shingle_sets, threshold_percent):
    neighbours = [set() for _ in shingle_sets]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            neighbours[i].add(j)
            neighbours[j].add(i)
    return neighbours


def find_components(neighbours):
    components = {}
    for start in range(len(neighbours)):
        visited, frontier = set(), {start} - components.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        components |= dict.fromkeys(visited, frozenset(visited))
    return components


def brute_force(rows, size, threshold_percent):
    word_lists = [lower_words_in(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in word_lists
    ]
    neighbours = find_neighbours(shingle_sets, threshold_percent)
    for node, component in find_components(neighbours).items():
        doc_ids = {rows[member][0] for member in component} - {None}
        yield rows[node][0], len(shingle_sets[node]), min(doc_ids, default=None), len(
            neighbours[node]
        )


@pytest.fixture(scope="module")
def rows():
    """Generate a large near-duplicate cluster, a chain of successive edits, near-threshold pairs and edge cases."""
    rng = random.Random(0)
    edit_chain = [generate_text(1, 120)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "words two",
        generate_text(2, 20_000),
        generate_text(2, 19_000),
        *edit_chain,
    ]
    texts += [apply_random_edits(generate_text(3, 100), i % 5, rng) for i in range(150)]
    texts += [
        generate_text(seed, count) for seed in range(74, 92) for count in (103, seed)
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *docs,
        *docs[::20],
        (None, texts[-2]),
        (None, "all alone"),
        (docs[-1][0], "an id again"),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "capacity"), [(4, 85, 1 << 20), (5, 80, 40_000)]
)
def test_components_and_links_match_brute_force(spark, rows, size, percent, capacity):
    result_df = jaccard_join(
        create_documents_df(spark, rows, "digest", "shingles", "node"),
        size,
        percent,
        capacity,
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, size, percent))


@pytest.mark.parametrize("count_links", [True, False])
def test_recursive_partitioning_does_not_drop_or_duplicate_pairs(spark, count_links):
    rng = random.Random(1)
    # Overlapping integer ranges form long chains that cross partition boundaries for any choice of pivots.
    shingle_sets = [
        set(range(start, start + rng.randint(36, 44)))
        for start in rng.choices(range(900), k=700)
    ]
    node_rows = [
        (0, node, 1 + node % 3, sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    region_df = create_df(
        spark, "region long, node long, copies long, shingles array<long>", node_rows
    )
    with ScratchFolder(spark, "test") as scratch:
        links = collect_tuples(
            MetricJoin(85, count_links, capacity=100_000).join(scratch, region_df)
        )
        assert Path(urlparse(scratch.path).path, "cells-1").exists()

    expected = find_neighbours(shingle_sets, 85)
    actual = [set() for _ in shingle_sets]
    link_counts = [0] * len(shingle_sets)
    for node, root, count in links:
        actual[node].add(root)
        actual[root].add(node)
        link_counts[node] += count
    assert find_components(actual) == find_components(expected)
    assert not count_links or link_counts == [
        sum(1 + node % 3 for node in neighbours) for neighbours in expected
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparisons(
    spark, count_links
):
    class NoPairwiseMetricJoin(MetricJoin):
        def _join_tile(self, tile):
            raise AssertionError("pairs were compared")

    # Replace four of the 150 shingles in each set to simulate a single-word edit.
    shingles_expr = "array_except(sequence(0L, 149L), sequence(id % 147, id % 147 + 3)) || sequence(-4 * id - 4, -4 * id - 1)"
    region_df = spark.range(5000).selectExpr(
        "0 AS region", "id AS node", "1L AS copies", f"{shingles_expr} AS shingles"
    )
    with ScratchFolder(spark, "test") as scratch:
        links_df = NoPairwiseMetricJoin(85, count_links).join(scratch, region_df)
        assert to_multiset(links_df.select("root", "links")) == {(0, 4999): 5000}


def test_deduplication_keeps_first_row_of_each_group_unchanged(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [
        (2, f"{text} more"),
        (None, other_text),
        (7, None),
        (8, " "),
        (9, generate_text(3, 100)),
    ]
    duplicate_rows = [
        (5, text),
        (6, text.upper().replace("É", "é")),
        (None, text),
        (9, text),
        *expected_rows[:3],
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, duplicate_rows + expected_rows, "key", "document")
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, "extra", "extra") for row in expected_rows
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="above 0"):
        MetricJoin(0)
