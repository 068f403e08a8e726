import itertools
import random

from tests.helpers import to_multiset, create_df
from wardhouse.operators import components
from wardhouse.operators.components import connected_components, build_group_edges


def reference_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    parents = {node: node for edge in edges for node in edge}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [(node, find_root(node)) for node in parents if find_root(node) != node]


def test_components_match_union_find_with_self_loops_duplicates_and_nulls(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (None, 3)])
    )
    assert to_multiset(components_df) == to_multiset(reference_components(edges))


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda *args: materialize_calls.append(1) or original_materialize(*args),
    )
    nodes = random.Random(2).sample(range(2000), 2000)

    components_df = connected_components(
        create_df(spark, "a int, b int", itertools.pairwise(nodes))
    )

    assert to_multiset(components_df) == to_multiset(
        (node, 0) for node in range(1, 2000)
    )
    assert len(materialize_calls) <= 15


def test_group_edges_link_members_to_smallest_id(spark):
    memberships_df = create_df(
        spark,
        "id int, team string",
        [*[(node, "big") for node in range(1000)], (5000, "alone")],
    )
    assert to_multiset(build_group_edges(memberships_df, "id", "team")) == to_multiset(
        (node, 0) for node in range(1, 1000)
    )
