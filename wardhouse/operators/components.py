"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step increases
the edge count, and paths shrink geometrically, so even very long ones converge in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import materialize


def build_group_edges(memberships: DataFrame, node: str, group_key: str) -> DataFrame:
    """Build the (``node``, ``parent``) edges that connect all members of each group.

    Linking each member to the group's minimum node takes n - 1 edges instead of n * n for all pairs.
    """
    roots = (
        memberships.groupBy(group_key)
        .agg(F.min(node).alias("parent"), F.max(node).alias("_greatest"))
        .filter(F.col("parent") != F.col("_greatest"))
    )
    edges = lookup_join(memberships, roots, [group_key], "inner").select(
        F.col(node).alias("node"), "parent"
    )
    return edges.filter(F.col("node") != F.col("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``parent``.

    ``edges`` has two columns and is treated as undirected. Root nodes have no output row. Each iteration
    is materialised to the shared scratch directory, so losing an executor recomputes only part of one.
    """
    src, dst = edges.columns
    edges = edges.filter(F.col(src) != F.col(dst))
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = materialize(edges.distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    rewired = lookup_join(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )
    return rewired.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.bool_or(F.col("side") == 0).alias("has_parent"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("has_parent") & (F.col("degree") > 1)).isEmpty()
