"""Exact set similarity join using metric space partitioning on Jaccard distance.

Pivots partition a region into Voronoi cells. By the triangle inequality, a set can have a match in
another cell only if that cell's pivot is at most two radii farther away than its own, so it is
replicated there only in that case. Oversized cells are partitioned recursively. See Jacox and Samet,
"Metric Space Similarity Joins" (TODS 2008), and Das Sarma et al., "ClusterJoin" (VLDB 2014).

Each row's ``visits`` bitmask has a bit for every level at which it was replicated outside its home cell.
Two rows that share a bit are handled in another cell and skipped, so every pair is evaluated exactly once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    counts_to_offsets,
    offsets_to_segment_ids,
    pack_lists,
    unpack_lists,
)
from wardhouse.llm.execution import with_computed_columns, write_step
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import lookup_join
from wardhouse.sources.scratch import ScratchFolder

# Approximate maximum number of shingles compared per task.
CAPACITY = 1 << 20

_PIVOT_CANDIDATES = 16

# Candidates within this distance share a pivot. Cell 0 has a virtual pivot at this distance from
# every set, so that an outlier far from all real pivots is not on the boundary of all their cells.
_PIVOT_SPACING = 0.5

# A cell with more than this fraction of its region's load is too dense or too sparse for pivots to split.
_MIN_SHRINK_FACTOR = 0.75

# A set's load is its size plus this overhead, so task capacity bounds both the shingle and pair counts.
_ROW_OVERHEAD = 1024

# Safety margin for floating-point error. Distances only determine where pairs are evaluated.
_EPSILON = 1e-9

# The two lowest bits of ``visits`` are reserved for the two sides of a tile.
_FIRST_LEVEL_BIT = 4


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join that links sets with a Jaccard similarity of at least ``percent`` percent.

    Each task processes up to roughly ``capacity`` shingles. If ``count_links`` is False, pairs that both match
    their pivot are skipped: connected components stay exact, and large near-duplicate clusters cost less.
    """

    percent: int
    count_links: bool = True
    capacity: int = CAPACITY

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"the similarity must be above 0 and at most 100 percent, not {self.percent}"
            )

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    def join(self, scratch: ScratchFolder, sets: DataFrame) -> DataFrame:
        """Self-join sets (``node``, ``copies``, ``shingles``) within each ``region`` without materialising pairs.

        Returns a row per ``node`` for each cell core or tile in which it has matches. ``root`` identifies its
        local connected component, and ``links`` is the sum of ``copies`` over those matches.
        """
        regions = sets.withColumns(
            {"region": F.col("region").cast("string"), "visits": F.lit(0).cast("long")}
        )
        should_split = (F.col("load") > self.capacity) & (
            F.col("load") <= _MIN_SHRINK_FACTOR * F.col("parent_load")
        )
        leaf_dfs = []
        for level in count():
            cells = write_step(scratch, self._split(regions, level), f"cells-{level}")
            loads = write_step(scratch, _compute_cell_loads(cells), f"loads-{level}")
            leaf_dfs.append(cells.join(loads.filter(~should_split), "region"))
            if loads.filter(should_split).isEmpty():
                break
            regions = cells.join(
                loads.filter(should_split), "region", "left_semi"
            ).select(regions.columns)

        leaves = union_all(leaf_dfs)
        core_links = leaves.filter("is_core").select(
            "node", "root", (F.col("core_copies") - F.col("copies")).alias("links")
        )
        tiles = self._tiles(leaves).groupBy("tile")
        tile_links = tiles.applyInArrow(
            lambda tile: self._join_tile(tile), "node long, root long, links long"
        )
        return write_step(
            scratch, core_links.unionByName(tile_links).filter("links > 0"), "links"
        )

    def _split(self, regions: DataFrame, level: int) -> DataFrame:
        """Assign each set to its nearest pivot's cell and replicate it to higher-numbered cells within range."""
        # Sample one candidate per hash bucket to spread a large region's aggregation across tasks.
        node_hash = F.xxhash64("node", F.lit(level))
        buckets = regions.groupBy("region", F.pmod(node_hash, F.lit(_PIVOT_CANDIDATES)))
        sampled = buckets.agg(F.min_by("shingles", node_hash).alias("set"))
        candidates = sampled.groupBy("region").agg(
            F.sort_array(F.collect_list("set")).alias("pivots")
        )
        choose_pivots = partial(_choose_pivots, by_consensus=self.count_links)
        pivots = with_computed_columns(
            candidates, choose_pivots, ["pivots"], "pivots array<array<long>>"
        )

        size = F.size("shingles")
        overlaps = F.transform(
            "pivots", lambda pivot: F.size(F.array_intersect("shingles", pivot))
        )
        distances = F.zip_with(
            "pivots",
            overlaps,
            lambda pivot, overlap: 1 - overlap / (size + F.size(pivot) - overlap),
        )
        distances_df = lookup_join(regions, pivots, ["region"], "inner").select(
            *regions.columns,
            F.explode(F.array(F.concat(F.lit([_PIVOT_SPACING]), distances))).alias(
                "distances"
            ),
        )

        cell = F.col("cell")
        distance = F.col("distance")
        min_distance = F.array_min("distances")
        home_cell = F.array_position("distances", min_distance) - 1
        in_window = (cell > home_cell) & (
            distance - min_distance <= 2 * self.radius + _EPSILON
        )
        visits = F.col("visits") + F.when(cell == home_cell, 0).otherwise(
            _FIRST_LEVEL_BIT << level
        )
        # Sets within half the radius of a pivot all match each other; within the radius, they connect through it.
        core_radius = self.radius / 2 if self.count_links else self.radius
        is_core = (
            (visits == 0) & (cell > 0) & (distance <= max(core_radius - _EPSILON, 0))
        )
        exploded_df = distances_df.select(
            "*", F.posexplode("distances").alias("cell", "distance")
        )
        return exploded_df.filter((cell == home_cell) | in_window).select(
            F.concat_ws("/", "region", cell).alias("region"),
            F.col("region").alias("parent"),
            "node",
            "copies",
            "shingles",
            (size + _ROW_OVERHEAD).alias("own_load"),
            visits.alias("visits"),
            (cell == home_cell).alias("is_home"),
            is_core.alias("is_core"),
        )

    def _tiles(self, leaves: DataFrame) -> DataFrame:
        """Split each cell into half-capacity chunks and pair them into tiles, skipping core-to-core pairs."""
        non_core_chunks = F.ceil(
            2 * (F.col("load") - F.col("core_load")) / self.capacity
        )
        core_chunks = F.ceil(2 * F.col("core_load") / self.capacity)
        is_core = F.col("is_core")
        node_hash = F.xxhash64("node")
        chunk = F.when(
            is_core, non_core_chunks + F.pmod(node_hash, core_chunks)
        ).otherwise(F.pmod(node_hash, non_core_chunks))
        other_chunks = F.sequence(
            F.lit(0),
            F.when(is_core, non_core_chunks).otherwise(non_core_chunks + core_chunks)
            - 1,
        )

        other_chunk = F.col("partner")
        side = F.when(chunk < other_chunk, 1).when(chunk > other_chunk, 2).otherwise(0)
        paired = leaves.filter(non_core_chunks > 0).withColumn(
            "partner", F.explode(other_chunks)
        )
        return paired.filter((chunk != other_chunk) | (F.col("rim_sets") > 1)).select(
            # Use one concatenated key, or Spark would reuse the upstream join's partitioning by region.
            F.concat_ws(
                " ",
                "region",
                F.least(chunk, other_chunk),
                F.greatest(chunk, other_chunk),
            ).alias("tile"),
            "node",
            "copies",
            "shingles",
            (F.col("visits") + side).alias("visits"),
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, visits = (
            tile[name].to_numpy() for name in ("node", "copies", "visits")
        )
        intersection_sizes, union_sizes = _compute_pairwise_overlaps(tile["shingles"])
        adjacency = (100 * intersection_sizes >= self.percent * union_sizes) & (
            visits[:, None] & visits == 0
        )
        np.fill_diagonal(adjacency, False)

        roots = np.full(len(nodes), -1)
        while (unassigned := np.flatnonzero(roots < 0)).size:
            frontier = unassigned[:1]
            while frontier.size:
                roots[frontier] = unassigned[0]
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": adjacency @ copies}
        )


def _compute_cell_loads(cells: DataFrame) -> DataFrame:
    """Compute the total, core and parent region loads for each cell that has candidate pairs."""
    is_core = F.col("is_core")
    loads = cells.groupBy("parent", "region").agg(
        F.sum("own_load").alias("load"),
        F.sum(F.when(F.col("is_home"), F.col("own_load"))).alias("home_load"),
        F.sum(F.when(is_core, F.col("own_load")).otherwise(0)).alias("core_load"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("root"),
        F.count_if(~is_core).alias("rim_sets"),
        ((F.count("*") > 1) & (F.bit_and("visits") == 0)).alias("has_pairs"),
    )
    parent_load = F.sum("home_load").over(Window.partitionBy("parent"))
    return (
        loads.withColumn("parent_load", parent_load)
        .filter("has_pairs")
        .drop("parent", "home_load", "has_pairs")
    )


def _choose_pivots(
    candidate_lists: pa.Array, by_consensus: bool
) -> dict[str, pa.Array]:
    """Cluster each region's candidates and return a pivot per cluster: its central set or majority-vote shingles.

    The consensus of near duplicates recovers their unedited original, so it is half as far from each as
    they are from one another. It may not be an input set, though, so it cannot be used to connect them.
    """
    candidates, offsets = unpack_lists(candidate_lists)
    pivots, pivot_offsets = [], [0]
    for start, end in pairwise(offsets):
        similarities = np.divide(*_compute_pairwise_overlaps(candidates[start:end]))
        is_unassigned = np.ones(end - start, bool)
        for centre in np.argsort(-similarities.sum(axis=1), kind="stable"):
            if is_unassigned[centre]:
                cluster = np.flatnonzero(
                    is_unassigned & (1 - similarities[centre] <= _PIVOT_SPACING)
                )
                members = cluster if by_consensus else np.array([centre])
                shingles, counts = np.unique(
                    candidates.take(start + members).flatten(), return_counts=True
                )
                pivots.append(shingles[2 * counts > len(members)])
                is_unassigned[cluster] = False
        pivot_offsets.append(len(pivots))
    pivot_sets = pack_lists(
        np.concatenate(pivots), counts_to_offsets([len(pivot) for pivot in pivots])
    )
    return {"pivots": pack_lists(pivot_sets, np.array(pivot_offsets))}


def _compute_pairwise_overlaps(
    sets: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes by block matrix multiplication over shared shingles."""
    shingles, offsets = unpack_lists(sets)
    sizes = np.diff(offsets)
    _, columns, doc_freqs = np.unique(
        shingles.to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[columns] > 1
    rows = offsets_to_segment_ids(offsets)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[columns[is_shared]]

    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    width = np.count_nonzero(doc_freqs > 1)
    block_width = max((1 << 22) // len(sizes), 1)
    for start in range(0, width, block_width):
        block = np.zeros((len(sizes), min(block_width, width - start)), np.float32)
        in_block = (columns >= start) & (columns < start + block_width)
        block[rows[in_block], columns[in_block] - start] = 1
        intersection_sizes += (block @ block.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes, sizes[:, None] + sizes - intersection_sizes
