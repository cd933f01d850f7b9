"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each pass therefore runs a local join
that compares every node's neighbours with each other, and each node keeps its best candidates.
Random projection trees supply the initial candidates, because in high dimensions two
near-duplicates may have no neighbour in common.

Nodes have an ``id``, a ``vector`` and a ``space``, and are only compared within the same space. The
graph has one row per neighbour list entry: ``node``, ``neighbour``, ``cosine`` and a ``new`` flag.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_list_array, run_starts
from tillwatch.llm.tasks import Batches, make_arrow_udf, map_batches
from tillwatch.llm.vector_blocks import (
    split_by_keys,
    find_spanning_links,
    normalize_vectors,
    rebatch_by_group,
)
from tillwatch.llm.workspace import Workspace

_CODE_BITS = 62
_CANDIDATE_EDGE_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Settings for the approximate nearest-neighbour search.

    Attributes:
        threshold: minimum cosine similarity for an edge to count as a link.
        neighbours: base length of a neighbour list. A list that contains only links is saturated,
            and grows with each additional link up to ``max_neighbours``.
        leaf_size: number of adjacent nodes in a tree that are compared at a time.
        seed_miss: fraction of links that the trees may miss, leaving them to NN-descent.
        audit_size: size limit for the sample of nodes whose links are also found by brute force.
        min_recall: the search is retried with new trees if the audited recall is below this.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    leaf_size: int = 128
    seed_miss: float = 0.001
    max_trees: int = 32
    max_passes: int = 8
    audit_size: int = 2_000
    min_recall: float = 0.95
    max_attempts: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 1 <= self.neighbours <= self.max_neighbours):
            raise ValueError(f"cannot search with {self}")

    def trees_for(self, n_nodes: int) -> int:
        """Estimate the trees needed for a linked pair to share a leaf in a space of this size."""
        depth = max(log2(max(2 * n_nodes / self.leaf_size, 1)), 1)
        collision_prob = (1 - acos(self.threshold) / pi) ** depth
        return min(
            max(ceil(log(self.seed_miss) / log(1 - collision_prob)), 1), self.max_trees
        )


def find_initial_candidates(
    nodes: DataFrame, search: NeighbourSearchConfig, trees: int, seed: int
) -> DataFrame:
    """Return candidate edges from each random projection tree.

    Rows with a null cosine only record connectivity, replacing links that did not fit in a
    neighbour list. A tree is represented by sorting the nodes by which side of each hyperplane they
    fall on. It is evenly range-partitioned, so a dense cluster cannot overload a task.
    """
    projection_udf = make_arrow_udf(
        nodes.sparkSession,
        partial(_compute_projection_codes, trees, seed),
        "array<long>",
    )
    codes = F.posexplode(projection_udf("vector")).alias("tree", "code")
    with_codes = nodes.select("id", "space", "vector", codes)
    sort_cols = ["tree", "space", "code", "id"]
    leaves = with_codes.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return map_batches(
        leaves, partial(_compare_within_leaves, search, trees), _CANDIDATE_EDGE_SCHEMA
    )


def run_nn_descent(
    work: Workspace,
    nodes: DataFrame,
    candidate_edges: DataFrame,
    search: NeighbourSearchConfig,
) -> DataFrame:
    """Build and refine neighbour lists until a pass adds no links or ``max_passes`` is reached."""
    is_link = F.col("cosine") >= search.threshold
    graph = work.save(
        _build_neighbour_lists(candidate_edges.withColumn("new", F.lit(True)), search)
    )
    n_links = graph.filter(is_link).count()
    for _ in range(search.max_passes):
        new_edges = _local_join(nodes, graph, search).withColumn("new", F.lit(True))
        existing_edges = graph.withColumn("new", F.lit(False))
        graph = work.save(
            _build_neighbour_lists(existing_edges.unionByName(new_edges), search)
        )
        prev_n_links = n_links
        n_links = graph.filter(is_link).count()
        if n_links == prev_n_links:
            break
    return graph


def _build_neighbour_lists(
    candidate_edges: DataFrame, search: NeighbourSearchConfig
) -> DataFrame:
    distinct_edges = candidate_edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.bool_and("new").alias("new")
    )
    return _prune_neighbour_lists(distinct_edges, search)


def _prune_neighbour_lists(
    edges: DataFrame, search: NeighbourSearchConfig
) -> DataFrame:
    """Keep each node's top neighbours.

    Each task shuffles only its local top-k per node, so high-degree nodes do not cause skew.
    """
    rank_window = Window.partitionBy("node").orderBy(F.desc("cosine"), "neighbour")
    ranked = edges.withColumn("place", F.row_number().over(rank_window))
    should_keep = (F.col("place") <= search.neighbours) | (
        F.col("cosine") >= search.threshold
    )
    return (
        ranked.filter(F.col("place") <= search.max_neighbours)
        .filter(should_keep)
        .drop("place")
    )


def _local_join(
    nodes: DataFrame, graph: DataFrame, search: NeighbourSearchConfig
) -> DataFrame:
    """Compare each node's forward and reverse neighbours pairwise, up to one full list of each."""
    reverse_edges = graph.selectExpr(
        "neighbour AS node", "node AS neighbour", "cosine", "new"
    )
    all_edges = graph.unionByName(_prune_neighbour_lists(reverse_edges, search))
    # A list at maximum length accepts no more candidates, as that node's links are counted separately.
    min_cosine = (
        F.when(
            F.count_if(F.col("cosine") >= search.threshold) == search.max_neighbours,
            2.0,
        )
        .when(
            F.count("*") >= search.neighbours,
            F.least(F.min("cosine"), F.lit(search.threshold)),
        )
        .otherwise(-1.0)
    )
    cutoffs = graph.groupBy(F.col("node").alias("id")).agg(min_cosine.alias("to_beat"))
    with_cutoffs = (
        nodes.select("id", "space", "vector").join(cutoffs, "id").hint("rebalance")
    )
    neighbourhoods = all_edges.selectExpr(
        "node AS host", "neighbour AS id", "new"
    ).join(with_cutoffs, "id")
    partitioned = neighbourhoods.repartition("host").sortWithinPartitions(
        "space", "host", "id", "new"
    )
    return map_batches(
        partitioned,
        partial(_compare_within_neighbourhoods, search),
        _CANDIDATE_EDGE_SCHEMA,
    )


def _compute_projection_codes(trees: int, seed: int, vectors: pa.ListArray) -> pa.Array:
    dimensions = vectors.value_lengths().to_numpy()
    codes = np.zeros((len(vectors), trees), np.int64)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        unit_vectors = normalize_vectors(vectors.take(rows))
        for tree in range(trees):
            hyperplanes = np.random.default_rng([seed, tree]).normal(
                size=(dimension, _CODE_BITS)
            )
            codes[rows, tree] = (unit_vectors @ hyperplanes > 0) @ (
                1 << np.arange(_CODE_BITS)
            )
    return to_list_array(codes.ravel(), np.full(len(vectors), trees))


def _compare_within_leaves(
    search: NeighbourSearchConfig, trees: int, batches: Batches
) -> Batches:
    leaf_size = search.leaf_size
    neighbours_per_tree = ceil(2 * search.neighbours / trees)
    for group in (
        group for batch in batches for group in split_by_keys(batch, "tree", "space")
    ):
        ids = group["id"].to_numpy()
        unit_vectors = normalize_vectors(group["vector"])
        edge_batches = []
        for start in range(0, len(ids), leaf_size):
            leaf = slice(start, start + leaf_size)
            window = slice(
                max(start - leaf_size // 2, 0), start + leaf_size + leaf_size // 2
            )
            cosines = unit_vectors[leaf] @ unit_vectors[window].T
            cosines[ids[leaf, None] == ids[window]] = -np.inf
            rows, columns = _select_top_neighbours(cosines, neighbours_per_tree, search)
            edge_batches.append(
                _build_edge_batch(
                    ids[leaf][rows], ids[window][columns], cosines[rows, columns]
                )
            )
            is_link = cosines >= search.threshold
            if is_link.any():
                edge_batches.append(
                    _build_edge_batch(
                        *find_spanning_links(is_link, ids[leaf], ids[window]), None
                    )
                )
        yield pa.concat_batches(edge_batches)


def _compare_within_neighbourhoods(
    search: NeighbourSearchConfig, batches: Batches
) -> Batches:
    for group in (
        group
        for batch in rebatch_by_group(batches, "host")
        for group in split_by_keys(batch, "space")
    ):
        members = group.take(
            run_starts(group["host"].to_numpy(), group["id"].to_numpy())
        )
        ids, is_new, min_cosine = (
            np.asarray(members[name]) for name in ("id", "new", "to_beat")
        )
        unit_vectors = normalize_vectors(members["vector"])
        starts = run_starts(members["host"].to_numpy())
        sizes = np.diff(starts, append=len(ids))
        edge_batches = []
        for size in np.unique(sizes):
            neighbourhoods = starts[sizes == size, None] + np.arange(size)
            cosines = (
                unit_vectors[neighbourhoods] @ unit_vectors[neighbourhoods].mT
            ).reshape(-1, size)
            src = neighbourhoods.reshape(-1, 1)
            dst = np.repeat(neighbourhoods, size, axis=0)
            meets_cutoff = cosines >= min_cosine[src]
            cosines[~(meets_cutoff & (src != dst) & (is_new[src] | is_new[dst]))] = (
                -np.inf
            )
            rows, columns = _select_top_neighbours(cosines, search.neighbours, search)
            pairs = ids[src[rows, 0]], ids[dst[rows, columns]]
            edge_batches.append(_build_edge_batch(*pairs, cosines[rows, columns]))
        yield pa.concat_batches(edge_batches)


def _select_top_neighbours(
    cosines: np.ndarray, k: int, search: NeighbourSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` finite entries and any additional links.

    Each row is limited to ``max_neighbours`` entries.
    """
    top_indices = np.argsort(-cosines, axis=1)[:, : search.max_neighbours]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    should_keep = (np.arange(top_indices.shape[1]) < k) | (
        top_cosines >= search.threshold
    )
    rows, ranks = np.nonzero(should_keep & np.isfinite(top_cosines))
    return rows, top_indices[rows, ranks]


def _build_edge_batch(
    nodes: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray | None
) -> pa.RecordBatch:
    values = pa.nulls(len(nodes), pa.float64()) if cosines is None else cosines
    return pa.record_batch({"node": nodes, "neighbour": neighbours, "cosine": values})
