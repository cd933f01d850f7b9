"""Connected components of an undirected graph by randomised contraction.

Each iteration ranks the nodes by a newly seeded hash and merges every node into a nearby low-ranked
one. A constant fraction of nodes is removed each time, so even a long chain takes O(log n) ever
smaller iterations (Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwatch.functions.expressions import columns
from tillwatch.operators.skew import repartition_for_skew_join
from tillwatch.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return the ``component`` of each ``node`` connected to another.

    The component ID is an arbitrary node in that component.
    """
    edges = _normalize_edges(edges)
    merge_history = []
    while not edges.isEmpty():
        merges = materialize(_find_merge_targets(edges, seed=len(merge_history)))
        merge_history.append(merges)
        edges = _normalize_edges(_contract_edges(edges, merges))

    components = (
        merge_history.pop()
        if merge_history
        else edges.selectExpr("a AS node", "b AS component")
    )
    for merges in reversed(merge_history):
        final_components = components.selectExpr(
            "node AS component", "component AS final"
        )
        components = merges.join(final_components, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, or to that neighbour's lowest if it is lower.

    The second hop merges a hub and all its leaves in a single iteration.
    """

    def rank_expr(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS hash, {node_col} AS node)"

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = adjacency.groupBy("node").agg(
        *columns(near=f"min({rank_expr('neighbour')}).node")
    )
    second_hop = repartition_for_skew_join(
        min_neighbours.selectExpr("node AS near", "near AS far")
    )
    merge_target = f"least({rank_expr('near')}, {rank_expr('far')}).node"
    return min_neighbours.join(second_hop, "near").selectExpr(
        "node", f"{merge_target} AS component"
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Map endpoints to merge targets. Both inputs are file-backed, so AQE can split skewed joins."""
    return (
        edges.join(merges.selectExpr("node AS a", "component AS merged_a"), "a")
        .join(merges.selectExpr("node AS b", "component AS merged_b"), "b")
        .selectExpr("merged_a AS a", "merged_b AS b")
    )
