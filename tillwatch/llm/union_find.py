"""Union-find over an edge table, using only DataFrame operations.

Each iteration attaches every root that has a smaller neighbour to its smallest one (union),
flattens the trees by pointer jumping (path compression), and replaces edge endpoints with their
roots. Two iterations at least halve the number of roots that still have an edge. All joins are
between materialized tables, so adaptive query execution can split the skewed partitions caused by
a root with a large share of the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.workspace import Workspace


def find_roots(ws: Workspace, raw_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each node ``id`` to ``root``, the smallest id in its component.

    Nodes that are their own root are omitted.
    """
    edges = ws.save(_normalize_links(raw_edges))
    forests = []
    while n_edges := edges.count():
        parents = edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("root"))
        forest = _compress_paths(ws, ws.save_narrow(parents, n_edges), n_edges)
        forests.append((forest, n_edges))
        contracted_edges = replace_with_root(
            replace_with_root(edges, "a", forest), "b", forest
        )
        edges = ws.save_narrow(_normalize_links(contracted_edges), n_edges)

    if not forests:
        return edges.selectExpr("b AS id", "a AS root")
    roots, _ = forests.pop()
    for forest, n_edges in reversed(forests):
        roots = ws.save_narrow(
            replace_with_root(forest, "root", roots).unionByName(roots), n_edges
        )
    return roots


def update_roots(ws: Workspace, roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a ``find_roots`` result with new edges, merging only the affected components."""
    merged = find_roots(
        ws, replace_with_root(replace_with_root(new_edges, "a", roots), "b", roots)
    )
    return ws.save(replace_with_root(roots, "root", merged).unionByName(merged))


def replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its root."""
    lookup = roots.select(F.col("id").alias(column), F.col("root").alias("found_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("found_root", column)).drop(
        "found_root"
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``id``."""
    return df.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def _normalize_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compress_paths(ws: Workspace, forest: DataFrame, n_edges: int) -> DataFrame:
    """Point every node at its grandparent until none has one, which halves the depth each time."""
    while True:
        grandparents = forest.selectExpr("id AS root", "root AS grandparent")
        joined = ws.save_narrow(forest.join(grandparents, "root", "left"), n_edges)
        if joined.filter("grandparent IS NOT NULL").isEmpty():
            return forest
        forest = joined.selectExpr("id", "coalesce(grandparent, root) AS root")
