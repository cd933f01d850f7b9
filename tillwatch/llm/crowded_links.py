"""Exact link counts for nodes whose degree exceeds the maximum neighbour list size.

For these nodes, the whole connected component is the candidate set, and links are counted without
being materialised. A component's *core* is the set of nodes within half the threshold angle of its
centroid. All core pairs are linked, so they need no comparison. The remaining pairs are compared
in tiles of bounded size.
"""

from __future__ import annotations

from functools import partial
from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import let
from tillwatch.llm.tasks import Batches, map_batches
from tillwatch.llm.vector_blocks import (
    split_by_keys,
    normalize_vectors,
    rebatch_by_group,
)
from tillwatch.operators.skew import repartition_for_skew_join

TILE_NODES = 1024

# Prevents rounding error from admitting core pairs whose similarity is below the threshold.
_CORE_MARGIN = 1e-9


def with_core_flag(members_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``core`` column flagging members in the core of their component, keyed by ``root``."""
    exploded_df = members_df.selectExpr(
        "root", f"posexplode({_l2_normalize('vector')}) AS (axis, value)"
    )
    sums_df = exploded_df.groupBy("root", "axis").agg(F.sum("value").alias("value"))
    centroids_df = sums_df.groupBy("root").agg(
        F.expr("sort_array(collect_list(struct(axis, value))).value AS centre")
    )
    products_sql = f"zip_with({_l2_normalize('vector')}, {_l2_normalize('centre')}, (x, y) -> x * y)"
    similarity = F.expr(
        f"coalesce(aggregate({products_sql}, 0D, (total, x) -> total + x), 0)"
    )
    is_core = similarity >= cos(acos(threshold) / 2) + _CORE_MARGIN
    return (
        members_df.join(repartition_for_skew_join(centroids_df), "root")
        .withColumn("core", is_core)
        .drop("centre")
    )


def count_links(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts ``(id, n)`` of all links with a ``crowded`` or ``core`` endpoint.

    Each link is weighted by the ``copies`` of the node at its other end.
    """
    stats_df = members_df.groupBy("root").agg(
        F.expr("sum(IF(core, copies, 0)) AS core_copies"),
        F.expr(f"ceil(count_if(NOT core) / {TILE_NODES}) AS n_rows"),
        F.expr(f"ceil(count_if(core OR crowded) / {TILE_NODES}) AS n_columns"),
    )
    with_stats_df = members_df.join(repartition_for_skew_join(stats_df), "root")
    core_counts_df = with_stats_df.filter("core").selectExpr(
        "id", "core_copies - copies AS n"
    )

    columns = ["root", "id", "copies", "core", "crowded", "vector"]
    left_df = with_stats_df.filter("NOT core").selectExpr(
        *columns,
        "pmod(xxhash64(id), n_rows) AS row",
        "explode(sequence(0L, n_columns - 1)) AS column",
        "true AS visits",
    )
    right_df = with_stats_df.filter("(core OR crowded) AND n_rows > 0").selectExpr(
        *columns,
        "explode(sequence(0L, n_rows - 1)) AS row",
        "pmod(xxhash64(id), n_columns) AS column",
        "false AS visits",
    )
    tile_keys = ["root", "row", "column"]
    tiles_df = (
        left_df.unionByName(right_df)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    tile_counts_df = map_batches(
        tiles_df, partial(_count_in_tiles, tile_keys, threshold), "id long, n long"
    )
    return tile_counts_df.unionByName(core_counts_df)


def _l2_normalize(vector_sql: str) -> str:
    """Build SQL that scales a vector to unit length. A zero vector yields nulls.

    Dividing by the maximum absolute value first prevents overflow when squaring.
    """
    max_abs_sql = f"array_max(transform({vector_sql}, x -> abs(double(x))))"
    scaled_sql = let(
        "largest", max_abs_sql, f"transform({vector_sql}, x -> try_divide(x, largest))"
    )
    norm_sql = "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x))"
    return let(
        "scaled",
        scaled_sql,
        let("length", norm_sql, "transform(scaled, x -> x / length)"),
    )


def _count_in_tiles(keys: list[str], threshold: float, batches: Batches) -> Batches:
    for tile in (
        tile
        for batch in rebatch_by_group(batches, *keys)
        for tile in split_by_keys(batch, *keys)
    ):
        columns = "id", "copies", "core", "crowded", "visits"
        ids, copies, is_core, is_crowded, is_left = (
            np.asarray(tile[name]) for name in columns
        )
        unit_vectors = normalize_vectors(tile["vector"])
        is_linked = unit_vectors[is_left] @ unit_vectors[~is_left].T >= threshold
        # Pairs of crowded non-core nodes appear in both orders, so count only one of them.
        is_symmetric = is_crowded[is_left, None] & ~is_core[~is_left]
        is_linked &= ~is_symmetric | (ids[is_left, None] < ids[~is_left])
        counts = np.zeros(len(ids), np.int64)
        counts[is_left], counts[~is_left] = (
            is_linked @ copies[~is_left],
            copies[is_left] @ is_linked,
        )
        yield pa.record_batch({"id": ids[counts > 0], "n": counts[counts > 0]})
