"""Group near-duplicate embeddings by cosine similarity using a nearest-neighbour graph."""

from __future__ import annotations

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.crowded_links import count_links, with_core_flag
from tillwatch.llm.frames import FINGERPRINT_COLUMNS, fingerprint, deduplicate_by_id
from tillwatch.llm.neighbour_graph import (
    NeighbourSearchConfig,
    run_nn_descent,
    find_initial_candidates,
)
from tillwatch.llm.tasks import Batches, map_batches
from tillwatch.llm.union_find import find_roots, with_root
from tillwatch.llm.vector_blocks import normalize_vectors
from tillwatch.llm.workspace import Workspace, keep, workspace

# Spark orders NaN above infinity, so a single comparison filters out both.
_VALID_EMBEDDING_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_RECALL_BLOCK_SIZE = 1024


def find_embedding_duplicates(
    embeddings_df: DataFrame, config: NeighbourSearchConfig = NeighbourSearchConfig()
) -> DataFrame:
    """Link rows that share a ``label`` and whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per ``vec_id`` with ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether it has that
    id) and ``audited_recall`` (the estimated recall of the search). Links may be missed, but none
    is below the threshold. Warns if recall is still below ``min_recall`` after the last attempt.

    Identical vectors are linked. Rows are never linked if the label is null, or if the vector is
    null, empty, all zeros or contains a null or non-finite value. Vectors of different dimensions
    are not compared. Rows with a null id are dropped, and for duplicate ids only the row with the
    greatest vector is used. Empty input produces empty output.
    """
    deduped_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    valid_df = deduped_df.filter(_VALID_EMBEDDING_FILTER).select(
        "*", *fingerprint("label", "embedding")
    )
    distinct_df = valid_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("vec_id").cast("long").alias("id"),
        F.count("*").alias("copies"),
        F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
        F.first("embedding").alias("vector"),
    )
    with workspace(deduped_df.sparkSession) as work:
        components_df, recall = _search_neighbours(work, work.save(distinct_df), config)
        assigned_df = valid_df.select("vec_id", *FINGERPRINT_COLUMNS).join(
            components_df, FINGERPRINT_COLUMNS
        )
        all_ids_df = deduped_df.select("vec_id").join(assigned_df, "vec_id", "left")
        result_df = all_ids_df.selectExpr(
            "vec_id",
            "coalesce(n_others + copies - 1, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "coalesce(root, vec_id) = vec_id AS kept",
            f"{recall}D AS audited_recall",
        )
        return keep(result_df)


def _search_neighbours(
    work: Workspace, nodes_df: DataFrame, config: NeighbourSearchConfig
) -> tuple[DataFrame, float]:
    """Run NN-descent, retrying with more trees until ``min_recall`` or ``max_attempts`` is reached."""
    max_space_size = (
        nodes_df.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    )
    candidates_df = graph_df = None
    for attempt in range(config.max_attempts):
        seeds_df = work.save(
            find_initial_candidates(
                nodes_df, config, config.trees_for(max_space_size), attempt
            )
        )
        candidates_df = (
            seeds_df
            if graph_df is None
            else seeds_df.union(candidates_df).union(graph_df.drop("new"))
        )
        graph_df = run_nn_descent(
            work, nodes_df, candidates_df.filter("cosine IS NOT NULL"), config
        )
        components_df = work.save(
            _assign_components(
                work, nodes_df, graph_df, candidates_df.filter("cosine IS NULL"), config
            )
        )
        recall = _estimate_recall(nodes_df, components_df, config, attempt)
        if recall >= config.min_recall:
            break
    else:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=3
        )
    return components_df, recall


def _assign_components(
    work: Workspace,
    nodes_df: DataFrame,
    graph_df: DataFrame,
    extra_edges_df: DataFrame,
    config: NeighbourSearchConfig,
) -> DataFrame:
    """Add each node's component ``root`` and ``n_others``, the total copies of its linked nodes."""
    matches_df = graph_df.filter(F.col("cosine") >= config.threshold)
    edges_df = (
        matches_df.drop("new")
        .union(extra_edges_df)
        .selectExpr("node AS a", "neighbour AS b")
    )
    components_df = with_root(nodes_df, find_roots(work, edges_df))
    bidirectional_sql = "stack(2, node, neighbour, neighbour, node) AS (id, other)"
    links_df = matches_df.selectExpr(bidirectional_sql).distinct()

    degrees_df = matches_df.groupBy(F.col("node").alias("id")).count()
    saturated_df = degrees_df.filter(F.col("count") == config.max_neighbours)
    crowded_df = work.save(
        components_df.join(saturated_df, "id").selectExpr(
            "id", "root", "true AS crowded"
        )
    )
    partial_counts = []
    if not crowded_df.isEmpty():
        members_df = components_df.join(
            crowded_df.select("root").distinct().hint("rebalance"), "root"
        )
        flagged_df = members_df.join(crowded_df.drop("root"), "id", "left").fillna(
            {"crowded": False}
        )
        members_df = work.save(with_core_flag(work.save(flagged_df), config.threshold))
        partial_counts.append(count_links(members_df, config.threshold))
        counted_ids_df = members_df.filter("core OR crowded").select("id")
        links_df = links_df.join(counted_ids_df, "id", "anti").join(
            counted_ids_df.toDF("other"), "other", "anti"
        )

    counts_df = links_df.join(
        nodes_df.selectExpr("id AS other", "copies AS n"), "other"
    ).select("id", "n")
    for partial_df in partial_counts:
        counts_df = counts_df.unionByName(partial_df)
    totals_df = counts_df.groupBy("id").agg(F.sum("n").alias("n_others"))
    return (
        components_df.drop("vector")
        .join(totals_df, "id", "left")
        .fillna({"n_others": 0})
    )


def _estimate_recall(
    nodes_df: DataFrame,
    components_df: DataFrame,
    config: NeighbourSearchConfig,
    attempt: int,
) -> float:
    """Return the mean link recall over a sample of nodes, or 1 if no sampled node has links."""
    shuffled_df = nodes_df.select("id", "space", "vector").orderBy(
        F.xxhash64("id", F.lit(attempt))
    )
    sample = shuffled_df.limit(config.audit_size).toArrow()
    count_exact = partial(_count_links_brute_force, sample, config.threshold)
    partial_counts_df = map_batches(
        nodes_df.drop(*FINGERPRINT_COLUMNS), count_exact, "id long, n long"
    )
    true_counts_df = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n_true"))
    recall = (
        true_counts_df.join(components_df, "id")
        .agg(F.expr("avg(least(n_others / n_true, 1))"))
        .first()[0]
    )
    return 1.0 if recall is None else round(recall, 6)


def _count_links_brute_force(
    sample: pa.Table, threshold: float, batches: Batches
) -> Batches:
    sampled_spaces = sample["space"].to_numpy()
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for space in np.intersect1d(spaces, sampled_spaces):
            queries = sample.filter(sampled_spaces == space)
            candidates = batch.filter(spaces == space)
            ids = queries["id"].to_numpy()
            unit_vectors = normalize_vectors(queries["vector"].combine_chunks())
            counts = np.zeros(len(ids), np.int64)
            for start in range(0, len(candidates), _RECALL_BLOCK_SIZE):
                block = candidates[start : start + _RECALL_BLOCK_SIZE]
                is_linked = (
                    unit_vectors @ normalize_vectors(block["vector"]).T >= threshold
                )
                is_linked &= ids[:, None] != block["id"].to_numpy()
                counts += is_linked @ block["copies"].to_numpy()
            yield pa.record_batch({"id": ids[counts > 0], "n": counts[counts > 0]})
