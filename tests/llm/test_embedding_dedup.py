"""Test embedding links and connected components against the full cosine similarity matrix."""

import warnings
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    run_concurrently,
    collect_by_id,
    collect_rows,
    find_component_roots,
)
from tillwatch.llm.embedding_dedup import find_embedding_duplicates
from tillwatch.llm.neighbour_graph import NeighbourSearchConfig

LOW_RECALL_SEARCH = NeighbourSearchConfig(
    leaf_size=4, max_trees=2, max_attempts=1, min_recall=0
)


def create_embeddings_df(spark, rows):
    ids, vectors, labels = zip(*rows) if rows else ([], [], [])
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    conflicting_columns = {
        name: columns["vec_id"] for name in ("id", "root", "kept", "vector", "copies")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def mixed():
    """Generate unrelated vectors, near-duplicate pairs, exact duplicates, a chain and two clusters.

    One cluster is tight; the other is loose and large enough to span two tiles.
    """
    rng = np.random.default_rng(0)

    def make_cluster(count, stddev):
        return rng.normal(size=24) + rng.normal(0, stddev, (count, 24))

    unrelated = rng.normal(size=(300, 24))
    angles = np.arange(12)[:, None] * 0.17
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    loose_cluster = make_cluster(1_200, 0.13)
    groups = [
        unrelated,
        *(make_cluster(2, 0.08) for _ in range(40)),
        chain,
        make_cluster(150, 0.02),
        loose_cluster,
    ]
    vectors = np.vstack(
        [*groups, loose_cluster[:20], unrelated[:5], 1e200 * unrelated[5:8]]
    ).tolist()
    rows = [(vector, 1) for vector in vectors] + [
        (vector, 2) for vector in vectors[:10]
    ]
    return [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)), rows)
    ]


def make_sphere_points():
    """Generate points on a sphere, where two-hop neighbours are close and neighbour lists fill up."""
    points = np.random.default_rng(1).normal(size=(1_000, 3))
    return [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_component_roots(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (int(count), roots[vec_id])
        for vec_id, count in zip(ids.tolist(), adjacency.sum(axis=1))
    }


def get_link_stats(rows_by_id):
    assert all(
        row["kept"] == (vec_id == row["component_id"])
        for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }


INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


@pytest.fixture(scope="module")
def results(spark):
    edge_cases = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    edge_cases += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    edge_cases += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [2.0, 4.0], 1),
        (None, [1.0, 2.0], 1),
    ]

    def make_job(rows, config=NeighbourSearchConfig()):
        return lambda: collect_by_id(
            find_embedding_duplicates(create_embeddings_df(spark, rows), config),
            "vec_id",
        )

    seeds_only = replace(LOW_RECALL_SEARCH, max_passes=0)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        outputs = run_concurrently(
            mixed=make_job(mixed()),
            odd=make_job(edge_cases),
            descended=make_job(make_sphere_points(), LOW_RECALL_SEARCH),
            seeded=make_job(make_sphere_points(), seeds_only),
            seeded_twice=make_job(
                make_sphere_points(),
                replace(seeds_only, max_attempts=2, min_recall=0.99),
            ),
            empty=lambda: collect_rows(
                find_embedding_duplicates(create_embeddings_df(spark, []))
            ),
        )
    return outputs | {"warnings": [str(warning.message) for warning in caught]}


def test_link_counts_and_components_match_brute_force(results):
    assert get_link_stats(results["mixed"]) == brute_force_duplicates(mixed())


def test_invalid_embeddings_have_no_links(results):
    singletons = {
        vec_id: (0, vec_id)
        for vec_id in [*range(2 * len(INVALID_EMBEDDINGS)), 20, 21, 22]
    }
    assert get_link_stats(results["odd"]) == singletons | {30: (1, 30), 31: (1, 30)}
    assert results["empty"] == []


def test_nn_descent_improves_recall_and_audited_recall_is_accurate(results):
    expected = brute_force_duplicates(make_sphere_points())

    def measure_recall(name):
        actual = results[name]
        recalls = [
            actual[vec_id]["n_links"] / count
            for vec_id, (count, _) in expected.items()
            if count
        ]
        assert max(recalls) <= 1
        assert actual[0]["audited_recall"] == pytest.approx(np.mean(recalls), abs=1e-5)
        return np.mean(recalls)

    assert (
        measure_recall("seeded")
        < NeighbourSearchConfig().min_recall
        < measure_recall("descended")
    )
    assert measure_recall("seeded") < measure_recall("seeded_twice")
    assert sum("audited links" in message for message in results["warnings"]) == 1
