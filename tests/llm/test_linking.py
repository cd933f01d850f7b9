"""Test linking within LSH buckets against a brute-force comparison of all pairs in each bucket."""

from itertools import combinations
from random import Random

import pyarrow as pa

from tillwatch.llm import linking
from tillwatch.llm.linking import TILE_MEMBERS, Jaccard, group_similar
from tillwatch.llm.workspace import workspace

SMALL, CROWDED, LARGE_SETS, BRIDGE = range(4)


def items():
    """Generate (set, buckets) pairs. Each bucket's first set, its pivot, matches no other set."""
    rng = Random(1)

    def make_elements(count):
        return [rng.getrandbits(63) for _ in range(count)]

    rows = [
        (make_elements(50), [bucket]) for bucket in (SMALL, CROWDED, LARGE_SETS, BRIDGE)
    ]
    for bucket, scale, n_unmatched in (
        (SMALL, 5, 3),
        (CROWDED, 5, TILE_MEMBERS),
        (LARGE_SETS, 500, 3),
    ):
        shared_prefix = make_elements(6 * scale)
        rows += [
            (shared_prefix + make_elements(3 * scale), [bucket])
            for _ in range(n_unmatched)
        ]
        # One pair is exactly at the threshold; the other misses it by a single element.
        for extra in 0, 1:
            common = shared_prefix + make_elements(2 * scale)
            rows += [
                (common + make_elements(scale), [bucket]),
                (common + make_elements(scale + extra), [bucket]),
            ]
    # This set overlaps with nothing in the large bucket but has a near-duplicate in a small one.
    outlier = make_elements(50)
    return [*rows, (outlier, [CROWDED, BRIDGE]), (outlier[1:], [BRIDGE])]


def test_finds_links_missed_by_pivots_in_small_and_large_buckets(spark):
    sets, bands = zip(*items())
    ids = range(len(sets))
    expected = {
        (b, a)
        for a, b in combinations(ids, 2)
        if {*bands[a]} & {*bands[b]}
        and 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    assert len(expected) == 4

    table = pa.table(
        {"id": ids, "copies": [1] * len(ids), "bands": bands, "payload": sets}
    )
    with workspace(spark) as ws:
        signatures_df = ws.save(spark.createDataFrame(table))
        roots_df = group_similar(
            ws,
            signatures_df,
            lambda df: df.select("id", "payload"),
            Jaccard(0.8, elements=str),
        )
        assert {(row.id, row.root) for row in roots_df.collect()} == expected


def test_links_large_cluster_missed_by_pivot_with_few_comparisons(spark, monkeypatch):
    cluster_size, tile_size, pair_counts = 400, 16, []
    sets = [list(range(-50, 0)), *([*range(20), 100 + n] for n in range(cluster_size))]
    # Each of these sets has exactly one match, which may be in any tile.
    sets += [
        [*range(1000 * (1 + n // 2), 1000 * (1 + n // 2) + 20 + n % 2)]
        for n in range(20)
    ]
    original_verify = linking._verified

    def count_and_verify(ws, pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(ws, pairs_df, *args)

    monkeypatch.setattr(linking, "TILE_MEMBERS", tile_size)
    monkeypatch.setattr(linking, "_verified", count_and_verify)
    rows = [
        {"id": n, "copies": 1, "bands": [7, 8, 9], "payload": elements}
        for n, elements in enumerate(sets)
    ]
    with workspace(spark) as ws:
        signatures_df = ws.save(spark.createDataFrame(pa.Table.from_pylist(rows)))
        roots_df = group_similar(
            ws,
            signatures_df,
            lambda df: df.select("id", "payload"),
            Jaccard(0.8, elements=str),
        )
        actual = sorted((row.id, row.root) for row in roots_df.collect())
    isolated_pairs = [(n + 1, n) for n in range(cluster_size + 1, len(sets), 2)]
    assert actual == [(n, 1) for n in range(2, cluster_size + 1)] + isolated_pairs
    assert sum(pair_counts) < 2 * tile_size * cluster_size


def test_intersection_and_union_sizes_ignore_duplicate_elements(spark):
    lists = [[0], [1, 1, 2], [2, 1], [2, 3, 3, 0], [-(2**63), 2**63 - 1, 2]]
    pairs = [(a, b) for a in range(len(lists)) for b in range(len(lists))]
    rows = [{"a": a, "b": b, "of_a": lists[a], "of_b": lists[b]} for a, b in pairs]
    sizes_df = Jaccard(0.8, elements=str).sizes(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )
    sets = list(map(set, lists))
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert sorted(map(tuple, sizes_df.collect())) == expected
