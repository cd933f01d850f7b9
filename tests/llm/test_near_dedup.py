"""Test BagMinHash, LSH bucket linking and union-find against brute-force implementations."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    run_concurrently,
    brute_force_groups,
    collect_by_id,
    documents,
    replace_random_words,
    make_sentence,
    collect_rows,
    find_component_roots,
)
from tillwatch.llm.bag_minhash import Multisets, minhash_signatures
from tillwatch.llm.linking import TILE_MEMBERS, Jaccard, group_similar
from tillwatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillwatch.llm.union_find import find_roots
from tillwatch.llm.workspace import workspace

TEXT = make_sentence("text", 100)


def make_corpus():
    """Generate variants above and below the threshold, shared passages, repeats and long texts."""
    texts = [
        replace_random_words(make_sentence(n % 4, 200), n % 9, seed=n)
        for n in range(80)
    ]
    texts += [
        f"{make_sentence('passage', 120)} {make_sentence(n, 5 + n)}" for n in range(40)
    ]
    long_text = make_sentence("long", 30_000)
    texts += [
        TEXT,
        TEXT.upper(),
        " ".join([TEXT] * 3),
        long_text,
        replace_random_words(long_text, 100, seed=0),
    ]
    texts += [
        "la " * 1_000,
        "la " * 801,
        "la " * 100,
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    Random(0).shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS]


def bag_of(text):
    words = [word.decode() for word in (text or "").lower().encode().split()]
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def make_large_bucket():
    """Generate more sets than fit in one tile, few of which match the pivot (the first set)."""
    rng = Random(3)
    sets = {}
    for n in range(TILE_MEMBERS + 60):
        start = 7 * rng.randrange(400)
        sets[n] = [*range(start, start + 80 + n % 5), *range(-20 * n - n % 12, -20 * n)]
    return sets


def graph():
    """Return edges for sorted and shuffled chains, a star around the largest ID and a self-loop."""
    shuffled = Random(0).sample(range(100, 160), 60)
    star_edges = [(999, n) for n in range(200, 260)]
    return [
        *zip(range(-30, 30), range(-29, 31)),
        *zip(shuffled, shuffled[1:]),
        *star_edges,
        (500, 500),
    ]


@pytest.fixture(scope="module")
def results(spark):
    def collect_roots(compute_roots):
        with workspace(spark) as ws:
            return {
                node: row["root"]
                for node, row in collect_by_id(compute_roots(ws), "id").items()
            }

    def group_large_bucket(ws):
        sets = make_large_bucket()
        payloads_df = spark.createDataFrame(
            pa.table({"id": list(sets), "payload": list(sets.values())})
        )
        signatures_df = ws.save(
            payloads_df.selectExpr("id", "1L AS copies", "array(5L) AS bands")
        )
        return group_similar(
            ws, signatures_df, lambda _: payloads_df, Jaccard(0.8, str)
        )

    edges_df = spark.createDataFrame(pa.table(list(zip(*graph())), names=["a", "b"]))
    duplicate_rows = [
        (2, TEXT),
        (1, TEXT),
        (1, TEXT),
        (None, "other"),
        (3, None),
        (3, "greater"),
    ]
    return run_concurrently(
        classes=lambda: collect_by_id(
            find_near_duplicates(documents(spark, make_corpus()))
        ),
        dropped=lambda: collect_by_id(
            drop_near_duplicates(documents(spark, duplicate_rows))
        ),
        empty=lambda: collect_rows(find_near_duplicates(documents(spark, []))),
        bucket=lambda: collect_roots(group_large_bucket),
        graph=lambda: collect_roots(lambda ws: find_roots(ws, edges_df)),
    )


def without_roots(root_by_node):
    return {node: root for node, root in root_by_node.items() if node != root}


def test_duplicate_groups_match_brute_force(results):
    expected = brute_force_groups(dict(enumerate(map(bag_of, make_corpus()))))
    assert {
        doc_id: row["class_id"] for doc_id, row in results["classes"].items()
    } == expected
    assert all(
        row["kept"] == (doc_id == row["class_id"])
        for doc_id, row in results["classes"].items()
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, results):
    expected = collect_rows(documents(spark, [(1, TEXT), (3, "greater")]))
    assert [
        list(results["dropped"][doc_id].items())
        for doc_id in sorted(results["dropped"])
    ] == [list(row.items()) for row in expected]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


def test_finds_all_links_in_large_bucket(results):
    expected = without_roots(
        brute_force_groups({n: Counter(s) for n, s in make_large_bucket().items()})
    )
    assert len(expected) > 50
    assert results["bucket"] == expected


def test_union_find_uses_smallest_node_as_component_root(results):
    nodes = {node for edge in graph() for node in edge}
    assert results["graph"] == without_roots(find_component_roots(nodes, graph()))


def compute_signatures(bags, signature_size, seed=0):
    entries = [
        (key, weight, n) for n, bag in enumerate(bags) for key, weight in bag.items()
    ]
    elements, weights, bag_ids = np.array(entries).T
    return minhash_signatures(
        Multisets(elements.astype(np.uint64), weights, bag_ids),
        len(bags),
        signature_size,
        seed,
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1}, {1: 3}),
        ({1: 1_000_000}, {1: 700_001}),
        ({1: 5, 2: 1, 3: 12}, {1: 7, 3: 9, 4: 2}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    a, b = Counter(a), Counter(b)
    match_rate = np.mean(
        [np.equal(*compute_signatures([a, b], 2_048, seed)) for seed in range(8)]
    )
    assert match_rate == pytest.approx((a & b).total() / (a | b).total(), abs=0.015)


def test_signature_does_not_depend_on_other_bags_in_batch():
    bag = {1: 2, 5: 1}
    large_bag = dict.fromkeys(range(50_000), 1)
    assert (
        compute_signatures([bag], 64)[0] == compute_signatures([large_bag, bag], 64)[1]
    ).all()
