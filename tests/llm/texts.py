"""Synthetic texts, edge-case rows and simple reference implementations for tests."""

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from random import Random

import pyarrow as pa

SYLLABLES = "ka lo mi ren to sa vu pel dor in ste ba qui zo né ül fa gri".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "  two  spaces \t tab\r\nline\x0bvertical\x0c  ",
    "no  break   em 　 wide\x85 next \x1c file",
    "naïve Ελληνικά 日本語のテキスト 🙂🙃 ﻿mark \x00 nul ▁ low",
    "it's they'll 1234567 a  <|endoftext|> b <|endoftext|>",
    "the same text",
    "the same text",
]

# Column and lambda variable names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = "id label line lines place removed_lines root score span spans start kept wide a.b `c`".split()


def make_sentence(seed, n_words):
    """Generate a sentence of random synthetic words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices("bcdfghjwxy", k=4))
    return " ".join(words)


def documents(spark, rows, clashing=True):
    """Create a document DataFrame from texts or ``(id, text)`` pairs, in at most three partitions."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    columns = {
        name: pa.array([7] * len(pairs), pa.int64())
        for name in CONFLICTING_COLUMN_NAMES
        if clashing
    }
    columns["doc_id"] = pa.array([doc_id for doc_id, _ in pairs], pa.int64())
    columns["text"] = pa.array([text for _, text in pairs], pa.string())
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_concurrently(**tasks):
    """Run callables in threads, since each alone underutilizes Spark, and return results by name."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(multisets):
    """Run ``find_component_roots`` on all pairs of multisets with Jaccard similarity >= 0.8."""

    def is_similar(a, b):
        min_size, max_size = sorted([a.total(), b.total()])
        return 5 * min_size >= 4 * max_size and 9 * (a & b).total() >= 4 * (
            min_size + max_size
        )

    edges = [
        (a, b)
        for a, b in combinations(multisets, 2)
        if is_similar(multisets[a], multisets[b])
    ]
    return find_component_roots(multisets, edges)
