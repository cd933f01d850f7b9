"""Cluster similar sets from their MinHash LSH bands, using only DataFrame operations.

The clusters are identical to those from verifying all pairs in every bucket, but no bucket is
expanded into all of its pairs:

1. Each member is verified against its bucket's pivot, and the resulting edges are merged. This
   resolves a cluster of near-duplicates of any size with about one comparison per member.
2. Only bucket members that are still in different clusters can add an edge. They are joined in
   tiles, where a bitmap filter bounds their overlap, and the remaining pairs are verified. A pair
   is emitted only from the first bucket it shares. In a large bucket, members probe one tile first
   and more in each pass, and stop once their clusters merge, so not all similar members are paired.
3. A bucket is marked ``hard`` if it has many such members, or sets too large for a bitmap. In these
   buckets, members with too many exclusive elements are pruned first, such as texts that share only
   one passage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.union_find import find_roots, update_roots, with_root
from tillwatch.llm.workspace import Workspace
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.operators.skew import MAX_HOT_KEYS, repartition_for_skew_join

TILE_MEMBERS = 256

# Growth factor for the number of tiles probed per pass. Each pass has a fixed overhead, so a
# bucket that the next pass would finish is probed in full in the current one.
_WIDENING_FACTOR = 8

# Sample one in this many items to detect hot buckets. This affects the plan, not the result.
_PROBE_INTERVAL = 64

# Bitmaps are stored as scalar columns, which a join compares faster than arrays.
_BITMAP = [f"bits_{word}" for word in range(32)]
_BITMAP_BITS = 64 * len(_BITMAP)


@dataclass(frozen=True)
class Jaccard:
    """Jaccard similarity criterion for matching two items.

    Attributes:
        threshold: minimum ratio of intersection size to union size.
        elements: maps the SQL expression for an item's payload to one for the array of its
            elements, which are 64-bit hashes. Duplicates are ignored.
        measure, expand: optional faster implementations of ``sizes`` and ``sets``.
    """

    threshold: float
    elements: Callable[[str], str]
    measure: Callable[[DataFrame], DataFrame] | None = None
    expand: Callable[[DataFrame], DataFrame] | None = None

    def sets(self, items: DataFrame) -> DataFrame:
        """Return each item's ``id`` with the distinct ``elements`` of its ``payload``."""
        if self.expand:
            return self.expand(items)
        return items.selectExpr(
            "id", f"array_distinct({self.elements('payload')}) AS elements"
        )

    def sizes(self, pairs: DataFrame) -> DataFrame:
        """Replace ``of_a`` and ``of_b`` with their intersection size ``n`` and union size ``m``."""
        if self.measure:
            return self.measure(pairs)
        x = self.elements("of_a")
        y = self.elements("of_b")
        # A sentinel hash marks where x ends within the union, which avoids building an intersection.
        sentinel = "xxhash64(a, b)"
        unions = pairs.selectExpr("a", "b", f"{x} AS x", f"{y} AS y").selectExpr(
            "a", "b", "y", f"array_distinct(concat(x, array({sentinel}), y)) AS either"
        )
        only_in_y = f"size(either) - int(array_position(either, {sentinel}))"
        return unions.selectExpr(
            "a",
            "b",
            f"size(array_distinct(y)) - ({only_in_y}) AS n",
            "size(either) - 1 AS m",
        )

    def reached(self, overlap: str, size_sum: str) -> str:
        """Return a SQL predicate that checks the similarity threshold using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            f"({overlap}) * {numerator + denominator}L >= ({size_sum}) * {numerator}L"
        )


def group_similar(
    work: Workspace,
    signatures: DataFrame,
    load_payloads: Callable[[DataFrame], DataFrame],
    jaccard: Jaccard,
) -> DataFrame:
    """Return ``id`` and ``root`` for items connected, directly or transitively, to a smaller id.

    Args:
        signatures: a materialized table of distinct items: ``id``, number of ``copies``, and
            ``bands``.
        load_payloads: fetches ``id`` and ``payload`` for a subset of ``signatures``.
    """
    entries = work.save(_find_colliding_buckets(signatures))
    if entries.isEmpty():
        return entries.selectExpr("id", "id AS root")
    candidate_ids = work.save(entries.select("id").distinct())
    bloom_matches, _ = split_by_bloom_filter(signatures.drop("bands"), candidate_ids)
    candidates = work.save(bloom_matches.join(candidate_ids, "id"))
    members = entries.join(candidates.select("id", "copies"), "id")
    items = work.save(load_payloads(candidates))
    roots = find_roots(work, _verified(work, _pivot_pairs(members), items, jaccard))

    # The pivot comparison already resolves buckets with two members.
    unresolved = work.save(
        _find_unresolved_buckets(with_root(entries, roots), min_members=3)
    )
    if unresolved.isEmpty():
        return roots
    profiles = work.save(_build_profiles(unresolved, items, jaccard))
    tiled = work.save(
        _tile_candidates(
            _with_overlap_bounds(work, unresolved, profiles, items, jaccard), jaccard
        )
    )
    tiles_to_probe = 1
    while True:
        pairs = work.save(
            _cross_group_candidate_pairs(tiled, profiles, tiles_to_probe, jaccard)
        )
        if (
            not pairs.isEmpty()
            and not (edges := _verified(work, pairs, items, jaccard)).isEmpty()
        ):
            roots = update_roots(work, roots, edges)
        tiles_to_probe *= _WIDENING_FACTOR
        remaining = tiled.filter(f"tiles > {tiles_to_probe}").drop("root", "main")
        if remaining.isEmpty():
            return roots
        tiled = work.save(
            _find_unresolved_buckets(with_root(remaining, roots), min_members=2)
        )


def _find_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, using one shuffle that hot buckets bypass."""

    def explode_bands(items: DataFrame) -> DataFrame:
        return items.selectExpr("explode(bands) AS bucket", "id")

    sampled = explode_bands(
        signatures.filter(f"pmod(xxhash64(id), {_PROBE_INTERVAL}) = 0")
    )
    bucket_sizes = sampled.groupBy("bucket").count().filter("count > 1")
    largest = bucket_sizes.orderBy(F.desc("count"), "bucket").limit(MAX_HOT_KEYS)
    hot_buckets = F.broadcast(largest.select("bucket"))

    cold_entries = explode_bands(signatures).join(hot_buckets, "bucket", "left_anti")
    with_size = cold_entries.withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket"))
    )
    collisions = with_size.filter("size > 1").drop("size")
    return collisions.unionByName(
        explode_bands(signatures).join(hot_buckets, "bucket", "left_semi")
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot.

    The pivot is the member with the most exact duplicates, as the others likely derive from it.
    """
    pivots = members.groupBy("bucket").agg(F.expr("min(struct(-copies, id)).id AS a"))
    pairs = members.join(repartition_for_skew_join(pivots), "bucket").filter("id != a")
    return pairs.selectExpr("a", "id AS b").distinct()


def _verified(
    work: Workspace, pairs: DataFrame, items: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    The sizes are materialized before filtering; otherwise each set would be computed twice.
    """
    for side in ("a", "b"):
        pairs = pairs.join(
            items.selectExpr(f"id AS {side}", f"payload AS of_{side}"), side
        )
    return (
        work.save(jaccard.sizes(pairs))
        .filter(jaccard.reached("n", "n + m"))
        .select("a", "b")
    )


def _find_unresolved_buckets(members: DataFrame, min_members: int) -> DataFrame:
    """Return members of buckets with unresolved pairs, with the largest cluster as ``main``."""
    cluster_sizes = members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.expr("max(struct(n, root)).root AS main"),
        F.expr(f"count(*) > 1 AND sum(n) >= {min_members} AS mixed"),
    )
    return members.join(
        repartition_for_skew_join(buckets.filter("mixed").drop("mixed")), "bucket"
    )


def _explode_elements(
    members: DataFrame, items: DataFrame, jaccard: Jaccard
) -> DataFrame:
    sets = jaccard.sets(items.join(members.select("id").distinct(), "id"))
    # Sets are never empty, but a plain explode would recompute each one for its emptiness check.
    return sets.selectExpr("id", "explode_outer(elements) AS element")


def _build_profiles(
    members: DataFrame, items: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return each item's set ``size``, its bitmap, and the ``buckets`` it belongs to."""
    buckets = members.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    return _build_bitmaps(_explode_elements(members, items, jaccard)).join(
        buckets, "id"
    )


def _with_overlap_bounds(
    work: Workspace,
    members: DataFrame,
    profiles: DataFrame,
    items: DataFrame,
    jaccard: Jaccard,
) -> DataFrame:
    """Add each member's set ``size`` and an upper bound on its overlap, ``shared``.

    Counting an item's exclusive elements requires shuffling its elements, so it is done only for
    ``hard`` buckets. Members whose bound is too low to meet the threshold are dropped.
    """
    with_size = members.join(profiles.select("id", "size"), "id")
    is_hard = (
        f"count_if(root != main) > {TILE_MEMBERS} OR max(size) > {_BITMAP_BITS} AS hard"
    )
    buckets = with_size.groupBy("bucket").agg(F.expr(is_hard))
    flagged = work.save(with_size.join(repartition_for_skew_join(buckets), "bucket"))

    exclusive_counts = _count_exclusive_elements(
        _explode_elements(flagged.filter("hard"), items, jaccard)
    )
    with_counts = flagged.join(exclusive_counts, "id", "left")
    with_bounds = with_counts.withColumn(
        "shared", F.expr("size - IF(hard, coalesce(own, 0), 0)")
    )
    return work.save(
        with_bounds.filter(jaccard.reached("shared", "size + shared")).drop(
            "hard", "own"
        )
    )


def _build_bitmaps(elements: DataFrame) -> DataFrame:
    """Compute each item's set ``size`` and bitmap.

    Every element flips one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of their sets' symmetric difference.
    """
    word = F.expr(f"pmod(shiftright(element, 6), {len(_BITMAP)}) AS word")
    words = elements.groupBy("id", word).agg(
        F.expr("bit_xor(shiftleft(1L, int(element & 63))) AS bits"),
        F.expr("count(*) AS n"),
    )
    bitmap_cols = (
        F.expr(f"bit_or(IF(word = {n}, bits, 0L)) {name}")
        for n, name in enumerate(_BITMAP)
    )
    return words.groupBy("id").agg(F.expr("sum(n) AS size"), *bitmap_cols)


def _count_exclusive_elements(elements: DataFrame) -> DataFrame:
    """Count the elements exclusive to each item as ``own``, omitting items that have none."""
    frequencies = elements.groupBy("element").agg(
        F.expr("count(*) AS n"), F.expr("min(id) AS id")
    )
    return frequencies.filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))


def _tile_candidates(members: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return members that could match another cluster, with their bucket's number of ``tiles``."""
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("min(size) AS smallest"),
        F.expr(f"ceil(count(*) / {TILE_MEMBERS}) AS tiles"),
        F.expr("min(root) < max(root) AS mixed"),
    )
    candidates = members.join(
        repartition_for_skew_join(bucket_stats.filter("mixed")), "bucket"
    ).filter(jaccard.reached("shared", "size + smallest"))
    return candidates.drop("smallest", "mixed")


def _cross_group_candidate_pairs(
    members: DataFrame, profiles: DataFrame, tiles_to_probe: int, jaccard: Jaccard
) -> DataFrame:
    """Return cross-cluster candidate pairs, limiting large buckets to ``tiles_to_probe`` tiles."""
    # Spark treats columns read from files as nullable, which doubles a comparison's generated code.
    bitmap_cols = (F.coalesce(name, F.lit(0)).alias(name) for name in _BITMAP)
    with_profiles = members.join(profiles.select("id", "buckets", *bitmap_cols), "id")
    n_tiles = (
        f"IF(tiles > {tiles_to_probe * _WIDENING_FACTOR}, {tiles_to_probe}, tiles)"
    )
    probed_tiles = f"explode(sequence(0L, {n_tiles} - 1)) AS tile"
    assigned_tile = "pmod(xxhash64(id), tiles)"
    flagged = with_profiles.selectExpr("*", f"{assigned_tile} < {n_tiles} AS is_host")
    probe_side = flagged.filter("root != main").selectExpr("*", probed_tiles)
    target_side = flagged.filter("is_host").selectExpr("*", f"{assigned_tile} AS tile")

    size_sum = "v.size + h.size"
    hamming_distance = " + ".join(f"bit_count(v.{name} ^ h.{name})" for name in _BITMAP)
    join_condition = F.expr(
        "v.bucket = h.bucket AND v.tile = h.tile AND h.root != v.root"
        " AND (h.root = h.main OR h.root < v.root OR NOT v.is_host)"
        f" AND {jaccard.reached('least(v.shared, h.shared)', size_sum)}"
        f" AND {jaccard.reached(f'({size_sum} - ({hamming_distance})) DIV 2', size_sum)}"
        " AND array_min(array_intersect(v.buckets, h.buckets)) = v.bucket"
    )
    joined = probe_side.alias("v").join(target_side.alias("h"), join_condition)
    return joined.selectExpr(
        "least(v.id, h.id) AS a", "greatest(v.id, h.id) AS b"
    ).distinct()
