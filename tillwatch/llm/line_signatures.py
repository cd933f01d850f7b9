"""MinHash LSH bands over the character shingles of lines, in pure SQL or with numpy.

Both implementations use one-permutation hashing. Some bits of a shingle's hash assign it to a band,
and a band with too few rows is densified from the next one. With numpy, a band's rows are its
smallest hashes. In SQL, each row is a bin that holds its minimum hash. In both cases, two lines
collide in a band if that band's rows for the union of their shingles occur in both lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import gcd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.expressions import columns
from tillwatch.llm import arrays
from tillwatch.llm.frames import let
from tillwatch.llm.tasks import apply_text_udf

# Lines are shingled as UTF-32 because a fixed-width encoding allows constant-time indexing.
_CHAR_BYTES = 4

# The JVM takes many seconds to compile an aggregate with more columns than this.
_BINS_PER_PART = 32

# A line that fills at most this fraction of its bins is sparse, and gets one additional band from
# each end of every extra permutation.
_SPARSE_SHARE = 7 / 8
_EXTRA_PERMUTATIONS = 4

# The numpy implementation packs the line index and this many hash bits into one integer sort key.
_HASH_BITS = 44


@dataclass(frozen=True)
class LineMatching:
    """Settings for matching near-duplicate lines, ignoring case and surrounding whitespace.

    Attributes:
        shingle_chars: shingle length in characters. A shorter line forms a single shingle.
        threshold: minimum Jaccard similarity between the lines' shingle sets.
        bands, band_rows: lines of similarity s become candidates with a probability of about
            ``1 - (1 - s ** band_rows) ** bands``, by default 99.98% at the threshold. It is
            slightly lower for lines with fewer shingles than a signature has rows. The number of
            bands must be a power of two.
        min_chars: shorter lines are never removed. Increase it to preserve brackets in code.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 16
    band_rows: int = 4
    min_chars: int = 1

    def __post_init__(self) -> None:
        counts = self.shingle_chars, self.bands - 1, self.band_rows, self.min_chars
        if (
            min(counts) < 1
            or self.bands.bit_count() != 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"cannot match lines with {self}")


def shingle_hashes(matching: LineMatching, line: str) -> str:
    """Return a SQL expression for the array of a line's shingle hashes."""
    hashes_sql = f"transform({_shingle_offsets_sql(matching)}, start -> {_shingle_hash_sql(matching)})"
    return let("wide", _lower_utf32_sql(line), hashes_sql)


def sign_in_sql(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Replace each line's ``text`` with its LSH ``bands``, without using Python UDFs.

    Spark generates code for aggregates but interprets lambdas, so the shingles are exploded into
    rows and aggregated. The remaining columns must uniquely identify each line. If the input is
    partitioned by a subset of them there is no shuffle; otherwise only the signatures are shuffled.
    """
    key_cols = lines.drop("text").columns
    band_rows = matching.band_rows
    # The JVM does not JIT-compile methods over 8,000 bytes, so the last step mostly just slices.
    count_exprs = {
        f"n_{band}": " + ".join(
            f"int(bins[{band * band_rows + n}] IS NOT NULL)" for n in range(band_rows)
        )
        for band in range(matching.bands - 1)
    }
    circular_bins = (
        _min_hash_per_bin(lines, key_cols, matching)
        .select(*key_cols, *columns(filled="array_compact(bins)", **count_exprs))
        .selectExpr("*", f"concat(filled, slice(filled, 1, {band_rows})) AS ring")
        .selectExpr("*", f"{_extra_bands_sql(matching)} AS spare")
    )
    band_offsets = accumulate(count_exprs, "{} + {}".format, initial="1")
    bands_sql = ", ".join(
        f"xxhash64(slice(ring, {offset}, {band_rows}))" for offset in band_offsets
    )
    return circular_bins.selectExpr(
        *key_cols, f"array_distinct(concat(array({bands_sql}), spare)) AS bands"
    )


def sign_with_numpy(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Compute bands like ``sign_in_sql``, but much faster, as Spark interprets SQL lambdas."""
    bands = apply_text_udf(
        lines.sparkSession, partial(_compute_band_hashes, matching), "array<long>"
    )
    return lines.withColumn("bands", bands).drop("text")


def measure_with_numpy(pairs: DataFrame, matching: LineMatching) -> DataFrame:
    """Compute the shingle intersection size (n) and union size (m) of ``of_a`` and ``of_b``."""
    sizes = apply_text_udf(
        pairs.sparkSession,
        partial(_compute_overlaps, matching),
        "struct<n: long, m: long>",
    )
    two_lines = pairs.selectExpr("a", "b", r"concat(of_a, '\n', of_b) AS text")
    return two_lines.select("a", "b", sizes.alias("sizes")).select("a", "b", "sizes.*")


def expand_with_numpy(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return each ``id`` with the distinct shingle hashes of its ``payload`` as ``elements``."""
    shingle_sets = apply_text_udf(
        lines.sparkSession, partial(_shingle_sets, matching), "array<long>"
    )
    return lines.selectExpr("id", "payload AS text").select(
        "id", shingle_sets.alias("elements")
    )


def _min_hash_per_bin(
    lines: DataFrame, key_cols: list[str], matching: LineMatching
) -> DataFrame:
    """Compute each line's ``bins``: the minimum hash per signature row, or null if it is empty."""
    n_bins = matching.bands * matching.band_rows
    part_size = gcd(n_bins, _BINS_PER_PART)
    binned_hashes = (
        lines.selectExpr(*key_cols, f"{_lower_utf32_sql('text')} AS wide")
        .selectExpr("*", f"explode({_shingle_offsets_sql(matching)}) AS start")
        .selectExpr(
            *key_cols, f"shiftrightunsigned({_shingle_hash_sql(matching)}, 1) AS hash"
        )
        .selectExpr(
            "*",
            f"hash % {n_bins} DIV {part_size} AS part",
            f"int(hash % {part_size}) AS bin",
        )
    )
    min_hashes_sql = ", ".join(
        f"min(hash) FILTER (WHERE bin = {n})" for n in range(part_size)
    )
    parts = binned_hashes.groupBy(*key_cols, "part").agg(
        F.expr(f"array({min_hashes_sql}) AS bins")
    )
    ordered_parts_sql = ", ".join(
        f"coalesce(first(bins) FILTER (WHERE part = {n}), array_repeat(bigint(NULL), {part_size}))"
        for n in range(n_bins // part_size)
    )
    return parts.groupBy(*key_cols).agg(F.expr(f"concat({ordered_parts_sql}) AS bins"))


def _extra_bands_sql(matching: LineMatching) -> str:
    """Return SQL for the extra bands of a sparse line, whose regular bands overlap too much."""
    permuted_sql = "sort_array(transform(filled, hash -> xxhash64(seed, hash)))"
    end_bands = (
        f"xxhash64(slice({x}, 1, {matching.band_rows}))"
        for x in ("mixed", "reverse(mixed)")
    )
    band_pair_sql = let("mixed", permuted_sql, f"array({', '.join(end_bands)})")
    bands_sql = f"flatten(transform(sequence(1, {_EXTRA_PERMUTATIONS}), seed -> {band_pair_sql}))"
    sparse_limit = int(_SPARSE_SHARE * matching.bands * matching.band_rows)
    return f"IF(size(filled) <= {sparse_limit}, {bands_sql}, array())"


def _lower_utf32_sql(line: str) -> str:
    return f"encode(lower({line}), 'UTF-32')"


def _shingle_offsets_sql(matching: LineMatching) -> str:
    last_offset = (
        f"greatest(length(wide) - {matching.shingle_chars * _CHAR_BYTES - 1}, 1)"
    )
    return f"sequence(1, {last_offset}, {_CHAR_BYTES})"


def _shingle_hash_sql(matching: LineMatching) -> str:
    return f"xxhash64(substring(wide, start, {matching.shingle_chars * _CHAR_BYTES}))"


def _compute_band_hashes(matching: LineMatching, lines: pa.Array) -> pa.Array:
    keys = _sorted_shingle_hashes(lines, matching.shingle_chars)
    total_bands = len(lines) * matching.bands
    boundaries = np.arange(total_bands + 1, dtype=np.uint64) * np.uint64(
        2**_HASH_BITS // matching.bands
    )
    offsets = np.searchsorted(keys, boundaries)
    nonempty_bands = np.flatnonzero(np.diff(offsets))
    line_indices = nonempty_bands // matching.bands
    start = offsets[line_indices * matching.bands]
    stop = offsets[(line_indices + 1) * matching.bands]
    bands = np.zeros(len(nonempty_bands), np.uint64)
    for row in range(matching.band_rows):
        wrapped_indices = start + (offsets[nonempty_bands] - start + row) % (
            stop - start
        )
        bands = arrays.mix64(bands + (keys[wrapped_indices] & 2**_HASH_BITS - 1))
    return arrays.to_list_array(bands.view(np.int64), np.bincount(line_indices))


def _compute_overlaps(matching: LineMatching, two_lines: pa.Array) -> pa.Array:
    hashes, counts = _hash_shingles(
        pc.split_pattern(two_lines, "\n").flatten(), matching.shingle_chars
    )
    offsets = arrays.sizes_to_offsets(counts).tolist()
    intersection_sizes, union_sizes = np.zeros((2, len(two_lines)), np.int64)
    for pair in range(len(two_lines)):
        start, middle, stop = offsets[2 * pair : 2 * pair + 3]
        size_sum = _count_distinct(hashes[start:middle]) + _count_distinct(
            hashes[middle:stop]
        )
        union_sizes[pair] = _count_distinct(hashes[start:stop])
        intersection_sizes[pair] = size_sum - union_sizes[pair]
    return pa.StructArray.from_arrays([intersection_sizes, union_sizes], ["n", "m"])


def _shingle_sets(matching: LineMatching, lines: pa.Array) -> pa.Array:
    hashes, counts = _hash_shingles(lines, matching.shingle_chars)
    for line_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
        line_hashes.sort()
    line_indices = np.repeat(np.arange(len(lines)), counts)
    unique_indices = arrays.run_starts(line_indices, hashes)
    return arrays.to_list_array(
        hashes[unique_indices].view(np.int64), np.bincount(line_indices[unique_indices])
    )


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])


def _sorted_shingle_hashes(lines: pa.Array, shingle_chars: int) -> np.ndarray:
    """Return each line's sorted, distinct hashes, with the line index packed into the high bits."""
    keys, counts = _hash_shingles(lines, shingle_chars)
    keys >>= 64 - _HASH_BITS
    keys |= np.repeat(np.arange(len(lines), dtype=np.uint64) << _HASH_BITS, counts)
    keys.sort()
    return keys[arrays.run_starts(keys)]


def _hash_shingles(
    lines: pa.Array, shingle_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in line order, and the shingle count per line (at least one)."""
    padded = pc.utf8_rpad(pc.utf8_lower(lines), shingle_chars, "\n")
    lengths = pc.utf8_length(padded).to_numpy()
    text = arrays.utf8_buffers(padded)[1].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes = code_points.copy()
    for shift in range(1, shingle_chars):
        hashes *= arrays.GOLDEN_GAMMA
        hashes[:-shift] += code_points[shift:]
    within_line = np.ones(len(code_points), bool)
    within_line[np.cumsum(lengths)[:, None] - np.arange(1, shingle_chars)] = False
    return arrays.mix64(hashes[within_line]), lengths - shingle_chars + 1
