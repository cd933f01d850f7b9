"""Cluster near-duplicate documents by the similarity of their word shingle multisets.

Unlike plain sets, multisets distinguish a text from the same text repeated ten times. A single pass
computes a BagMinHash signature for every document. Exact duplicates are then collapsed into one
item, and only items that share an LSH band are re-read and verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.bag_minhash import MAX_SLOTS, Multisets, minhash_signatures
from tillwatch.llm.frames import (
    FINGERPRINT_COLUMNS,
    hint_hash_join,
    deduplicate_by_id,
    quoted,
)
from tillwatch.llm.linking import Jaccard, group_similar
from tillwatch.llm.tasks import apply_text_udf
from tillwatch.llm.union_find import with_root
from tillwatch.llm.workspace import keep, workspace

_SIGNATURE_SCHEMA = f"struct<{', '.join(f'{name}: long' for name in FINGERPRINT_COLUMNS)}, bands: array<long>>"


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for matching near-duplicate documents, ignoring case and the type of whitespace.

    Attributes:
        shingle_words: shingle length in words. A shorter text forms a single shingle.
        threshold: minimum weighted Jaccard similarity: the sum of per-shingle minimum counts
            divided by the sum of per-shingle maximum counts.
        bands, band_rows: documents of similarity s become candidates with a probability of
            ``1 - (1 - s ** band_rows) ** bands``, by default 99.9997% at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        has_invalid_count = min(self.shingle_words, self.bands, self.band_rows) < 1
        if (
            has_invalid_count
            or self.bands * self.band_rows > MAX_SLOTS
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"cannot match documents with {self}")


def find_near_duplicates(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its cluster's ``class_id`` and a ``kept`` flag.

    A cluster is a connected component of near-duplicates, identified by its smallest id, which is
    the document that is kept. Texts are compared in full regardless of length, and all texts with
    no words, including nulls, form one cluster. Rows with a null id are dropped, and for duplicate
    ids only the row with the greatest text is used. Empty input returns no rows.
    """
    return _cluster_documents(
        deduplicate_by_id(docs.select("doc_id", "text")), matching
    )


def drop_near_duplicates(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _cluster_documents(docs.select("doc_id", "text"), matching)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(hint_hash_join(duplicate_ids), "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def build_shingle_multisets(texts: pa.Array, shingle_words: int) -> Multisets:
    """Return each text's shingle hashes and their counts. Every text has at least one shingle."""
    words = arrays.split_words(texts)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    padded_counts = np.maximum(word_counts, shingle_words)
    hashes = np.zeros(padded_counts.sum(), np.uint64)
    positions = arrays.sizes_to_offsets(padded_counts)[
        words.owners
    ] + arrays.positions_within_runs(word_counts)
    hashes[positions] = arrays.hash_strings(pc.utf8_lower(words.vocabulary))[
        words.codes
    ]
    shingles, doc_indices = arrays.ngram_hashes(
        hashes, np.repeat(np.arange(len(texts)), padded_counts), shingle_words
    )
    for doc_shingles in np.split(shingles, arrays.run_starts(doc_indices)[1:]):
        doc_shingles.sort()
    starts = arrays.run_starts(doc_indices, shingles)
    return Multisets(
        shingles[starts], np.diff(starts, append=len(shingles)), doc_indices[starts]
    )


def _cluster_documents(docs: DataFrame, matching: NearDedupConfig) -> DataFrame:
    spark = docs.sparkSession
    signature_col = apply_text_udf(
        spark, partial(_compute_signatures, matching), _SIGNATURE_SCHEMA
    )
    occurrences_col = apply_text_udf(
        spark, partial(_to_occurrence_sets, matching), "array<long>"
    )

    def load_payloads(candidates: DataFrame) -> DataFrame:
        texts = docs.selectExpr("doc_id AS id", "text").join(
            hint_hash_join(candidates.select("id")), "id"
        )
        return texts.select("id", occurrences_col.alias("payload"))

    with workspace(spark) as work:
        signatures = work.save(
            docs.select("doc_id", signature_col.alias("s")).select("doc_id", "s.*")
        )
        distinct_signatures = work.save(
            signatures.groupBy(*FINGERPRINT_COLUMNS).agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("bands").alias("bands"),
            )
        )
        roots = group_similar(
            work,
            distinct_signatures,
            load_payloads,
            Jaccard(matching.threshold, elements=str),
        )
        clusters = with_root(
            distinct_signatures.select(*FINGERPRINT_COLUMNS, "id"), roots
        )
        members = signatures.drop("bands").join(clusters, FINGERPRINT_COLUMNS)
        return keep(
            members.selectExpr("doc_id", "root AS class_id", "doc_id = root AS kept")
        )


def _compute_signatures(matching: NearDedupConfig, texts: pa.Array) -> pa.Array:
    """Compute an exact-match fingerprint of each text's multiset, and one hash per LSH band."""
    multisets = build_shingle_multisets(texts, matching.shingle_words)
    entry_hashes = arrays.mix64(
        multisets.elements + arrays.GOLDEN_GAMMA * multisets.weights.astype(np.uint64)
    )
    doc_starts = arrays.run_starts(multisets.owners)
    fingerprint_parts = [
        np.add.reduceat(part, doc_starts)
        for part in (entry_hashes, arrays.mix64(entry_hashes))
    ]

    signatures = minhash_signatures(
        multisets, len(texts), matching.bands * matching.band_rows, matching.seed
    )
    bands = np.tile(np.arange(matching.bands, dtype=np.uint64), len(texts))
    for row in signatures.view(np.uint64).reshape(-1, matching.band_rows).T:
        bands = arrays.mix64(bands * arrays.GOLDEN_GAMMA + row)
    band_lists = arrays.to_list_array(
        bands.view(np.int64), np.full(len(texts), matching.bands)
    )
    columns = [*(part.view(np.int64) for part in fingerprint_parts), band_lists]
    return pa.StructArray.from_arrays(columns, [*FINGERPRINT_COLUMNS, "bands"])


def _to_occurrence_sets(matching: NearDedupConfig, texts: pa.Array) -> pa.Array:
    """Expand each multiset into a set of numbered occurrences, preserving intersection sizes."""
    multisets = build_shingle_multisets(texts, matching.shingle_words)
    ordinals = arrays.positions_within_runs(multisets.weights).astype(np.uint64)
    hashes = arrays.mix64(
        np.repeat(multisets.elements, multisets.weights)
        + arrays.GOLDEN_GAMMA * ordinals
    )
    sizes = np.add.reduceat(multisets.weights, arrays.run_starts(multisets.owners))
    return arrays.to_list_array(hashes.view(np.int64), sizes)
