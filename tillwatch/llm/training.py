"""Bounded training sets, sampled and featurised in Spark and collected for model fitting."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import run_starts
from tillwatch.llm.workspace import workspace

# Hashed features are looked up in the training vocabulary, so a large hash space costs no memory.
FEATURE_BITS = 31


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and total feature values in a training sample."""

    documents: int
    features: int = 12_000_000


class Examples(NamedTuple):
    """The features and the label of each sampled document."""

    rows: list[np.ndarray]
    labels: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, features: Column, limits: SampleLimits
) -> Examples:
    """Collect a hash-based sample of the documents whose ``label`` in ``labels`` is 0 or 1.

    Only the sampled ids are broadcast, and no text is shuffled. Examples are deduplicated by text
    and label so duplicates cannot dominate the model. The sample does not depend on partitioning.
    """
    valid_labels = labels.selectExpr("doc_id", "CAST(label AS int) AS label").filter(
        "label IN (0, 1)"
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "label"
    ).limit(limits.documents)
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    featurised = sampled_docs.select(
        "label", F.xxhash64("text", "label").alias("draw"), features.alias("features")
    )
    with workspace(docs.sparkSession) as ws:
        examples = ws.save(
            featurised.withColumn("row", F.monotonically_increasing_id())
        )
        deduplicated = examples.groupBy("draw").agg(
            F.expr("min(row) row"), F.expr("max(size(features)) n")
        )
        candidates = (
            deduplicated.filter(F.col("n") <= limits.features)
            .orderBy("draw")
            .limit(limits.documents)
        )
        running_totals = candidates.withColumn(
            "total", F.sum("n").over(Window.orderBy("draw"))
        )
        selected_ids = F.broadcast(
            running_totals.filter(F.col("total") <= limits.features).select("row")
        )
        table = examples.join(selected_ids, "row").toArrow()
    feature_arrays = [row.values.to_numpy() for row in table["features"]]
    order = np.argsort(table["draw"].to_numpy())
    return Examples(
        [feature_arrays[index] for index in order], table["label"].to_numpy()[order]
    )


def count_features(
    examples: Examples, min_documents: int
) -> tuple[np.ndarray, Examples, np.ndarray]:
    """Return the vocabulary of frequent features, the index-encoded examples and counts by label."""
    hashes = np.concatenate([np.empty(0, np.int32), *examples.rows])
    hashes.sort()
    lag = min_documents - 1
    frequent_hashes = hashes[lag:][hashes[lag:] == hashes[: max(len(hashes) - lag, 0)]]
    vocabulary = frequent_hashes[run_starts(frequent_hashes)]

    encoded_rows = []
    counts = np.zeros((2, len(vocabulary)))
    padded_vocabulary = np.append(vocabulary, -1)
    for row, label in zip(examples.rows, examples.labels, strict=True):
        indices = np.searchsorted(vocabulary, row)
        encoded_rows.append(indices[padded_vocabulary[indices] == row].astype(np.int32))
        counts[label, encoded_rows[-1]] += 1
    return vocabulary, Examples(encoded_rows, examples.labels), counts


def look_up_features(
    features: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and row index of each hashed feature found in the vocabulary."""
    hashes = features.flatten().to_numpy()
    indices = np.searchsorted(vocabulary, hashes)
    in_vocabulary = np.append(vocabulary, np.int32(-1))[indices] == hashes
    return (
        indices[in_vocabulary],
        pc.list_parent_indices(features).to_numpy()[in_vocabulary],
    )


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Return ``doc_id``, ``score`` and a ``predicted`` label that is 1 for scores of 0.5 or more."""
    scored = docs.select("doc_id", score.alias("score"))
    return scored.selectExpr("*", "CAST(score >= 0.5 AS int) AS predicted")
