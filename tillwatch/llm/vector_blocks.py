"""Helpers for comparing bounded vector blocks in a task. Cosine similarity uses double precision."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import run_starts
from tillwatch.llm.tasks import Batches


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix of L2-normalized rows. Vectors must be nonzero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_by_keys(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with equal keys."""
    group_starts = run_starts(*(batch[key].to_numpy() for key in keys))
    return (batch[start:stop] for start, stop in pairwise([*group_starts, len(batch)]))


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch sorted input so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(*(combined[key].to_numpy() for key in keys))[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def find_spanning_links(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an adjacency matrix to at most one edge per row and column, keeping connectivity."""
    sentinel = np.iinfo(np.int64).max
    row_roots, column_roots = row_ids, column_ids
    while True:
        column_roots = np.minimum(
            column_roots, np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
        )
        new_row_roots = np.minimum(
            row_roots, np.where(adjacency, column_roots, sentinel).min(axis=1)
        )
        if (new_row_roots == row_roots).all():
            ids = np.append(row_ids, column_ids)
            roots = np.append(row_roots, column_roots)
            return ids[ids != roots], roots[ids != roots]
        row_roots = new_row_roots
