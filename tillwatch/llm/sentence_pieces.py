"""N-best SentencePiece segmentation of whole documents, as used in subword regularisation.

Text is split into words at boundaries no piece can span, which also works for scripts without
spaces. A text's lattice is the concatenation of its word lattices, and forward Viterbi runs once
per distinct word. Only the N - 1 words with the smallest margin between their two best paths can
deviate from their Viterbi path in the N best segmentations, since changing any one of them gives a
better alternative than changing any other word. Backward A* searches only these words' lattices.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import arrays
from tillwatch.llm.piece_lattice import Lattice, PieceModel
from tillwatch.llm.tasks import (
    Batches,
    select_id_and_text,
    make_arrow_udf,
    map_batches,
    iter_text_chunks,
)

_ENCODING_TYPE = pa.struct(
    {"ids": pa.list_(pa.int32()), "score": pa.float64(), "margin": pa.float64()}
)
_SEGMENTATION_SCHEMA = (
    "doc_id long, rank long, score double, ids array<int>, round_trip boolean"
)


def encode_n_best(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Return up to ``n_best`` rows per document with ``doc_id``, ``rank``, ``score`` and ``ids``.

    Ranks start at 1, and ties are broken deterministically. The score is the segmentation's
    log-probability, and ``round_trip`` is true if its ids decode to the original text.
    Out-of-vocabulary characters use byte fallback. Null or empty text has one segmentation with no
    ids, and long texts are not truncated. Rows are encoded independently, even if ``doc_id`` is
    null or duplicated. Empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode = partial(_encode_batches, Path(model_path).read_bytes(), n_best)
    return map_batches(select_id_and_text(docs), encode, _SEGMENTATION_SCHEMA)


def decode_ids(df: DataFrame, model_path: str, ids: Column | str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``text`` column.

    Null and control ids produce no text, invalid UTF-8 bytes become U+FFFD, and an
    out-of-vocabulary id raises an error.
    """
    proto = Path(model_path).read_bytes()

    def decode(id_lists: pa.Array) -> pa.Array:
        return load_segmenter(proto).model.decode(id_lists)

    decoded = make_arrow_udf(df.sparkSession, decode, "binary")(ids)
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


@lru_cache(maxsize=1)
def load_segmenter(proto: bytes) -> Segmenter:
    """Load a segmenter from a serialized model. Each worker caches it across tasks."""
    return Segmenter(PieceModel(proto))


class Segmenter:
    """Finds the best segmentations of a chunk of texts."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._viterbi = arrays.WordCache(self._spell_words)

    def n_best(self, texts: pa.Array, n: int) -> pa.RecordBatch:
        """Return the ``owner`` (text index), ``rank``, ``score`` and ``ids`` per segmentation."""
        words, word_offsets = self.model.words(texts)
        encodings = self._viterbi(words.dictionary).take(words.indices)
        best_ids, scores, margins = encodings.flatten()
        flat_ids = best_ids.flatten().to_numpy()
        offsets = best_ids.offsets.to_numpy()
        scores, margins = scores.to_numpy(), margins.to_numpy()
        spans = list(pairwise(word_offsets))
        candidates = [
            first + _smallest_k_indices(margins[first:stop], n - 1)
            for first, stop in spans
        ]
        lattice = Lattice(
            self.model, words.take(np.concatenate(candidates)).dictionary_decode()
        )

        results, cursor = [], 0
        for text_index, ((first, stop), indices) in enumerate(
            zip(spans, candidates, strict=True)
        ):
            word_range = range(cursor, cursor := cursor + len(indices))
            paths = lattice.best_paths(word_range, n) if word_range else [(0.0, [])]
            fixed_spans = zip(
                offsets[[first, *indices + 1]], offsets[[*indices, stop]], strict=True
            )
            parts = [flat_ids[:0]] * (2 * len(indices) + 1)
            parts[::2] = [flat_ids[start:end] for start, end in fixed_spans]
            best_score = scores[first:stop].sum()
            for rank, (loss, path_ids) in enumerate(paths, 1):
                parts[1::2] = path_ids
                results.append(
                    (
                        text_index,
                        rank,
                        best_score - loss,
                        np.concatenate(parts, dtype=np.int32),
                    )
                )
        *scalar_columns, ids = zip(*results, strict=True)
        id_lists = arrays.to_list_array(
            np.concatenate(ids), [len(sequence) for sequence in ids]
        )
        return pa.record_batch(
            [*map(pa.array, scalar_columns), id_lists],
            ["owner", "rank", "score", "ids"],
        )

    def _spell_words(self, words: pa.Array) -> pa.Array:
        encodings = [pa.array([], _ENCODING_TYPE)]
        for _, chunk in iter_text_chunks(words):
            lattice = Lattice(self.model, chunk)
            columns = [lattice.best_ids(), lattice.word_scores, lattice.margins]
            encodings.append(
                pa.StructArray.from_arrays(columns, fields=list(_ENCODING_TYPE))
            )
        return pa.concat_arrays(encodings)


def _encode_batches(proto: bytes, n_best: int, batches: Batches) -> Batches:
    segmenter = load_segmenter(proto)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], 4 * 1024**2 // n_best):
            results = segmenter.n_best(texts, n_best)
            originals = texts.cast(pa.binary()).take(results["owner"])
            round_trip = pc.equal(segmenter.model.decode(results["ids"]), originals)
            doc_ids = batch["doc_id"][row_slice].take(results["owner"])
            yield results.set_column(0, "doc_id", doc_ids).append_column(
                "round_trip", round_trip
            )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
