"""Tokenization, hashing and ragged list helpers for text batches, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``codes`` holds its vocabulary index and ``owners`` the index of its source text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


class WordCache:
    """Memoize a function over distinct words, adding entries until they fill ``limit`` bytes.

    Only the cached words count towards the limit, not their results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = 6 * 1024**2
    ) -> None:
        self._compute, self._limit = compute, limit
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Arrow rebuilds its hash table on every call, so build it from the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        result_indices = np.full(len(words), -1)
        result_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(result_indices < 0)
        result_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes < self._limit:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a string or binary array."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a data buffer and its byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_at_offsets(
    texts: pa.Array, split_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at byte offsets and return the segments and each text's offsets into them."""
    offsets, data = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_buffers(
        data, boundaries, pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def ngram_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count]
    for shift in range(1, n):
        ngrams = mix64(ngrams) + hashes[shift : shift + count]
    in_same_text = text_indices[:count] == text_indices[n - 1 : n - 1 + count]
    return mix64(ngrams[in_same_text]), text_indices[:count][in_same_text]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def hashed_sets(
    ngrams: list[tuple[np.ndarray, np.ndarray]], n_texts: int, bits: int
) -> pa.Array:
    """Return each text's sorted, distinct hash buckets, using the top ``bits`` bits of a hash."""
    keys = np.concatenate(
        [
            text_indices << bits | (hashes >> 64 - bits).astype(np.int64)
            for hashes, text_indices in ngrams
        ]
    )
    keys.sort()
    keys = keys[run_starts(keys)]
    buckets = (keys & (1 << bits) - 1).astype(np.int32)
    return to_list_array(buckets, np.bincount(keys >> bits, minlength=n_texts))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for large positive or negative inputs."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
