"""Tokenize whole texts with the ``tokenizers`` library, caching the token ids of common words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.arrays import (
    WordCache,
    to_list_array,
    split_at_offsets,
    sizes_to_offsets,
    utf8_buffers,
)
from tillwatch.llm.tasks import Batches, iter_text_chunks

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 1024**2
_WORDS_PER_CALL = 256

_SEPARATORS = " \n.,;:!?"
_IS_SEPARATOR = np.isin(np.arange(256), list(_SEPARATORS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_batches(
    batches: Batches, definition: str, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's ``doc_id`` and the token ids of its ``text``, with ``end_id`` appended."""
    encoder = load_encoder(definition)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            documents = np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(), documents, strict=True
            )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load an encoder from a tokenizer's JSON definition. Each worker caches it across tasks."""
    return Encoder(definition)


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts
    are split at those boundaries and the ids of the first words seen are cached. Other tokenizers
    receive each text unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.highest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._ids_of_words = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            id_lists = [self._ids(text, False) for text in texts.to_pylist()]
            return np.fromiter(chain(*id_lists), ID_TYPE), sizes_to_offsets(
                [len(ids) for ids in id_lists]
            )
        words, word_offsets = split_at_offsets(
            texts, _find_word_starts(utf8_buffers(texts)[1])
        )
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.fromiter(
            chain.from_iterable(self._ids(list(b), True) for b in batches), ID_TYPE
        )
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), utf8_buffers(words)[0]
        )
        return to_list_array(ids, np.diff(offsets))

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return encode(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_compatible = all(
        token["content"].isascii()
        and set(_SEPARATORS).isdisjoint(token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_compatible
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and newlines after non-whitespace, and punctuation after a letter.

    Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    A single newline before a letter is treated as a separate word.
    """
    offsets = np.flatnonzero(_IS_SEPARATOR[data])
    prev1, prev2, prev3, next_byte = (
        data.take(offsets - n, mode="clip") for n in (1, 2, 3, -1)
    )
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_word_start = np.where(
        data[offsets] <= 0x20, after_non_whitespace, _IS_LETTER[prev1]
    )
    is_single_newline = (
        is_word_start & (data[offsets] == ord("\n")) & _IS_LETTER[next_byte]
    )
    return np.append(offsets[is_word_start], offsets[is_single_newline] + 1)
