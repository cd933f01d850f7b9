"""Line-level statistics, features and weak labels for a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm import arrays
from tillwatch.llm.line_crf import BOILERPLATE, CONTENT, UNKNOWN

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Characters that are rare in prose. C2 and E2 are the UTF-8 lead bytes of bullets, arrows and the
# copyright sign.
_SPECIAL_CHAR_BYTES = SYMBOLS + b"!+/=@[\\]^_`{}~\xc2\xe2"
_SENTENCE_ENDS = b'.?!"'

# Keywords typical of legal notices and site navigation.
_CUE_WORDS = pa.array(
    "© advertisement click cookie cookies copyright javascript licence license licensed login menu"
    " newsletter privacy reserved rights sitemap subscribe unsubscribe".split()
)

FEATURES = (
    "constant",
    "length",
    "marks",
    "digits",
    "separators",
    "shouting",
    "capitalised",
    "stutter",
    "cues",
    "ends_sentence",
    "duplicate",
)


class Lines:
    """The non-blank lines of a batch of texts, tokenised into words on ASCII whitespace.

    Attributes:
        owners, numbers: each line's text index and its line number there, counting blank lines.
        duplicate: whether the line equals an earlier line in the same text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._n_texts = len(texts)
        lines_by_text = pc.split_pattern(texts, "\n")
        self._words = arrays.split_words(lines_by_text.flatten())
        self._firsts = arrays.run_starts(self._words.owners)
        line_indices = self._words.owners[self._firsts]
        self.owners = pc.list_parent_indices(lines_by_text).to_numpy()[line_indices]
        self.numbers = line_indices - lines_by_text.offsets.to_numpy()[self.owners]
        self.n_words = np.diff(self._firsts, append=len(self._words.codes))
        self.word_chars = self._summed(pc.utf8_length(self._words.vocabulary))

        codes = (
            lines_by_text.flatten().dictionary_encode().indices.to_numpy()[line_indices]
        )
        self.duplicate = np.ones(len(line_indices), bool)
        self.duplicate[np.unique(self.owners << 32 | codes, return_index=True)[1]] = (
            False
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values by text."""
        return np.bincount(self.owners, values, self._n_texts).astype(np.int64)

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the occurrences of any of ``target_bytes`` in each line."""
        return self._summed(self._bytes_per_word(target_bytes))

    def repeat_words(self) -> np.ndarray:
        """Count the words in each line that are covered by an n-gram repeated within the same text."""
        codes = self._words.codes
        text_ids = np.repeat(self.owners.astype(np.int32), self.n_words)
        n_windows = max(len(codes) - REPEAT_WINDOW + 1, 0)
        starts = np.flatnonzero(
            text_ids[:n_windows] == text_ids[REPEAT_WINDOW - 1 :][:n_windows]
        )
        keys = np.column_stack(
            [text_ids[starts], *(codes[starts + n] for n in range(REPEAT_WINDOW))]
        )
        ngrams = arrays.array_from_buffers(
            keys, np.arange(len(keys) + 1) * keys.strides[0], pa.binary()
        )
        ngram_codes = ngrams.dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
        covered = np.zeros(len(codes), np.int64)
        covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = 1
        return np.add.reduceat(covered, self._firsts)

    def features(self) -> np.ndarray:
        """Return one row of ``FEATURES`` per line, with values clipped to [0, 1]."""
        vocabulary = self._words.vocabulary
        codes = self._words.codes
        offsets, data = arrays.utf8_buffers(vocabulary)
        stripped = pc.utf8_trim(vocabulary, string.punctuation + "•·»«–—")
        consecutive_repeats = np.ones(len(codes), np.int64)
        consecutive_repeats[arrays.run_starts(self._words.owners, codes)] = 0
        last_bytes = data[offsets[codes[self._firsts + self.n_words - 1] + 1] - 1]
        word_counts = self.n_words + 1
        char_counts = self.word_chars + 4
        columns = {
            "constant": np.ones(len(word_counts)),
            "length": np.log2(word_counts) / 6,
            "marks": 4 * self.count_bytes(_SPECIAL_CHAR_BYTES) / char_counts,
            "digits": self.count_bytes(string.digits.encode()) / char_counts,
            "separators": 2 * self._summed(pc.equal(stripped, "")) / word_counts,
            "shouting": self._summed(pc.utf8_is_upper(vocabulary)) / word_counts,
            "capitalised": self._summed(pc.utf8_is_title(vocabulary)) / word_counts,
            "stutter": np.add.reduceat(consecutive_repeats, self._firsts) / word_counts,
            "cues": 5
            * self._summed(pc.is_in(pc.ascii_lower(stripped), _CUE_WORDS))
            / word_counts,
            "ends_sentence": np.isin(last_bytes, list(_SENTENCE_ENDS)),
            "duplicate": self.duplicate,
        }
        return np.column_stack([columns[name] for name in FEATURES]).clip(0, 1)

    def _bytes_per_word(self, target_bytes: bytes) -> np.ndarray:
        offsets, data = arrays.utf8_buffers(self._words.vocabulary)
        positions = np.flatnonzero(np.isin(np.arange(256), list(target_bytes))[data])
        return np.bincount(
            np.searchsorted(offsets, positions, "right") - 1, minlength=len(offsets) - 1
        )

    def _summed(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.add.reduceat(
            np.asarray(word_values, np.int64)[self._words.codes], self._firsts
        )


def assign_weak_labels(lines: Lines, features: np.ndarray) -> np.ndarray:
    """Label unambiguous lines, such as plain sentences and navigation menus. Others are ``UNKNOWN``."""
    columns = dict(zip(FEATURES, features.T, strict=True))
    boilerplate_signals = (
        "marks",
        "digits",
        "separators",
        "shouting",
        "capitalised",
        "stutter",
        "cues",
    )
    max_signal = np.max([columns[name] for name in boilerplate_signals], axis=0)
    is_boilerplate = (lines.n_words >= 5) & (max_signal >= 0.75)
    is_content = (
        (lines.n_words >= 5) & (max_signal <= 0.35) & (columns["ends_sentence"] == 1)
    )
    return np.select([is_boilerplate, is_content], [BOILERPLATE, CONTENT], UNKNOWN)
