"""SentencePiece segmentation lattices with Viterbi decoding and n-best search."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillwatch.llm import arrays

# Sentinel edge IDs. They are negative, so they index the two slots after the piece scores.
AS_BYTES, NO_EDGE = -2, -1

_SPACE_MARK = "▁"
_CODE_POINT_BITS = 21
_END_OF_WORD = 2**_CODE_POINT_BITS - 1
_FALLBACK_PENALTY = 10
_AGENDA_SIZE = 4096


class PieceModel:
    """The vocabulary of a lossless SentencePiece model, as a trie with per-piece log-probabilities.

    BPE models store merge ranks instead of probabilities, so their pieces are assigned Zipfian
    probabilities, inversely proportional to rank. Scores are rounded so that their sums are exact.
    """

    def __init__(self, proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=proto)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = model.normalize("ﬁ  X ").replace(_SPACE_MARK, " ")
        if model.unk_id() in self.byte_ids or probe != " ﬁ  X ":
            raise ValueError(
                "the model must fall back on bytes and leave text unnormalised"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.pieces = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        }
        self.longest = max(map(len, self.pieces))

        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[:, 0x80:0xC0] = True
        for pair in {pair for text in self.pieces for pair in pairwise(text.encode())}:
            self._joinable[pair] = True

        ids = list(self.pieces.values())
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(model) + 2, -np.inf)
        self.scores[ids] = (scores * 2**16).round() / 2**16
        self.scores[AS_BYTES] = self.scores[ids].min() - _FALLBACK_PENALTY

        piece_bytes = {piece: text.encode() for text, piece in self.pieces.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(len(model))]
        )

        # A trie node's ID is the 1-based index of its incoming transition.
        transitions: dict[int, int] = {}
        self.piece_at = np.full(sum(map(len, self.pieces)) + 1, NO_EDGE, np.int32)
        for text, piece in self.pieces.items():
            node = 0
            for char in text:
                node = transitions.setdefault(
                    node << _CODE_POINT_BITS | ord(char), len(transitions) + 1
                )
            self.piece_at[node] = piece
        self._steps = pd.Index(list(transitions))

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Prepend a space to each non-empty text and split at boundaries no piece can span."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data = arrays.utf8_buffers(prefixed)[1]
        joinable = self._joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return arrays.split_at_offsets(prefixed, np.flatnonzero(~joinable) + 1)

    def step(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character, returning 0 where there is no transition."""
        return self._steps.get_indexer(nodes << _CODE_POINT_BITS | code_points) + 1

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, removing the leading space added by encoding."""
        offsets, data = arrays.utf8_buffers(self._spellings.take(ids.flatten()))
        list_offsets = arrays.sizes_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        decoded = arrays.array_from_buffers(data, offsets[list_offsets], pa.binary())
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


class Lattice:
    """Concatenated lattices for a batch of words, with a node at every character boundary.

    Attributes:
        incoming: the ID of the piece ending at each node, indexed by ``[node, length - 1]``.
        best: the Viterbi score of the word prefix ending at each node.
        margins: the score gap between each word's best and second-best segmentations.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        self._model = model
        self._lengths = pc.utf8_length(words).to_numpy()
        self._ends = np.cumsum(self._lengths + 1) - 1
        self._bytes = arrays.utf8_buffers(words)[1]
        code_points = np.frombuffer(
            self._bytes.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self._chars = np.insert(code_points, np.cumsum(self._lengths), _END_OF_WORD)
        self._find_edges()
        self._score_forwards()

    def best_ids(self) -> pa.ListArray:
        """Return the token IDs on each word's Viterbi path."""
        on_path = np.zeros(len(self._chars), bool)
        nodes = self._ends
        while len(nodes := nodes[self._back[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._back[nodes]
        nodes = np.flatnonzero(on_path)
        pieces = self.incoming[nodes, self._back[nodes] - 1]

        word_indices = np.searchsorted(self._ends, nodes)
        char_offsets = np.append(
            np.flatnonzero(self._bytes & 0xC0 != 0x80), len(self._bytes)
        )
        starts = char_offsets[nodes - word_indices - 1]
        ends = char_offsets[nodes - word_indices]
        sizes = np.where(pieces == AS_BYTES, ends - starts, 1)
        ids = np.repeat(pieces, sizes)
        byte_indices = (np.repeat(starts, sizes) + arrays.positions_within_runs(sizes))[
            ids == AS_BYTES
        ]
        ids[ids == AS_BYTES] = self._model.byte_ids[self._bytes[byte_indices]]
        return arrays.to_list_array(
            ids, np.bincount(word_indices, sizes, len(self._ends))
        )

    def best_paths(
        self, word_indices: range, n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Find the ``n`` best segmentations of consecutive words using backward A* search.

        Yields each path's score gap from the best path and its token IDs grouped by word. The
        forward scores are an exact heuristic, so paths complete in score order, the search avoids
        unnecessary expansions, and pruning the agenda to its ``n`` best entries is lossless.
        """
        goal = self._ends[word_indices[0]] - self._lengths[word_indices[0]]
        counter = count()
        agenda = [(0.0, int(self._ends[word_indices[-1]]), next(counter), None)]
        while agenda and n:
            cost, node, _, path = heappop(agenda)
            if node == goal:
                n -= 1
                yield cost, self._spelt(path)
            elif not self._back[node]:
                heappush(agenda, (cost, node - 1, next(counter), (NO_EDGE, node, path)))
            else:
                for length, piece in enumerate(self.incoming[node].tolist(), 1):
                    if piece != NO_EDGE:
                        start = node - length
                        extra_cost = (
                            self.best[node]
                            - self.best[start]
                            - self._model.scores[piece]
                        )
                        heappush(
                            agenda,
                            (
                                cost + extra_cost,
                                start,
                                next(counter),
                                (piece, start, path),
                            ),
                        )
                if len(agenda) > _AGENDA_SIZE + n:
                    agenda = nsmallest(n, agenda)

    def _find_edges(self) -> None:
        self.incoming = np.full(
            (len(self._chars), self._model.longest), NO_EDGE, np.int32
        )
        positions = np.flatnonzero(self._chars != _END_OF_WORD)
        self.incoming[positions + 1, 0] = AS_BYTES
        trie_nodes = np.zeros(len(positions), np.int64)
        for length in range(self._model.longest):
            trie_nodes = self._model.step(trie_nodes, self._chars[positions])
            positions = positions[trie_nodes > 0] + 1
            trie_nodes = trie_nodes[trie_nodes > 0]
            pieces = self._model.piece_at[trie_nodes]
            self.incoming[positions[pieces >= 0], length] = pieces[pieces >= 0]

    def _score_forwards(self) -> None:
        """Run the Viterbi forward pass, vectorised across words, one character per iteration."""
        self.best = np.zeros(len(self._chars))
        self._back = np.zeros(len(self._chars), np.int64)
        margins = np.full(len(self._chars), np.inf)
        nodes = self._ends - self._lengths
        ends = self._ends
        for position in range(self._lengths.max(initial=0)):
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
            lengths = np.arange(1, min(position + 1, self._model.longest) + 1)
            edge_scores = self._model.scores[self.incoming[nodes, : len(lengths)]]
            path_scores = self.best[nodes[:, None] - lengths] + edge_scores
            best_indices = np.arange(len(nodes)), path_scores.argmax(axis=1)
            self.best[nodes], self._back[nodes] = (
                path_scores[best_indices],
                best_indices[1] + 1,
            )
            path_scores[best_indices] = -np.inf
            second_best_gaps = self.best[nodes] - path_scores.max(axis=1)
            margins[nodes] = np.minimum(
                second_best_gaps, margins[nodes - self._back[nodes]]
            )
        self.margins = margins[self._ends]
        self.word_scores = self.best[self._ends]

    def _spelt(self, path: tuple | None) -> list[list[int]]:
        ids_by_word: list[list[int]] = [[]]
        while path:
            piece, start, path = path
            if piece == NO_EDGE:
                ids_by_word.append([])
            elif piece == AS_BYTES:
                ids_by_word[-1] += self._model.byte_ids[
                    list(chr(self._chars[start]).encode())
                ].tolist()
            else:
                ids_by_word[-1].append(piece)
        return ids_by_word
