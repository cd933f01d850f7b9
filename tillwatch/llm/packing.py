"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task streams its documents into a fixed number of open windows, so this step shuffles no tokens
and task memory is independent of input size. Windows that are still open when the tasks finish are
repacked in further passes, each with fewer tasks, until a single task closes the remaining ones.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from math import ceil
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import deduplicate_by_id
from tillwatch.llm.tasks import Batches, select_id_and_text, map_batches
from tillwatch.llm.tokenizing import ID_TYPE, tokenize_batches
from tillwatch.llm.workspace import keep

_ID_BYTES = ID_TYPE.itemsize
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_WINDOW_SCHEMA = (
    f"ids binary, pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>,"
    " closed boolean"
)
_WINDOWS_PER_BATCH = 256

# A sequence id stores the pass number in the bits above the partition id and row number.
_PASS_SHIFT = 57


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        length: maximum number of tokens in a sequence.
        open_windows: number of sequences that a task fills at a time.
        max_padding: a window with more free space than this is filled before it is closed, which
            splits one document. Use 0 for no padding, or ``length`` to disable these splits.
        merge_fan_in: number of tasks whose open windows are merged by one task in the next pass.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    merge_fan_in: int = 64
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.length, self.open_windows) < 1
            or self.merge_fan_in < 2
            or self.max_padding < 0
        ):
            raise ValueError(f"cannot pack with {self}")


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, as little-endian 32-bit integers."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        token_ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, token_ids)


@dataclass
class Window:
    """A sequence that is being filled."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    closed: bool = False

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.room -= piece.length
        return self


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack every token exactly once.

    Returns one row per sequence: a unique ``sequence_id``; ``n_tokens``; ``ids``, little-endian
    unsigned 32-bit integers, padded to the full length unless the token count is a power of two;
    and ``pieces``, which map each token span to its source document.

    A null or empty text produces only ``end_id``, a long text spans several sequences, and
    identical texts are not deduplicated. Rows with a null id are dropped, and for duplicate ids
    only the row with the greatest text is used. Empty input returns no sequences.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    pass_input = select_id_and_text(deduplicate_by_id(docs.select("doc_id", "text")))
    pack_fn = partial(_pack_texts, definition, packing)
    pass_outputs: list[DataFrame] = []
    while True:
        sequence_id = F.monotonically_increasing_id() + (
            len(pass_outputs) << _PASS_SHIFT
        )
        windows = keep(
            map_batches(pass_input, pack_fn, _WINDOW_SCHEMA).withColumn(
                "sequence_id", sequence_id
            )
        )
        pass_outputs.append(windows.filter("closed"))
        open_windows = windows.filter("NOT closed")
        n_tasks = ceil(
            open_windows.count() / (packing.open_windows * packing.merge_fan_in)
        )
        if not n_tasks:
            return _pad_sequences(reduce(DataFrame.unionByName, pass_outputs), packing)
        pass_input = open_windows.repartition(
            n_tasks, "sequence_id"
        ).sortWithinPartitions("sequence_id")
        pack_fn = partial(_pack_leftovers, packing, n_tasks == 1)


def pack_best_fit(
    pieces: Iterable[Piece], packing: PackingConfig, last: bool
) -> Iterator[Window]:
    """Place each piece in the fullest window it fits, closing the fullest when a slot is needed.

    Windows that remain at the end are yielded open. In the ``last`` pass they are compacted
    instead, by moving pieces from the emptiest to the fullest, leaving at most one short sequence.
    """
    free_space = attrgetter("room")
    windows: list[Window] = []
    for piece in pieces:
        at_window_limit = len(windows) == packing.open_windows
        if at_window_limit and windows[-1].room < piece.length < packing.length:
            fullest = windows.pop(0)
            if fullest.room > packing.max_padding:
                piece = _fill_window(fullest, piece)
            yield _close_window(fullest)
        index = bisect_left(windows, piece.length, key=free_space)
        window = windows.pop(index) if index < len(windows) else Window(packing.length)
        if window.add(piece).room:
            insort(windows, window, key=free_space)
        else:
            yield _close_window(window)

    while windows:
        fullest = windows.pop(0)
        while last and windows and fullest.room > packing.max_padding:
            emptiest = windows.pop()
            piece = emptiest.pieces.pop()
            emptiest.room += piece.length
            if (remainder := _fill_window(fullest, piece)).length:
                emptiest.add(remainder)
            if emptiest.pieces:
                windows.append(emptiest)
        yield _close_window(fullest) if last else fullest


def _fill_window(window: Window, piece: Piece) -> Piece:
    """Add as much of the piece as fits, and return the remainder."""
    split_at = min(window.room, piece.length)
    window.add(piece.part(0, split_at))
    return piece.part(split_at, piece.length)


def _close_window(window: Window) -> Window:
    window.closed = True
    return window


def _pack_texts(definition: str, packing: PackingConfig, batches: Batches) -> Batches:
    pieces = (
        Piece(
            doc_id,
            start,
            len(token_ids),
            token_ids[start : start + packing.length].tobytes(),
        )
        for doc_id, token_ids in tokenize_batches(batches, definition, packing.end_id)
        for start in range(0, len(token_ids), packing.length)
    )
    return _to_record_batches(pack_best_fit(pieces, packing, last=False))


def _pack_leftovers(packing: PackingConfig, last: bool, batches: Batches) -> Batches:
    def iter_pieces() -> Iterator[Piece]:
        for window in (row for batch in batches for row in batch.to_pylist()):
            for piece in window["pieces"]:
                token_ids = window["ids"][piece["offset"] * _ID_BYTES :][
                    : piece["length"] * _ID_BYTES
                ]
                yield Piece(
                    piece["doc_id"], piece["start"], piece["doc_tokens"], token_ids
                )

    return _to_record_batches(pack_best_fit(iter_pieces(), packing, last))


def _to_record_batches(windows: Iterator[Window]) -> Batches:
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        yield pa.record_batch(
            {
                "ids": [
                    b"".join(piece.ids for piece in window.pieces) for window in batch
                ],
                "pieces": pa.array(
                    [list(_iter_piece_metadata(window)) for window in batch],
                    _PIECES_ARROW_TYPE,
                ),
                "closed": [window.closed for window in batch],
            }
        )


def _iter_piece_metadata(window: Window) -> Iterator[tuple[int, ...]]:
    offset = 0
    for piece in window.pieces:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset
        offset += piece.length


def _pad_sequences(windows: DataFrame, packing: PackingConfig) -> DataFrame:
    n_tokens = (F.length("ids") / _ID_BYTES).cast("long")
    pad_token = F.lit(packing.pad_id.to_bytes(_ID_BYTES, "little"))
    padded = F.rpad("ids", packing.length * _ID_BYTES, pad_token)
    token_ids = F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded)
    return windows.select(
        "sequence_id", n_tokens.alias("n_tokens"), token_ids.alias("ids"), "pieces"
    )
