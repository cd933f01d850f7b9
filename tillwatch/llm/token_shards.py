"""Shard file format that bit-packs token ids at the minimum width for the vocabulary.

All numbers are little-endian. A shard contains, in order:

* blocks of ``block_ids`` ids each (the last may be shorter), packed least significant bit first;
* each block's byte offset plus the final end offset, then each block's CRC-32 (int64);
* each document's ``doc_id`` in ascending order, then each document's token offset plus the final
  end offset (int64);
* the footer: bits per id, ``block_ids``, number of blocks, number of documents (int64), ``MAGIC``.
"""

from __future__ import annotations

import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa

from tillwatch.llm.tokenizing import ID_TYPE

MAGIC = b"TWBITS01"
TOKENS_PER_BLOCK = 16_384

_FOOTER = struct.Struct("<4q8s")
_INDEX_TYPE = np.dtype("<i8")


class CorruptShardError(ValueError):
    """Raised when a file is not a shard, is truncated, or fails a checksum."""


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each. Eight ids fill ``bits`` bytes, needing one shift per lane."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    ids = np.empty((-(-count // 8), 8), ID_TYPE)
    padded = data + bytes(bits + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, byte_offset, (bits,))
        ids[:, lane] = words >> shift & (1 << bits) - 1
    return ids.ravel()[:count]


class ShardWriter:
    """Writes documents, given by ascending ``doc_id``, to a stream. Buffers about one block."""

    def __init__(
        self, stream: pa.NativeFile, bits: int, block_ids: int = TOKENS_PER_BLOCK
    ) -> None:
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._block_offsets = array("q", [0])
        self._checksums = array("q")
        self.doc_ids = array("q")
        self.starts = array("q", [0])
        self._waiting = [np.empty(0, ID_TYPE)]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self._waiting.append(ids)
        if n_full_blocks := self.starts[-1] // self._block_ids - len(self._checksums):
            split_offsets = np.arange(1, n_full_blocks + 1) * self._block_ids
            *blocks, remainder = np.split(np.concatenate(self._waiting), split_offsets)
            self._waiting = [remainder]
            for block in blocks:
                self._write_block(block)

    def finish(self) -> None:
        """Write the last block, the index and the footer."""
        if len(remainder := np.concatenate(self._waiting)):
            self._write_block(remainder)
        for section in (
            self._block_offsets,
            self._checksums,
            self.doc_ids,
            self.starts,
        ):
            self._stream.write(np.asarray(section, _INDEX_TYPE).tobytes())
        counts = len(self._checksums), len(self.doc_ids)
        self._stream.write(_FOOTER.pack(self._bits, self._block_ids, *counts, MAGIC))

    def _write_block(self, ids: np.ndarray) -> None:
        packed = pack_bits(ids, self._bits)
        self._stream.write(packed)
        self._block_offsets.append(self._block_offsets[-1] + len(packed))
        self._checksums.append(zlib.crc32(packed))


class ShardReader:
    """Random-access shard reader. Each read fetches and verifies only the blocks it needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(MAGIC):
            raise CorruptShardError("the file does not end in a shard's footer")
        self.bits, self._block_ids, n_blocks, n_docs, _ = _FOOTER.unpack(footer)
        section_ends = np.cumsum([n_blocks + 1, n_blocks, n_docs, n_docs + 1])
        index_size = int(section_ends[-1]) * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), _INDEX_TYPE
        )
        self._block_offsets, self._checksums, self.doc_ids, self.starts = np.split(
            index, section_ends[:-1]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the shard's offset range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"the shard has {self.starts[-1]} ids, not {start} to {stop}"
            )
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_index == len(self.doc_ids) or self.doc_ids[doc_index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.starts[doc_index], self.starts[doc_index + 1])

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2].tolist()
        packed = self._file.read_at(stop - start, start)
        if zlib.crc32(packed) != self._checksums[block_index]:
            raise CorruptShardError(f"block {block_index} fails its checksum")
        count = min(
            self._block_ids, int(self.starts[-1]) - block_index * self._block_ids
        )
        return unpack_bits(packed, self.bits, count)
