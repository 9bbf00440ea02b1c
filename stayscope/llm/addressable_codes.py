"""Token shard format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are replaced by their frequency rank, and ranks are split into bytes. Level 0 stores the
low byte of every rank; each subsequent level stores the next byte of the ranks that have one. Each
level has a bitmap of continuation bits and a directory of the number of set bits before each
512-bit block. Random access takes three small reads per level and decodes no other tokens.

All numbers are little-endian. File layout:

    magic          8 bytes
    header         7 x uint64: counts of documents, null doc ids, symbols, entries in 4 levels
    doc_ids        int64 per document; documents with a null id come first
    offsets        int64 per document, plus an end offset: the number of preceding tokens
    symbols        uint32 per rank: its token id
    for each non-empty level:
        chunks     uint8 per entry
        bitmap     1 bit per entry, least significant bit first, padded to whole blocks
        directory  uint64 per block

The last non-empty level has no bitmap or directory.
"""

import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayscope.llm.ragged import Ragged

MAGIC = b"DACTOK01"
LEVELS = 4
BLOCK_BITS = 512

_HEADER = struct.Struct(f"<8s{3 + LEVELS}Q")


def encode_shard(doc_ids: pa.Array, tokens: Ragged) -> Iterator[bytes]:
    """Yield the serialized sections of a shard with one row of ``tokens`` per document id."""
    symbols, ranks = _rank_by_frequency(tokens.values)
    level_sizes, sections = [], []
    for _ in range(LEVELS):
        continuation_bits = ranks > 0xFF
        level_sizes.append(len(ranks))
        sections.append(ranks.astype(np.uint8))
        ranks = ranks[continuation_bits] >> 8
        if len(ranks):
            sections.extend(_build_rank_bitmap(continuation_bits))
    yield _HEADER.pack(
        MAGIC, len(doc_ids), doc_ids.null_count, len(symbols), *level_sizes
    )
    yield doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
    yield tokens.offsets.astype("<i8").tobytes()
    yield symbols.astype("<u4").tobytes()
    yield from (section.tobytes() for section in sections)


class _LazyArray(NamedTuple):
    """A file-backed array that reads only the requested slice."""

    file: pa.NativeFile
    position: int
    dtype: np.dtype
    size: int

    def read(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        itemsize = self.dtype.itemsize
        stop = self.size if stop is None else stop
        buffer = self.file.read_at(
            itemsize * (stop - start), self.position + itemsize * start
        )
        return np.frombuffer(buffer, self.dtype)


class Shard:
    """Random-access reader for an open token shard file."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        _, n_docs, self._without_id, n_symbols, *level_sizes = _HEADER.unpack(header)
        position = _HEADER.size

        def next_section(dtype: str, size: int) -> _LazyArray:
            nonlocal position
            section = _LazyArray(file, position, np.dtype(dtype), size)
            position += section.dtype.itemsize * size
            return section

        self._doc_ids = next_section("<i8", n_docs)
        self._offsets = next_section("<i8", n_docs + 1)
        self._symbol_section = next_section("<u4", n_symbols)
        self._levels = []
        for size, next_size in pairwise([*level_sizes, 0]):
            n_blocks = -(-size // BLOCK_BITS) if next_size else 0
            chunks, bitmap = next_section("u1", size), next_section(
                "u1", n_blocks * BLOCK_BITS // 8
            )
            self._levels.append((chunks, bitmap, next_section("<u8", n_blocks)))
        if position != file.size():
            raise ValueError(f"a token shard of {position} bytes has {file.size()}")
        self.n_tokens = level_sizes[0]

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token offsets of the document boundaries."""
        ids = self._doc_ids.read()
        return (
            pa.array(ids, mask=np.arange(len(ids)) < self._without_id),
            self._offsets.read(),
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        return self._symbols[self._ranks(0, start, stop)]

    @cached_property
    def _symbols(self) -> np.ndarray:
        return self._symbol_section.read()

    def _ranks(self, level: int, start: int, stop: int) -> np.ndarray:
        chunks, bitmap, directory = self._levels[level]
        ranks = chunks.read(start, stop).astype(np.uint32)
        if directory.size and start < stop:
            block, bit_offset = divmod(start, BLOCK_BITS)
            packed = bitmap.read(block * BLOCK_BITS // 8, -(-stop // 8))
            bits = np.unpackbits(packed, bitorder="little").view(bool)
            next_start = int(directory.read(block, block + 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            continued_idx = np.flatnonzero(bits[bit_offset : bit_offset + len(ranks)])
            ranks[continued_idx] |= (
                self._ranks(level + 1, next_start, next_start + len(continued_idx)) << 8
            )
        return ranks


def _rank_by_frequency(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids by descending frequency, and the rank of each input token."""
    encoded = pa.array(token_ids).dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes), kind="stable")
    return (
        encoded.dictionary.to_numpy()[order],
        np.argsort(order).astype(np.uint32)[codes],
    )


def _build_rank_bitmap(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap = np.packbits(bits, bitorder="little")
    blocks = np.pad(bitmap, (0, -len(bitmap) % (BLOCK_BITS // 8))).reshape(
        -1, BLOCK_BITS // 8
    )
    counts = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1)
    return blocks, (np.cumsum(counts) - counts).astype("<u8")
