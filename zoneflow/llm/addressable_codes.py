"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

IDs are replaced by their frequency rank, so common IDs get small codes. Level 0 stores the low-order bits of every
code, and each later level stores the next bits of only the codes that need them. Each level has a bitmap of
continuation bits, and the number of set bits before a code gives its position in the next level. A rank directory
of cumulative counts reduces that lookup to a few reads.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

# Number of code bits stored at each level.
LEVEL_BITS = (8, 4, 4, 8, 8)
# Number of bitmap bits covered by each rank directory entry.
RANK_BITS = 512


@dataclass(frozen=True)
class Level:
    bits: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, bits: int, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        if bits == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[::2] | (chunks[1::2] << 4)
        bitmap = np.packbits(
            np.pad(has_next, (0, -len(has_next) % RANK_BITS)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, RANK_BITS // 64).sum(axis=1)
        return cls(
            bits, chunks, bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")
        )

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        if self.bits == 8:
            return self.chunks[positions]
        return (self.chunks[positions >> 1] >> (4 * (positions & 1))) & 15

    def goes_on_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        block_indices, bit_offsets = np.divmod(positions, RANK_BITS)
        words = self.bitmap.reshape(-1, RANK_BITS // 64)[block_indices]
        prefix_bits = np.clip(
            bit_offsets[:, None] - np.arange(0, RANK_BITS, 64), 0, 64
        ).astype(np.uint64)
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return self.ranks[block_indices] + popcounts.sum(axis=1, dtype=np.int64)

    def unpacked(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``count`` unpacked chunks and the positions whose continuation bit is set."""
        chunks = (
            self.chunks
            if self.bits == 8
            else np.column_stack([self.chunks & 15, self.chunks >> 4]).ravel()
        )
        continuation_bits = np.unpackbits(
            self.bitmap.view(np.uint8), count=count, bitorder="little"
        )
        return chunks[:count].astype(np.uint32), np.flatnonzero(
            continuation_bits.view(bool)
        )


@dataclass(frozen=True)
class Codes:
    """An encoded sequence of unsigned 32-bit IDs. ``symbols`` lists the distinct IDs, most frequent first."""

    symbols: np.ndarray
    levels: Sequence[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "Codes":
        dict_encoded = pa.array(ids, pa.uint32()).dictionary_encode()
        frequency_order = np.argsort(-np.bincount(dict_encoded.indices), kind="stable")
        codes = np.argsort(frequency_order).astype(np.uint32).take(dict_encoded.indices)
        levels = []
        for bits in LEVEL_BITS:
            has_next = codes >= 1 << bits
            levels.append(
                Level.of(bits, codes.astype(np.uint8) & ((1 << bits) - 1), has_next)
            )
            codes = codes.compress(has_next) >> bits
        return cls(
            dict_encoded.dictionary.to_numpy()[frequency_order].astype("<u4"), levels
        )

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the IDs at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        level_positions = np.asarray(positions, np.int64)
        shift = 0
        for level in self.levels:
            codes[pending] |= level.chunks_at(level_positions).astype(np.int64) << shift
            has_next = level.goes_on_at(level_positions)
            pending = pending[has_next]
            level_positions = level.rank(level_positions[has_next])
            shift = shift + level.bits
        return self.symbols[codes]

    def decode(self) -> np.ndarray:
        """Decode all IDs. Sequential decoding needs no rank lookups."""
        codes, pending = self.levels[0].unpacked(len(self))
        shift = self.levels[0].bits
        for level in self.levels[1:]:
            chunks, continuation_positions = level.unpacked(len(pending))
            codes[pending] |= chunks << shift
            pending = pending[continuation_positions]
            shift = shift + level.bits
        return self.symbols.take(codes)

    def sections(self) -> Iterator[np.ndarray]:
        """Yield the arrays to serialize."""
        yield self.symbols
        for level in self.levels:
            yield from (level.chunks, level.bitmap, level.ranks)

    @classmethod
    def from_sections(cls, sections: Sequence[np.ndarray]) -> "Codes":
        """Deserialize the raw bytes of the arrays yielded by ``sections``, without copying."""
        levels = [
            Level(bits, chunks, bitmap.view("<u8"), ranks.view("<u4"))
            for bits, (chunks, bitmap, ranks) in zip(
                LEVEL_BITS, batched(sections[1:], 3), strict=True
            )
        ]
        return cls(sections[0].view("<u4"), levels)
