"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zoneflow.llm.arrays import from_binary, lengths_to_offsets, concat_ranges

# Lookup tables from byte to character class. A word is a run of bytes of one class; whitespace (class 0) is skipped.
SPLIT_ON_WHITESPACE = bytes(
    int(chr(byte) not in string.whitespace) for byte in range(256)
)
SPLIT_ON_WHITESPACE_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else SPLIT_ON_WHITESPACE[byte]
    for byte in range(256)
)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts, with the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each hash."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(texts: pa.Array | pa.ChunkedArray, class_table: bytes) -> Hashes:
    """Tokenise each text using ``class_table`` and hash every word. Null texts produce no hashes."""
    data, offsets = from_binary(texts, "u1")
    padded = data.tobytes() + b" " * 8
    byte_classes = np.frombuffer(padded.translate(class_table), np.uint8)
    is_boundary = np.concatenate([[True], byte_classes[1:] != byte_classes[:-1]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]

    # Read each word in 8-byte lanes and hash each lane with its distance from the end of the word.
    n_lanes = (ends - starts + 7) >> 3
    lane_offsets = np.repeat(starts, n_lanes) + 8 * concat_ranges(0, n_lanes)
    remaining_bytes = (np.repeat(ends, n_lanes) - lane_offsets).view(np.uint64)
    lanes = np.ndarray(len(data), "<u8", padded, strides=1)[lane_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        splitmix64(splitmix64(lanes) + remaining_bytes),
        lengths_to_offsets(n_lanes)[:-1],
    )
    return Hashes(hashes, np.diff(np.searchsorted(starts, offsets)))


def hash_ngrams(word_hashes: Hashes, n: int) -> Hashes:
    """Hash every word n-gram. Texts shorter than ``n`` words are padded to one n-gram; texts with no words have none."""
    padding = np.where(word_hashes.counts > 0, np.maximum(n - word_hashes.counts, 0), 0)
    values = np.insert(
        word_hashes.values, np.repeat(np.cumsum(word_hashes.counts), padding), 0
    )
    lengths = word_hashes.counts + padding
    n_windows = max(len(values) - n + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        hashes = hashes * 0x9E3779B97F4A7C15 + values[offset : offset + n_windows]
    counts = np.maximum(lengths - n + 1, 0)
    return Hashes(
        splitmix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        counts,
    )
