"""Tokenization of full documents using a vocabulary file from the ``tokenizers`` library."""

import json
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zoneflow.llm.arrays import MIB, lengths_to_offsets, slice_by_bytes

# Memory budget per worker process for caching the token ids of words.
KNOWN_WORD_BYTES = 64 * MIB

_IDS = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and its end-of-document token id. It is serialized with the tasks, so executors need no file.

    ``by_word`` declares that the tokenizer discards whitespace and never looks across it. A text's token ids are then
    the concatenated ids of its words, so each distinct word only needs to be encoded once.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        return cls(json.dumps(config), end_id, by_word)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian 32-bit token ids, with ``end_id`` after each text, and the offset of each text."""
        encoder = _get_encoder(self.definition)
        encode = encoder.word_by_word if self.by_word else encoder.whole
        encoded = pa.chunked_array(
            [encode(texts[part]) for part in slice_by_bytes(texts, 10 * MIB)], _IDS
        )
        lengths = pc.list_value_length(encoded).to_numpy()
        ids = np.insert(
            pc.list_flatten(encoded).to_numpy(),
            lengths_to_offsets(lengths)[1:],
            self.end_id,
        )
        return ids.astype("<u4", copy=False), lengths_to_offsets(lengths + 1)


class _Encoder:
    """A per-worker text encoder that caches the token ids of each word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def whole(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _IDS
        )

    def word_by_word(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        word_lists = (
            word_lists.combine_chunks()
            if isinstance(word_lists, pa.ChunkedArray)
            else word_lists
        )
        words = word_lists.values.dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the given distinct words, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > KNOWN_WORD_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._encode_words(new_words[part].to_pylist())
            for part in slice_by_bytes(new_words, 8192)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
