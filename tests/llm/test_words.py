import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose
from zoneflow.llm import tokenizing
from zoneflow.llm.arrays import from_binary, slice_by_bytes, rebatch_by_bytes, to_binary
from zoneflow.llm.words import (
    SPLIT_ON_WHITESPACE,
    SPLIT_ON_WHITESPACE_AND_PUNCTUATION,
    hash_ngrams,
    hash_words,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("ab\x00é \n", max_size=40), max_size=6),
    st.integers(1, 5),
)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    words_per_text = [re.findall(r"[^ \n]+", text or "") for text in texts]
    ngrams = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))]
        for words in words_per_text
    ]
    hashes = hash_ngrams(
        hash_words(pa.array(["skipped", *texts], pa.string())[1:], SPLIT_ON_WHITESPACE),
        n,
    )
    assert hashes.counts.tolist() == list(map(len, ngrams))
    all_ngrams = [ngram for text_ngrams in ngrams for ngram in text_ngrams]
    assert (
        len(set(zip(all_ngrams, hashes.values)))
        == len(set(all_ngrams))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_chunk_order():
    hashes = hash_words(
        pa.array(["aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa aaaaaaaabbbbbbbb"]),
        SPLIT_ON_WHITESPACE,
    ).values
    assert hashes[0] == hashes[2] != hashes[1]


def test_punctuation_can_be_split_into_separate_words():
    assert hash_words(
        pa.array(["BUY!! now, é"]), SPLIT_ON_WHITESPACE_AND_PUNCTUATION
    ).counts.tolist() == [5]


@pytest.mark.parametrize("by_word", [True, False])
def test_encoding_matches_tokenizer_on_edge_case_texts(vocabulary, ids_of, by_word):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [make_prose(1, 3000)]
    ids, offsets = replace(vocabulary, by_word=by_word).encode(
        pa.chunked_array([texts[:2], texts[2:]])
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(" \t\n\r\v\f")).map("".join),
        min_size=1,
    )
)
def test_word_by_word_encoding_matches_tokenizer(vocabulary, ids_of, texts):
    assert vocabulary.encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in ids_of(text)
    ]


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "KNOWN_WORD_BYTES", 2000)
    for text in (make_prose(seed % 3, 500) for seed in range(6)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_slicing_and_rebatching_preserve_rows_and_limit_batch_size():
    texts = pa.array([None, "a" * 500, *["b" * 9] * 100])
    assert [
        text for part in slice_by_bytes(texts, 100) for text in texts[part].to_pylist()
    ] == texts.to_pylist()
    tables = list(rebatch_by_bytes([pa.record_batch({"text": texts})] * 2, "text", 200))
    assert pa.concat_tables(tables)["text"].to_pylist() == texts.to_pylist() * 2
    assert max(map(len, tables)) < 25


def test_binary_columns_round_trip():
    values = np.arange(5, dtype="<u4")
    offsets = np.array([0, 2, 2, 5])
    assert [
        part.tolist() for part in from_binary(to_binary(values, offsets)[1:], "<u4")
    ] == [[2, 3, 4], [0, 0, 3]]
