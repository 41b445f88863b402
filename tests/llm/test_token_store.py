import numpy as np
import pytest

from tests.helpers import to_local_path, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from zoneflow.llm.addressable_codes import Codes
from zoneflow.llm.token_store import TokenFile, TokenStore
from zoneflow.session import create_small_dataframe


def serialize_token_file(ids: np.ndarray) -> bytes:
    return b"".join(
        TokenFile(np.array([7]), np.array([0, len(ids)]), Codes.encode(ids)).blocks()
    )


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 5000, 150_001])
def test_codes_support_sequential_and_random_access(size):
    rng = np.random.default_rng(size)
    ids = np.where(
        rng.random(size) < 0.5, rng.zipf(1.3, size), rng.integers(2**32, size=size)
    ).astype("<u4")
    codes = TokenFile.open(serialize_token_file(ids)).codes
    positions = rng.permutation(size)
    assert (codes.decode() == ids).all() and (
        codes.take(positions) == ids[positions]
    ).all()


def test_frequent_ids_compress_well_regardless_of_magnitude():
    ids = (49_000 - np.random.default_rng(0).zipf(1.2, 500_000) % 49_000).astype("<u4")
    assert len(serialize_token_file(ids)) < 1.8 * len(ids)


def test_truncated_file_is_rejected():
    # Simulate a truncated file.
    with pytest.raises(ValueError, match="complete"):
        TokenFile.open(serialize_token_file(np.arange(1000, dtype="<u4"))[:500])


def test_store_round_trips_and_looks_up_tokens_by_position(
    spark, folder, vocabulary, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 20_000),
        *(make_prose(seed, seed) for seed in range(150)),
    ]
    rows = [
        *((1000 - 7 * i, text) for i, text in enumerate(texts)),
        (-1, "b"),
        (-1, "a"),
        (-1, "a"),
    ]
    store = TokenStore(folder)
    store.write(
        with_conflicting_columns(documents(spark, [*rows, (None, "no id")])),
        vocabulary,
        file_text_bytes=8000,
    )
    assert (
        len(list(to_local_path(folder / "tokens").iterdir()))
        == store.manifest().count()
        > 5
    )

    expected, tokens = [], []
    for doc_id, text in sorted(rows):
        ids = ids_of(text)
        expected.append((doc_id, len(tokens), len(ids), np.array(ids, "<u4").tobytes()))
        tokens += [(doc_id, token) for token in ids]
    assert sorted(collect_rows(store.documents())) == expected

    valid_positions = [0, 0, *range(1, len(tokens), 97), len(tokens) - 1]
    positions_df = create_small_dataframe(
        spark, zip([*valid_positions, -1, len(tokens), None]), "position long"
    )
    assert sorted(collect_rows(store.tokens_at(positions_df))) == [
        (pos, *tokens[pos]) for pos in valid_positions
    ]

    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), vocabulary)
