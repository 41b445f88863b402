import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from zoneflow.llm.frames import with_stored_position
from zoneflow.llm.packing import attention_cost, plan_sequences, pack

TIERS = (16, 32, 64)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 200), max_size=80), st.integers(1, 3))
def test_each_token_is_packed_once_and_only_last_sequence_is_partial(lengths, devices):
    sequences = list(plan_sequences(lengths, TIERS, devices))
    pieces = [piece for sequence in sequences for piece in sequence.pieces]
    packed_tokens = [
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(packed_tokens) == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        sum(piece.length for piece in sequence.pieces) == sequence.tier
        for sequence in sequences[:-1]
    )
    device_load = Counter()
    for sequence in sequences:
        if sequence.step < sequences[-1].step:
            device_load[sequence.step, sequence.device] += sequence.tier
    assert set(device_load.values()) <= {64}


def test_gaps_are_filled_with_whole_documents_of_shorter_tiers():
    sequences = plan_sequences([40, 24, 20, 12, 9, 7, 16], TIERS, devices=1)
    assert [
        (seq.tier, seq.step, [piece.length for piece in seq.pieces])
        for seq in sequences
    ] == [
        (64, 0, [40, 24]),
        (32, 1, [20, 12]),
        (32, 1, [16, 9, 7]),
    ]


def test_few_documents_are_split_and_device_load_is_balanced():
    rng = random.Random(0)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.3, 1))) for _ in range(3000)]
    sequences = list(plan_sequences(lengths, (512, 1024, 2048, 4096), devices=8))
    assert len(
        {piece.document for seq in sequences for piece in seq.pieces if piece.start}
    ) < 0.05 * len(lengths)
    assert len({seq.tier for seq in sequences}) == 4
    straggler_cost = 0
    for _, step in groupby(sequences, key=lambda seq: seq.step):
        step = list(step)
        straggler_cost += np.bincount(
            [seq.device for seq in step], [attention_cost(seq.pieces) for seq in step]
        ).max()
    assert 8 * straggler_cost < 1.05 * sum(
        attention_cost(seq.pieces) for seq in sequences
    )


def test_sequences_contain_exactly_the_document_token_ids(spark, vocabulary, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 20_000),
        *(make_prose(seed, seed % 40) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "no id")])
    )
    sequences = pack(docs_df, vocabulary, TIERS, devices=2, pool_bytes=50_000).collect()
    assert sorted(sequences) == sorted(
        pack(docs_df.repartition(3), vocabulary, TIERS, 2, 50_000).collect()
    )
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)

    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offsets = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert (
            offsets == [*(piece.offset for piece in sequence.pieces), len(ids)]
            and len(ids) <= sequence.tier
        )
        for piece in sequence.pieces:
            tokens_by_doc[piece.doc_id, piece.doc_tokens] += enumerate(
                ids[piece.offset :][: piece.length], piece.start
            )
    expected = {
        (doc_id, len(ids)): list(enumerate(ids))
        for doc_id, ids in enumerate(map(ids_of, texts))
    }
    assert {
        document: sorted(ids) for document, ids in tokens_by_doc.items()
    } == expected


def test_pools_can_follow_document_storage_order(spark, folder, vocabulary):
    docs_df = documents(
        spark, ((doc_id, make_prose(doc_id, 20)) for doc_id in range(300))
    )
    docs_df.repartitionByRange(7, -docs_df.doc_id).sortWithinPartitions(
        -docs_df.doc_id
    ).write.parquet(str(folder))
    ordered_df = with_stored_position(
        spark.read.parquet(folder.literal), "doc_id", "text"
    )
    assert sorted(collect_rows(ordered_df, "position", "doc_id")) == list(
        enumerate(reversed(range(300)))
    )

    sequences = pack(
        ordered_df, vocabulary, TIERS, pool_bytes=10_000, position="position"
    ).collect()
    pools = [
        pool
        for _, pool in sorted(
            {
                (-piece.doc_id, seq.step_id >> 32)
                for seq in sequences
                for piece in seq.pieces
            }
        )
    ]
    assert len(pools) == 300 and pools == sorted(pools) and pools[-1] > 4


def test_storage_order_handles_part_numbers_over_five_digits(spark, tmp_path):
    for doc_id, name in enumerate(
        [
            "00007-x-c000",
            "00007-x-c001",
            "20000-x-c000",
            "99999-x-c000",
            "100000-x-c000",
        ]
    ):
        pq.write_table(
            pa.table({"doc_id": [doc_id]}), tmp_path / f"part-{name}.parquet"
        )
    ordered_df = with_stored_position(spark.read.parquet(str(tmp_path)), "doc_id")
    assert sorted(collect_rows(ordered_df, "position", "doc_id")) == list(
        enumerate(range(5))
    )


def test_duplicate_rows_are_each_packed(spark, vocabulary, ids_of):
    (sequence,) = pack(documents(spark, [(1, "twice")] * 2), vocabulary).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist() == ids_of("twice") * 2
        and sequence.tier == 512
    )


def test_rejects_tiers_that_do_not_divide_largest_tier(spark, vocabulary):
    with pytest.raises(ValueError, match="tiers"):
        pack(documents(spark, []), vocabulary, tiers=(3, 8))
