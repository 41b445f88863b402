import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import row_counts, collect_rows, stopping_at
from tests.llm.corpus import documents, make_prose, with_conflicting_columns
from zoneflow.llm import sharding
from zoneflow.llm.sharding import ShardedCorpus, SlotMap
from zoneflow.sources.paths import LakePath

SLOT_SIZES = [
    int(random.Random(slot).lognormvariate(8, 1)) * (slot % 9 > 0)
    for slot in range(4096)
]


def relative_spread(totals) -> float:
    return (max(totals) - min(totals)) / np.mean(totals)


def sizes_by_shard(sharded_df) -> list[int]:
    """Return the size of each shard in bytes, asserting that its positions are contiguous from zero."""
    positions, sizes = defaultdict(list), Counter()
    for shard, position, size in collect_rows(sharded_df, "shard", "position", "size"):
        positions[shard].append(position)
        sizes[shard] += size
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


@pytest.mark.parametrize(
    ("n_shards", "must_move"), [(16, 0), (17, 1 / 17), (32, 1 / 2), (12, 1 / 4)]
)
def test_rebalancing_keeps_data_movement_near_minimum(n_shards, must_move):
    before = SlotMap.blank(4096).edited(SLOT_SIZES, 16, 0.01)
    after = before.edited(SLOT_SIZES, n_shards, 0.01)
    moved_bytes = sum(
        size
        for size, old, new in zip(SLOT_SIZES, before.shards, after.shards)
        if old != new
    )
    assert (before.version, after.version, max(after.shards)) == (1, 2, n_shards - 1)
    assert relative_spread(
        np.bincount(after.shards, SLOT_SIZES)
    ) <= 0.01 and moved_bytes <= 1.1 * must_move * sum(SLOT_SIZES)


def test_versions_are_persisted_and_duplicates_are_colocated(spark, folder):
    docs_df = documents(
        spark,
        (
            (doc_id, make_prose(doc_id % 900, 5 + doc_id % 900 % 70))
            for doc_id in range(1200)
        ),
    )
    corpus = ShardedCorpus(folder)
    first_map = corpus.write(docs_df, 4)
    with stopping_at(LakePath, "write_text"):
        corpus.write(docs_df, 9)
    second_map = corpus.write(docs_df.repartition(3), 5)

    assert corpus.versions() == [1, 3] and (corpus.slot_map(1), corpus.slot_map()) == (
        first_map,
        second_map,
    )
    assert (
        relative_spread(sizes_by_shard(corpus.read(1))) <= 0.01
        and relative_spread(sizes_by_shard(corpus.read())) <= 0.01
    )
    assert row_counts(corpus.read(), "doc_id", "text") == row_counts(docs_df)
    assert row_counts(corpus.read(), "doc_id", "virtual_slot") == row_counts(
        corpus.read(1), "doc_id", "virtual_slot"
    )
    assert len(row_counts(corpus.read(), "text", "shard")) == 900


def test_skewed_text_is_spread_across_shards(spark, folder):
    docs_df = documents(
        spark,
        ((doc_id, make_prose(doc_id * (doc_id % 3 > 0), 30)) for doc_id in range(1500)),
    )
    corpus = ShardedCorpus(folder)
    assert len(corpus.write(docs_df, 16).spread) == 1 == len(corpus.slot_map().spread)
    shard_sizes = sizes_by_shard(corpus.read())
    assert len(shard_sizes) == 16 and relative_spread(shard_sizes) <= 0.02


@pytest.mark.parametrize("broadcast_lanes", [sharding.BROADCAST_LANES, 0])
def test_oversized_slots_are_split_across_partitions(
    spark, monkeypatch, broadcast_lanes
):
    monkeypatch.setattr(sharding, "BROADCAST_LANES", broadcast_lanes)
    docs_df = documents(
        spark, ((i if i % 3 else None, make_prose(i, 30)) for i in range(3000))
    )
    slot_map, loads = sharding.rebalance(docs_df, SlotMap.blank(4), 2)
    partition_bytes = min(loads.sizes) // 6
    sharded_df = sharding.assign_shards(
        docs_df, slot_map, loads, partition_bytes
    ).withColumn("task", spark_partition_id())

    assert sum(sizes_by_shard(sharded_df)) == sum(loads.sizes) and row_counts(
        sharded_df, "doc_id", "text"
    ) == row_counts(docs_df)
    partition_ids, shards, positions, sizes = zip(
        *collect_rows(sharded_df, "task", "shard", "position", "size")
    )
    assert np.bincount(partition_ids, sizes).max() <= 2 * partition_bytes
    assert list(zip(shards, positions)) == sorted(zip(shards, positions))


def test_handles_edge_case_rows(spark, folder):
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀"),
        (3, "é😀"),
        (None, "no id"),
        (4, "x" * 300_000),
    ]
    corpus = ShardedCorpus(folder)
    corpus.write(with_conflicting_columns(documents(spark, rows)), 2)
    expected = Counter(
        (doc_id, len((text or "").encode()) + 1, "theirs") for doc_id, text in rows
    )
    assert row_counts(corpus.read(), "doc_id", "size", "row") == expected
    assert sizes_by_shard(corpus.read()) == [300_001, 22]
