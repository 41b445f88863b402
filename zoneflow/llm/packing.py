"""Pack documents into training sequences of multiple context lengths (tiers)."""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from zoneflow.llm.arrays import MIB, lengths_to_offsets, to_binary
from zoneflow.llm.frames import (
    estimate_partition_count,
    repartition_round_robin,
    hash_partition_id,
    select_texts,
)
from zoneflow.llm.tokenizing import Vocabulary
from zoneflow.workers import map_groups

PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
        "ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    tier: int
    step: int
    device: int
    pieces: list[Piece]


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    devices: int = 8,
    pool_bytes: int = 8 * MIB,
    position: str | None = None,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into ``SEQUENCE_SCHEMA`` rows; ``ids`` holds unpadded little-endian 32-bit token ids.

    Each document is assigned to the smallest tier that fits it; those longer than the largest tier are first split into
    windows. Tiers are packed longest first. Remaining space is filled with whole documents from shorter tiers or, if
    none fits, with a prefix of the shortest remaining one, so every sequence except the last in a pool is exactly full.

    In each training step, every device receives as many tokens as the largest tier holds. The sequences in a step share
    a tier and have similar attention cost, which avoids stragglers. Only the last step of a pool can be incomplete.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each task tokenizes and packs one
    pool at a time. Each pool is a representative sample of all sources, so large sources and duplicate texts cause no
    skew. ``position`` optionally names a column with each document's zero-based index in a data mix. Pools are then
    consecutive ranges of it, so sequences and steps follow the mix; documents with a null position are still hashed.

    A null or empty text is encoded as just the end token. Rows with a null id are dropped, duplicate rows are each
    packed, other columns are ignored, and an empty input returns no sequences. Ties are broken by id, so the result
    does not depend on input partitioning.
    """
    tiers = sorted(tiers)
    if (
        not tiers
        or tiers[0] < 1
        or devices < 1
        or any(tiers[-1] % tier for tier in tiers)
    ):
        raise ValueError(
            "Packing needs at least one device, and positive tiers that divide the largest."
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = vocabulary.encode(pool["text"])
        return _sequences_to_table(
            list(plan_sequences(np.diff(offsets).tolist(), tiers, devices)),
            pool,
            ids,
            offsets,
        )

    texts = select_texts(
        documents,
        (col(position) if position else lit(None)).cast("long").alias("position"),
    )
    n_pools = estimate_partition_count(texts, pool_bytes)
    pool_id = hash_partition_id(n_pools, "doc_id")
    if position:
        pool_id = coalesce(
            expr(f"int(position div {texts.count() // n_pools + 1})"), pool_id
        )
    pools = repartition_round_robin(
        texts.select("doc_id", "text", pool_id.alias("pool")), "pool", n_pools
    )
    return map_groups(pools, ["pool"], pack_pool, SEQUENCE_SCHEMA)


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int], devices: int
) -> Iterator[PackedSequence]:
    """Yield packed sequences in step order for documents of the given lengths. ``tiers`` must be sorted ascending."""
    max_length = tiers[-1]
    pending = sorted(
        Piece(min(max_length, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_length)
    )
    step = 0
    for lower_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        batch_size = devices * max_length // tier
        windows = []
        # Once this tier's documents are packed, fill its last step with shorter documents.
        while pending and (
            pending[-1].length > lower_tier or len(windows) % batch_size
        ):
            windows.append(_fill_window(pending, tier))
        windows.sort(key=attention_cost, reverse=True)
        for batch in batched(windows, batch_size):
            for index, window in enumerate(batch):
                # Assign in snake order so the first device does not always get the most expensive sequence.
                round_index, device = divmod(index, devices)
                yield PackedSequence(
                    tier,
                    step,
                    devices - 1 - device if round_index % 2 else device,
                    window,
                )
            step += 1


def attention_cost(window: Sequence[Piece]) -> int:
    """Return the sum of squared piece lengths, since tokens only attend within their own piece."""
    return sum(piece.length**2 for piece in window)


def _fill_window(pending: list[Piece], capacity: int) -> list[Piece]:
    """Greedily pop the longest piece that fits from ``pending`` (sorted by length) until ``capacity`` is filled."""
    window = []
    while capacity and pending:
        n_fitting = bisect_right(pending, capacity, key=attrgetter("length"))
        piece = pending.pop(max(n_fitting - 1, 0))
        if not n_fitting:
            insort(
                pending,
                Piece(piece.length - capacity, piece.document, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        window.append(piece)
        capacity -= piece.length
    return window


def _sequences_to_table(
    sequences: list[PackedSequence],
    pool: pa.Table,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    tiers, steps, devices, windows = zip(*sequences)
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    piece_offsets = lengths_to_offsets([len(window) for window in windows])
    token_offsets = lengths_to_offsets(lengths)
    fields = [
        pool["doc_id"].to_numpy()[doc_indices],
        starts,
        lengths,
        np.diff(offsets)[doc_indices],
        token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], np.diff(piece_offsets)),
    ]
    pieces = pa.ListArray.from_arrays(
        piece_offsets, pa.StructArray.from_arrays(fields, fields=list(PIECE_TYPE))
    )
    packed_ids = np.concatenate(
        [
            ids[pos : pos + length]
            for pos, length in zip(offsets[doc_indices] + starts, lengths)
        ]
    )
    base_id = pool["pool"][0].as_py() << 32
    sequence_ids = base_id + np.arange(len(windows))
    step_ids = base_id + np.array(steps)
    columns = [
        sequence_ids,
        tiers,
        step_ids,
        devices,
        to_binary(packed_ids, token_offsets[piece_offsets]),
        pieces,
    ]
    return pa.table(columns, schema=SEQUENCE_SCHEMA)
