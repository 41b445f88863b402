"""Proportionate-fair (Pfair) schedules (Baruah et al., 1996) of any length, computed in parallel.

Block j (zero-based) of a stream with share w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Earliest-deadline-first (EDF) scheduling of the released blocks meets every deadline, so after any
t slots, each stream's allocation differs from w * t by less than one block.

The slots are split into contiguous chunks (the ``stretch`` column) that are scheduled by separate tasks. The only state
a chunk needs is which blocks are still pending at its start. Only a block whose window spans that boundary can be
pending, and each stream has at most one. The backlog (the number of pending blocks) can be derived from the weights
alone. If the backlog has dropped to n since a block's release, at most n of the blocks released up to then are still
pending, and they have the lowest priority. A first pass computes these backlog minima, so the combined chunks exactly
match the schedule of a sequential run.

A stream can represent many members that each have its weight. Their blocks share the same windows and are scheduled in
member order, so a task keeps a single entry for all of them, and its time and memory do not grow with the member count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.frames import repartition_round_robin
from zoneflow.operators.joins import union_by_name
from zoneflow.workers import map_batches, map_groups


class Block(NamedTuple):
    """A unit of scheduling, ordered by priority: earliest deadline, then lowest stream, then lowest member."""

    deadline: int
    stream: int
    number: int
    release: int
    member: int = 0


_MINIMA_SCHEMA = pa.schema(
    {
        "stretch": pa.int32(),
        "stream": pa.int32(),
        "release": pa.int64(),
        "low": pa.int64(),
    }
)
SCHEDULE_SCHEMA = pa.schema(
    {"stream": pa.int32()}
    | {name: pa.int64() for name in ("member", "block", "release", "deadline", "slot")}
)
_MAX_SLOT = 2**63 - 1


@dataclass(frozen=True)
class Schedule:
    """Allocates slots to zero-indexed streams in proportion to arbitrarily large integer weights.

    ``members`` is the number of members each stream represents (default 1). Each member has the stream's full weight.
    """

    weights: Sequence[int]
    members: Sequence[int] | None = None

    def turns(
        self, spark: SparkSession, n_slots: int, chunk_size: int = 1 << 16
    ) -> DataFrame:
        """Return a ``SCHEDULE_SCHEMA`` row for each of the first ``n_slots`` slots, independent of ``chunk_size``."""

        def get_slot_range(chunk: int) -> range:
            return range(chunk * chunk_size, min((chunk + 1) * chunk_size, n_slots))

        def compute_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for chunk in (
                chunk for batch in batches for chunk in batch["stretch"].to_pylist()
            ):
                minima = self.lows(get_slot_range(chunk - 1))
                yield _table(
                    (
                        (chunk, block.stream, block.release, minimum)
                        for block, minimum in minima.items()
                    ),
                    _MINIMA_SCHEMA,
                )

        def schedule_chunk(chunk_state: pa.Table) -> pa.Table:
            minima = dict(
                zip(chunk_state["stream"].to_pylist(), chunk_state["low"].to_pylist())
            )
            assignments = self.serve(
                get_slot_range(chunk_state["stretch"][0].as_py()), minima
            )
            rows = (
                (
                    block.stream,
                    block.member,
                    block.number,
                    block.release,
                    min(block.deadline, _MAX_SLOT),
                    slot,
                )
                for slot, block in assignments
            )
            return _table(rows, SCHEDULE_SCHEMA)

        n_chunks = -(-n_slots // chunk_size)
        chunks = spark.range(n_chunks, numPartitions=n_chunks // 32 + 1).selectExpr(
            "int(id) AS stretch"
        )
        block_window = Window.partitionBy("stream", "release").orderBy("stretch")
        minima = map_batches(
            chunks.filter("stretch > 0"), compute_minima, _MINIMA_SCHEMA
        )
        states = union_by_name(
            [minima.withColumn("low", F.min("low").over(block_window)), chunks]
        )
        return map_groups(
            repartition_round_robin(states, "stretch", n_chunks),
            ["stretch"],
            schedule_chunk,
            SCHEDULE_SCHEMA,
        )

    def lows(self, slots: range) -> dict[Block, int]:
        """Map each block whose window spans the end of ``slots`` to the range's minimum backlog since its release."""
        arrivals = np.zeros(len(slots), np.int64)
        for block in self._released_in(slots):
            arrivals[block.release - slots.start] += self._members[block.stream]
        released = sum(
            n * self._count_released(weight, slots.start)
            for weight, n in zip(self.weights, self._members)
        )
        backlog = released - slots.start + np.cumsum(arrivals - 1)
        suffix_minima = np.minimum.accumulate(backlog[::-1])[::-1].tolist()
        return {
            block: suffix_minima[max(block.release - slots.start, 0)]
            for block in self._spanning(slots.stop)
        }

    def serve(
        self, slots: range, minima: dict[int, int]
    ) -> Iterator[tuple[int, Block]]:
        """Yield a ``(slot, block)`` assignment for each slot.

        ``minima`` maps each stream to the minimum backlog of its block whose window spans ``slots.start``.
        """
        pending, backlog = [], 0
        for block in self._spanning(slots.start):
            heappush(pending, block)
            backlog += self._members[block.stream]
            while backlog > minima[block.stream]:
                backlog -= self._take(pending, backlog - minima[block.stream])
        unreleased = self._released_in(slots)[::-1]
        for slot in slots:
            while unreleased and unreleased[-1].release <= slot:
                heappush(pending, unreleased.pop())
            yield slot, pending[0]
            self._take(pending, 1)

    def block(self, stream: int, index: int) -> Block:
        weight = self.weights[stream]
        return Block(
            -(-(index + 1) * self.total // weight),
            stream,
            index,
            index * self.total // weight,
        )

    @cached_property
    def total(self) -> int:
        return sum(n * weight for weight, n in zip(self.weights, self._members))

    @cached_property
    def _members(self) -> Sequence[int]:
        return self.members or [1] * len(self.weights)

    def _take(self, pending: list[Block], limit: int) -> int:
        """Remove up to ``limit`` members from the highest-priority heap entry and return the number removed."""
        block = heappop(pending)
        remaining = self._members[block.stream] - block.member
        if limit < remaining:
            heappush(pending, block._replace(member=block.member + limit))
        return min(limit, remaining)

    def _count_released(self, weight: int, before_slot: int) -> int:
        return -(-before_slot * weight // self.total)

    def _released_in(self, slots: range) -> list[Block]:
        return _sort_by_release(
            self.block(stream, index)
            for stream, weight in enumerate(self.weights)
            for index in range(
                self._count_released(weight, slots.start),
                self._count_released(weight, slots.stop),
            )
        )

    def _spanning(self, slot: int) -> list[Block]:
        """Return the blocks released before ``slot`` that could still be scheduled in it."""
        progress = (divmod(slot * weight, self.total) for weight in self.weights)
        return _sort_by_release(
            self.block(stream, index)
            for stream, (index, remainder) in enumerate(progress)
            if remainder
        )


def _sort_by_release(blocks: Iterable[Block]) -> list[Block]:
    return sorted(blocks, key=lambda block: block.release)


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = [list(column) for column in zip(*rows)]
    return pa.table(columns, schema=schema) if columns else schema.empty_table()
