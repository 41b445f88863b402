"""Size-balanced sharding based on fixed virtual slots. Records are processed with DataFrame operations only.

A record's slot is a hash of its text and does not depend on the number of shards. A small, versioned map assigns
slots to shards, so rebalancing updates some entries of the map and moves only the records in those slots.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    row_number,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from zoneflow.llm.arrays import MIB
from zoneflow.llm.frames import (
    ROW_BYTES,
    choose_task_count,
    hash_partition_id,
    shuffles_released,
    row_as_struct,
)
from zoneflow.sources.paths import LakePath

LANE_BYTES = 128 * MIB
# Lane start offsets (16 bytes each) are broadcast for up to this many lanes, or 128 TiB of data.
BROADCAST_LANES = 1 << 20

_ADDED = ("size", "virtual_slot", "position", "shard")
_TEXT = "coalesce(string(text), '')"
_SIZE = f"bigint(octet_length({_TEXT})) + 1"


class SlotLoads(NamedTuple):
    """The size in bytes and the record count of each slot."""

    sizes: list[int]
    counts: list[int]


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts hash to the same slot and therefore the same shard. A slot larger than the target shard size
    cannot be balanced, so it is marked as ``spread``: its records are rehashed by id across all slots.
    """

    version: int
    n_shards: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    @classmethod
    def blank(cls, n_slots: int) -> "SlotMap":
        """Return the initial map (version 0), which has no shards yet."""
        return cls(0, 0, (0,) * n_slots)

    def slot(self) -> Column:
        """Return the expression for the virtual slot of a ``(doc_id, text)`` row."""
        by_text, by_id = (
            hash_partition_id(len(self.shards), key)
            for key in (expr(_TEXT), col("doc_id"))
        )
        return (
            when(by_text.isin(*self.spread), by_id)
            .otherwise(by_text)
            .cast("int")
            .alias("virtual_slot")
        )

    def measure(self, documents: DataFrame) -> SlotLoads:
        """Compute the slot loads in a single aggregation, collecting at most one row per slot."""
        loads = SlotLoads([0] * len(self.shards), [0] * len(self.shards))
        for slot, size, count in (
            documents.groupBy(self.slot())
            .agg(F.sum(expr(_SIZE)), F.count("*"))
            .collect()
        ):
            loads.sizes[slot], loads.counts[slot] = size, count
        return loads

    def sums_before(
        self, values: Sequence[int], across_shards: bool = False
    ) -> list[int]:
        """Return each slot's exclusive prefix sum within its shard, plus all earlier shards if ``across_shards``."""
        totals, prefix_sums = [0] * self.n_shards, []
        for shard, value in zip(self.shards, values):
            prefix_sums.append(totals[shard])
            totals[shard] += value
        bases = list(accumulate(totals, initial=0))
        return (
            [offset + bases[shard] for offset, shard in zip(prefix_sums, self.shards)]
            if across_shards
            else prefix_sums
        )

    def edited(
        self, sizes: Sequence[int], n_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version, with shard sizes differing by at most ``tolerance`` of their mean if possible.

        Unassigned slots go to the smallest shard, largest first. Other slots move only as needed to restore balance.
        """
        shards, totals = list(self.shards), [0] * n_shards
        unassigned = [
            slot
            for slot, shard in enumerate(shards)
            if shard >= min(self.n_shards, n_shards)
        ]
        for slot in set(range(len(shards))).difference(unassigned):
            totals[shards[slot]] += sizes[slot]
        for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
            shards[slot] = totals.index(min(totals)) if sizes[slot] else slot % n_shards
            totals[shards[slot]] += sizes[slot]

        mean = sum(totals) / n_shards
        while True:
            smallest_shard = totals.index(min(totals))
            gaps = [total - totals[smallest_shard] for total in totals]
            ideal_transfer = [
                min(total - mean, mean - totals[smallest_shard]) for total in totals
            ]
            # Moving any slot smaller than a gap narrows it. Prefer the one closest to its shard's ideal transfer size.
            moves = [
                (size * (2 * ideal_transfer[shard] - size), slot)
                for slot, (size, shard) in enumerate(zip(sizes, shards))
                if 0 < size < gaps[shard] and gaps[shard] > tolerance * mean
            ]
            if not moves:
                return SlotMap(self.version + 1, n_shards, tuple(shards), self.spread)
            _, slot = max(moves)
            totals[shards[slot]] -= sizes[slot]
            totals[smallest_shard] += sizes[slot]
            shards[slot] = smallest_shard


def rebalance(
    documents: DataFrame, current: SlotMap, n_shards: int, tolerance: float = 0.01
) -> tuple[SlotMap, SlotLoads]:
    """Rebalance a slot map for the given documents, returning its next version and the resulting slot loads."""
    if not 1 <= n_shards <= len(current.shards):
        raise ValueError(
            f"{len(current.shards)} slots cannot be dealt to {n_shards} shards."
        )
    loads = current.measure(documents)
    target_size = sum(loads.sizes) / n_shards
    skewed_slots = {
        slot
        for slot, (size, count) in enumerate(zip(*loads))
        if size > target_size and count > 1
    }
    if not skewed_slots <= current.spread:
        current = replace(current, spread=current.spread | skewed_slots)
        loads = current.measure(documents)
    return current.edited(loads.sizes, n_shards, tolerance), loads


def assign_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    loads: SlotLoads,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Add or replace ``size``, ``virtual_slot``, ``position`` and ``shard`` on every ``(doc_id, text)`` row.

    ``size`` is the UTF-8 byte length of the text plus 1. ``position`` is a contiguous, zero-based index within the
    shard, ordered by slot. Slots grow with the corpus, so each is hashed into sub-buckets (lanes) of at most about
    ``lane_bytes`` and twice the mean record count per slot. Per-lane counts give each lane its start offset.
    Consecutive lanes are then range-partitioned into equally weighted tasks using the known loads, which avoids
    sampling and keeps each shard's records sorted by position.

    Null text is treated as empty, and a null id is assigned like any other. Duplicate rows get distinct positions.
    """
    weights = [size + ROW_BYTES * count for size, count in zip(*loads)]
    lane_records = 2 * sum(loads.counts) // len(loads.counts) + 16
    n_lanes = [
        max(weight // lane_bytes, count // lane_records) + 1
        for weight, count in zip(weights, loads.counts)
    ]
    n_tasks = choose_task_count(documents.sparkSession, sum(weights) // lane_bytes)
    task_bytes = sum(weights) // n_tasks + 1

    slot, lane = col("virtual_slot"), col("lane")
    records = (
        documents.select(
            row_as_struct(documents, _ADDED), expr(_SIZE).alias("size"), slot_map.slot()
        )
        .withColumn("shard", _array_literal(slot_map.shards)[slot].cast("int"))
        .withColumn(
            "lane",
            hash_partition_id(
                _array_literal(n_lanes)[slot], lit(1), "row.doc_id", "row.text"
            ),
        )
    )
    lane_weight = _array_literal(weight // n for weight, n in zip(weights, n_lanes))[
        slot
    ]
    weight_offset = (
        _array_literal(slot_map.sums_before(weights, across_shards=True))[slot]
        + lane * lane_weight
    )
    task = call_function("div", weight_offset, lit(task_bytes)).cast("int")
    partitioned = (
        _with_lane_start(records, n_lanes)
        .withColumn("task", task)
        .repartitionById(n_tasks, "task")
    )

    lane_window = Window.partitionBy("shard", "task", slot, lane).orderBy(
        "row.doc_id", xxhash64("row.text")
    )
    offset = _array_literal(slot_map.sums_before(loads.counts))[slot] + col(
        "lane_start"
    )
    return partitioned.withColumn(
        "position", offset + row_number().over(lane_window) - 1
    ).select("row.*", *_ADDED)


def _with_lane_start(records: DataFrame, n_lanes: Sequence[int]) -> DataFrame:
    """Add ``lane_start``, the number of records in the preceding lanes of the same slot."""
    n_extra_lanes = sum(n_lanes) - len(n_lanes)
    if not n_extra_lanes:
        return records.withColumn("lane_start", lit(0))
    keys = ["virtual_slot", "lane"]
    preceding = (
        Window.partitionBy("virtual_slot")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        records.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(preceding).alias("lane_start"))
        .dropna()
    )
    offsets = offsets.hint(
        "broadcast" if n_extra_lanes <= BROADCAST_LANES else "shuffle_hash"
    )
    return records.join(offsets, keys, "left").fillna({"lane_start": 0})


@dataclass(frozen=True)
class ShardedCorpus:
    """A directory containing every version of a slot map and the shards written for each version."""

    folder: LakePath
    n_slots: int = 4096

    def write(
        self, documents: DataFrame, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Rebalance the latest map, write the documents as Parquet partitioned by shard, then save the new map.

        Extra columns are preserved. Empty input produces a map and no records, and a text larger than the target
        shard size gets its own shard. Earlier versions stay readable, and the version number of an interrupted write
        is not reused.
        """
        slot_map, loads = rebalance(documents, self.slot_map(), n_shards, tolerance)
        slot_map = replace(
            slot_map,
            version=1
            + max(map(_parse_version, (self.folder / "shards").children()), default=0),
        )
        records = assign_shards(documents, slot_map, loads)
        with shuffles_released(self.folder.spark):
            records.write.parquet(
                str(self._part("shards", slot_map.version)), partitionBy="shard"
            )
        slot = col("id")
        entries = self.folder.spark.range(len(slot_map.shards), numPartitions=1).select(
            slot.alias("virtual_slot"),
            _array_literal(slot_map.shards)[slot].alias("shard"),
            slot.isin(*slot_map.spread).alias("spread"),
            _array_literal(loads.sizes)[slot].alias("bytes"),
            lit(n_shards).alias("n_shards"),
        )
        entries.write.parquet(str(self._part("maps", slot_map.version)))
        (self._part("maps", slot_map.version) / "_schema.json").write_text(
            records.schema.json()
        )
        return slot_map

    def versions(self) -> list[int]:
        """List the fully written versions."""
        return sorted(
            _parse_version(path)
            for path in (self.folder / "maps").children()
            if (path / "_schema.json").exists()
        )

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load a slot map (the latest by default), or return a blank one if none has been saved."""
        version = version or max(self.versions(), default=0)
        if not version:
            return SlotMap.blank(self.n_slots)
        entries = sorted(
            self.folder.spark.read.parquet(
                self._part("maps", version).literal
            ).collect()
        )
        spread = frozenset(entry.virtual_slot for entry in entries if entry.spread)
        return SlotMap(
            version,
            entries[0].n_shards,
            tuple(entry.shard for entry in entries),
            spread,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the records of a version (the latest by default), as produced by ``assign_shards``."""
        version = version or max(self.versions())
        schema = StructType.fromJson(
            json.loads((self._part("maps", version) / "_schema.json").read_text())
        )
        return self.folder.spark.read.schema(schema).parquet(
            self._part("shards", version).literal
        )

    def _part(self, kind: str, version: int) -> LakePath:
        return self.folder / kind / f"version={version}"


def _parse_version(path: LakePath) -> int:
    return int(path.name.removeprefix("version="))


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal from a single string, because one JVM call per element would take seconds."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
