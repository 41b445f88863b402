"""Streaming deduplication and incremental aggregation, to update totals without a full recompute."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Batch, Table


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    A streaming ``dropDuplicates`` sends all duplicates of a row to one task, whereas an aggregation reduces them
    before the shuffle. Each micro-batch has a unique timestamp, so a row seen with only one timestamp is new.
    """
    return (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@dataclass(frozen=True)
class IncrementalTotals:
    """Per-key aggregates, stored so that a batch's write cost is proportional to its changes.

    Each batch only appends deltas, which are merged on read. Every ``fan_in`` batches they are compacted into level
    1, every ``fan_in`` such compactions into level 2, and so on. Each delta is thus rewritten a few times per level,
    and a read scans a few files per level.
    """

    path: LakePath
    schema: str
    # Aggregate function for each measure column. The remaining columns form the grouping key.
    measures: Mapping[str, Callable[[str], Column]]
    # Totals that fail this SQL predicate are dropped.
    keep: str = "true"
    fan_in: int = 8

    @property
    def table(self) -> Table:
        return Table(self.path, f"{self.schema}, level int", "level")

    def add(self, deltas_df: DataFrame, batch: Batch) -> None:
        """Append a batch's deltas exactly once, and run compaction when it is due."""
        self.table.append(self._at_level(0, deltas_df), batch)
        level = 0
        while (batch.number + 1) % self.fan_in ** (level + 1) == 0:
            level += 1
        if level:
            self.table.update(
                [str(source_level) for source_level in range(level + 1)],
                partial(self._at_level, level),
            )

    def read(self) -> DataFrame:
        return self._combined(self.table.read())

    def _at_level(self, level: int, df: DataFrame) -> DataFrame:
        return self._combined(df).withColumn("level", lit(level))

    def _combined(self, df: DataFrame) -> DataFrame:
        keys = [
            name for name in self.table.columns if name not in (*self.measures, "level")
        ]
        totals_df = df.groupBy(keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.measures.items())
        )
        return totals_df.filter(self.keep)
