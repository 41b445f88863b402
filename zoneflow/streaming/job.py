"""Base class for streaming jobs: checkpointing, triggers and a batch writer that may be retried."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zoneflow.session import cached, create_small_dataframe
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Batch
from zoneflow.sources.topics import Topics


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint, and any tables it owns, in ``folder``."""

    folder: LakePath

    output_mode: ClassVar[str] = "update"
    # Whether to cache each micro-batch, because ``write`` reads it more than once or it comes from a stateful operator.
    keeps_batch: ClassVar[bool] = True
    # The topics that ``follow`` subscribes to. Defaults to all topics.
    topics: ClassVar[Sequence[str] | None] = None

    def plan(self, *source_dfs: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to its sources."""
        (source_df,) = source_dfs
        return source_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. Must be idempotent, because Spark may replay the last batch after a restart."""

    def start(self, *source_dfs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Run at the trigger interval ``every``, such as ``"1 minute"``, or else process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.plan(*source_dfs)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def follow(self, broker: Topics, every: str | None = None) -> StreamingQuery:
        """Subscribe to the job's topics and start the query."""
        return self.start(broker.stream(self.topics), every=every)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.folder.spark
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with cached(batch_df) if self.keeps_batch else nullcontext():
            if not self.keeps_batch or batch_df.count():
                # The streaming session may have adaptive query execution (AQE) disabled. The union rebinds the
                # batch to the job's own session, where AQE splits skewed joins and writes.
                self.write(
                    create_small_dataframe(spark, [], batch_df.schema).union(batch_df),
                    batch,
                )
