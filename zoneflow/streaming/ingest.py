"""Streaming ingestion jobs: the landing folder watcher, the replay deduplicator and the consumer."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from zoneflow.datasets import FEEDS
from zoneflow.plans.land import land
from zoneflow.plans.publish import publish_changes
from zoneflow.scratch import scratch_folder
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.raw_zone import RawZone
from zoneflow.sources.table import Batch, Table
from zoneflow.sources.topics import FolderTopics, Topics
from zoneflow.streaming.job import StreamJob
from zoneflow.workers import map_batches


class Watcher:
    """Polls the landing folder recursively and publishes new and modified files.

    Spark's file source never rereads a file, so each micro-batch runs a ``publish_changes`` scan instead.
    All progress is tracked in the manifest. Watchers and one-off scans may therefore alternate, but must not run
    concurrently. Each file version is published by the first scan that detects it.
    """

    def __init__(self, landing: LandingFolder, sink: Topics, manifest: Table):
        self.landing = landing
        self.sink = sink
        self.manifest = manifest
        self._scanning = threading.Lock()
        self._is_stopping = False
        self._seen_until = -np.inf

    def start(self, every: str | None = None) -> StreamingQuery:
        """Scan at the trigger interval ``every``, such as ``"1 minute"``, or once if it is omitted."""
        spark, self._is_stopping = self.landing.spark, False
        self._query = (
            spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
            .writeStream.option(
                "checkpointLocation", str(scratch_folder(spark, "watcher").path)
            )
            .foreachBatch(self._scan)
            .trigger(**({"processingTime": every} if every else {"once": True}))
            .start()
        )
        return self._query

    @contextmanager
    def running(self, every: str) -> Iterator["Watcher"]:
        """Run the watcher within a ``with`` block. On exit, wait for any active scan before stopping the query."""
        query = self.start(every)
        try:
            yield self
        finally:
            self._is_stopping = True
            with self._scanning:
                query.stop()

    def catch_up(self) -> None:
        """Block until all files currently in the landing folder have been published."""
        now = time.monotonic()
        while self._seen_until < now and not self._query.awaitTermination(0.05):
            pass

    def _scan(self, trigger_df: DataFrame, batch_id: int) -> None:
        if not self._is_stopping and self._scanning.acquire(blocking=False):
            try:
                start_time = time.monotonic()
                publish_changes(self.landing, self.sink, self.manifest)
                self._seen_until = start_time
            finally:
                self._scanning.release()


@dataclass(frozen=True)
class Consumer(StreamJob):
    """Writes each message from the four topics to the raw zone or quarantine exactly once, however late it arrives."""

    raw: RawZone

    output_mode = "append"
    keeps_batch = False
    topics = tuple(feed.topic for feed in FEEDS)

    def write(self, messages_df: DataFrame, batch: Batch) -> None:
        land(messages_df, self.raw, FEEDS, batch)


@dataclass(frozen=True)
class ReplayDeduplicator(StreamJob):
    """Deduplicates messages by topic and value within the watermark delay ``memory``. Older state is evicted.

    The watermark uses processing time by default, so no message is ever late. If messages are known to arrive
    in send order, ``by_sent_at`` uses event time instead, which also evicts state while processing a
    backlog. Spark then drops any message that is more than ``memory`` late.
    """

    memory: str = "24 hours"
    by_sent_at: bool = False

    output_mode = "append"

    @property
    def passed(self) -> FolderTopics:
        return FolderTopics(self.folder / "passed")

    def plan(self, messages_df: DataFrame) -> DataFrame:
        watermark_column = col("sent_at") if self.by_sent_at else current_timestamp()
        hashed_df = messages_df.filter(isnotnull("value")).withColumn(
            "digest", unhex(sha2("value", 256))
        )
        return (
            map_batches(
                hashed_df, _deduplicate_arrow_batches, to_arrow_schema(hashed_df.schema)
            )
            .withColumn("clock", watermark_column)
            .withWatermark("clock", self.memory)
            .dropDuplicatesWithinWatermark(["topic", "digest"])
            .select(*messages_df.columns)
        )

    def write(self, messages_df: DataFrame, batch: Batch) -> None:
        self.passed.restore(messages_df, batch)

    def result(self) -> DataFrame:
        return self.passed.read()


def _deduplicate_arrow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deduplicate each Arrow batch to limit skew, as Spark's deduplication sends all duplicates to one task."""
    for batch in batches:
        messages = pa.table(batch).sort_by("sent_at")
        indexed_keys = messages.select(["topic", "digest"]).append_column(
            "row", pa.array(np.arange(len(messages)))
        )
        yield messages.take(
            indexed_keys.group_by(["topic", "digest"]).aggregate([("row", "min")])[
                "row_min"
            ]
        )
