"""Streaming response time metrics from the log topic. No watermark is set, so late data is always counted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex, window

from zoneflow.analytics.latency import parse_timed_requests
from zoneflow.datasets import LOGS
from zoneflow.operators import cleansing, messages
from zoneflow.sources.table import Batch
from zoneflow.streaming.increments import IncrementalTotals, deduplicate_stream
from zoneflow.streaming.job import StreamJob


class LiveUserResponseTimes(StreamJob):
    """Maintains the mean response time per user over the cleansed logs."""

    topics = (LOGS.topic,)

    @property
    def totals(self) -> IncrementalTotals:
        schema = "user_id bigint, n_timed bigint, seconds double"
        return IncrementalTotals(
            self.folder / "users", schema, {"n_timed": F.sum, "seconds": F.sum}
        )

    def plan(self, messages_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            cleansing.prepare_logs(messages.decode_feed(messages_df, LOGS))
        )

    def write(self, logs_df: DataFrame, batch: Batch) -> None:
        deltas_df = logs_df.selectExpr(
            "user_id",
            "int(response_time IS NOT NULL) AS n_timed",
            "response_time AS seconds",
        )
        self.totals.add(deltas_df, batch)

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "user_id", "n_timed", "try_divide(seconds, n_timed) AS avg_response_time"
        )


@dataclass(frozen=True)
class LiveLatencyWindows(StreamJob):
    """Maintains request counts and response times over sliding event-time windows."""

    length: str = "1 hour"
    slide: str = "15 minutes"

    topics = (LOGS.topic,)

    @property
    def totals(self) -> IncrementalTotals:
        schema = "start timestamp, end timestamp, n_requests bigint, seconds double, slowest double"
        return IncrementalTotals(
            self.folder / "windows",
            schema,
            {"n_requests": F.sum, "seconds": F.sum, "slowest": F.max},
        )

    def plan(self, messages_df: DataFrame) -> DataFrame:
        requests_df = parse_timed_requests(messages.decode_feed(messages_df, LOGS))
        # Deduplicating on a hash is as effective as using the full line, and keeps the state small.
        return deduplicate_stream(
            requests_df.withColumn("content", unhex(sha2("content", 256)))
        )

    def write(self, requests_df: DataFrame, batch: Batch) -> None:
        deltas_df = requests_df.select(
            window("request_at", self.length, self.slide), "response_time"
        ).selectExpr(
            "window.*",
            "1 AS n_requests",
            "response_time AS seconds",
            "response_time AS slowest",
        )
        self.totals.add(deltas_df, batch)

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            "start AS window_start",
            "end AS window_end",
            "n_requests",
            "seconds / n_requests AS avg_response_time",
            "slowest AS max_response_time",
        )
