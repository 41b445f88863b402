"""Message broker backends: Kafka and a file-based substitute.

Both return rows with ``topic``, ``partition_id``, ``msg_offset``, ``sent_at`` and ``value`` columns.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, lit, struct, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from zoneflow.sources.formats import PARQUET
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Batch, Table

DEFAULT_BATCH_BYTES = 64 << 30

# Decoding is expensive per byte, so use small row groups to split each file across several tasks.
_MESSAGE_FILE_FORMAT = replace(PARQUET, options={"parquet.block.size": str(8 << 20)})


class Topics(Protocol):
    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Publish ``(topic, value, path, position)`` rows as unkeyed messages."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all messages currently in the given topics, or in all topics by default."""

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics, or all topics by default, from the earliest offset."""


def file_stream(
    spark: SparkSession,
    schema: str | StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their modification time."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files. Each message also records the ``path`` of its source landing file."""

    path: LakePath
    batch_bytes: int = DEFAULT_BATCH_BYTES

    @property
    def table(self) -> Table:
        schema = "partition_id bigint, msg_offset bigint, sent_at timestamp, value string, path string, topic string"
        return Table(self.path, schema, "topic", _MESSAGE_FILE_FORMAT)

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        # A file gets a new topic partition each time it is published, so offsets need no coordination.
        metadata_columns = {
            "partition_id": xxhash64("path", lit(uuid.uuid4().hex)),
            "msg_offset": col("position"),
            "sent_at": current_timestamp(),
        }
        self.table.append(messages_df.withColumns(metadata_columns), batch)

    def restore(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Append messages from another broker or an archive, preserving their partitions, offsets and timestamps."""
        # Skip the rebalance: unlike landing files, this input already has a few large partitions.
        replace(self.table, rebalance=False).append(
            messages_df.withColumn("path", lit(None).cast("string")), batch
        )

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return self.table.read(topics)

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        self.path.make()
        messages_df = file_stream(
            self.path.spark, self.table.schema, self.batch_bytes
        ).parquet(self.path.literal)
        return (
            messages_df.filter(col("topic").isin(list(topics)))
            if topics
            else messages_df
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    Delivery is at-least-once: a retried batch is sent again, and cleansing removes the duplicates.
    """

    spark: SparkSession
    servers: str
    batch_messages: int = 50_000_000
    task_messages: int = 250_000
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": "gzip",
            "kafka.acks": "all",
            **self.options,
        }

    def read_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            # Split offset ranges so that even a single-partition topic is decoded in parallel.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(self.task_messages),
            **subscription,
            **self.options,
        }

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        to_kafka(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.batch_messages
        )
        return from_kafka(reader.options(**self.read_options(topics)).load())


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with the landing path as a header."""
    path_header = struct(
        lit("path").alias("key"), col("path").cast("binary").alias("value")
    )
    return messages_df.select("topic", "value", array(path_header).alias("headers"))


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string"),
    )
