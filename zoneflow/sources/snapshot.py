"""A data lake snapshot: the input of each pipeline stage, archived as Parquet tables in one directory.

Analytics jobs read the tables directly. For file-based and streaming jobs, the data is restored row for row into
a real landing folder, a simulated broker or a raw zone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from zoneflow.datasets import (
    ADS,
    EXPORT_TYPES,
    LOGS,
    SOCIAL_POSTS,
    TRANSACTIONS,
    Feed,
    to_schema_ddl,
)
from zoneflow.scratch import store
from zoneflow.sources.landing import LandingFolder, safe_location
from zoneflow.sources.listing import SharedFolder
from zoneflow.sources.paths import LakePath
from zoneflow.workers import configure_worker_pythonpath

SCHEMAS = {
    "raw_transactions": to_schema_ddl(TRANSACTIONS.raw_types),
    "raw_ads": to_schema_ddl(ADS.raw_types),
    "raw_logs": to_schema_ddl(LOGS.raw_types),
    "raw_social_posts": to_schema_ddl(SOCIAL_POSTS.raw_types),
    "user_actions": to_schema_ddl(EXPORT_TYPES["user_actions"]),
    "raw_users": to_schema_ddl(EXPORT_TYPES["users"]),
    "raw_products": to_schema_ddl(EXPORT_TYPES["products"]),
    "topic_messages": "topic string, partition_id bigint, msg_offset bigint, sent_at timestamp, value string",
    "landing_files": "path string, modified_at timestamp, content string",
    "raw_zone_files": "path string, content string",
}


@dataclass(frozen=True)
class Snapshot:
    folder: LakePath

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            (self.folder / f"{name}.parquet").literal
        )

    def raw(self, dataset: str) -> DataFrame:
        """Return the raw input for a cleansed dataset."""
        return self.table(dataset if dataset in SCHEMAS else f"raw_{dataset}")

    def raw_by_day(self, feed: Feed) -> DataFrame:
        """Return a feed's raw records with the ``dt`` partition column added."""
        return self.raw(feed.topic).withColumn("dt", feed.day(col(feed.day_field)))

    def messages(self) -> DataFrame:
        return self.table("topic_messages")

    def files(self, condition: Column | None = None) -> DataFrame:
        """Return the latest version of each landing file, among the versions that match ``condition`` if given."""
        versions_df = self.table("landing_files")
        if condition is not None:
            versions_df = versions_df.filter(condition)
        latest = F.max(struct("modified_at", "content")).alias("latest")
        return versions_df.groupBy("path").agg(latest).select("path", "latest.*")


def restore_files(files_df: DataFrame, root: LakePath) -> LandingFolder:
    """Write ``(path, content)`` rows as files under ``root`` from the executors. Each file is written atomically."""
    root.make()
    folder = SharedFolder.at(root)

    def write_partition(rows: Iterator) -> None:
        for location, content in rows:
            folder.write(location, [content])

    configure_worker_pythonpath(root.spark)
    files_df.select(
        safe_location(col("path")), col("content").cast("binary")
    ).foreachPartition(write_partition)
    return LandingFolder(root, escaped=True)


def split_into_batches(
    df: DataFrame, order_col: Column, n_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into consecutive, roughly equal batches by numeric ``order_col``. Nulls go in the first batch."""
    probabilities = [i / n_batches for i in range(1, n_batches)]
    bounds = df.select(order_col.alias("order")).approxQuantile(
        "order", probabilities, 0.02 / n_batches
    )
    batch_index = size(
        F.filter(lit(bounds).cast("array<double>"), lambda bound: order_col > bound)
    )
    batched_df = df.withColumn("instalment", batch_index)
    if n_batches > 2:
        # Materialize sorted by batch index so that each batch can be read without scanning the others.
        batched_df = store(
            batched_df.hint("rebalance", "instalment").sortWithinPartitions(
                "instalment"
            ),
            "instalments",
        )
    return [
        batched_df.filter(col("instalment") == i).drop("instalment")
        for i in range(n_batches)
    ]
