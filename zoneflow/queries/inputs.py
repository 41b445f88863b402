"""Query input helpers for reading snapshot tables and creating temporary lakes to run jobs in."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from zoneflow.plans.cleanse import CLEANERS, RAW_FEEDS
from zoneflow.plans.lake import Lake
from zoneflow.scratch import scratch_folder
from zoneflow.session import run_in_parallel, tune
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.paths import LakePath
from zoneflow.sources.snapshot import Snapshot, split_into_batches, restore_files
from zoneflow.sources.topics import FolderTopics
from zoneflow.streaming.job import StreamJob


def open_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    return Snapshot(LakePath(tune(spark), snapshot_dir))


def raw(spark: SparkSession, snapshot_dir: str, dataset: str) -> DataFrame:
    return open_snapshot(spark, snapshot_dir).raw(dataset)


def cleansed(spark: SparkSession, snapshot_dir: str, dataset: str) -> DataFrame:
    """Cleanse a dataset within the calling query's plan, without writing it to storage."""
    return CLEANERS[dataset](raw(spark, snapshot_dir, dataset))


def messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    return open_snapshot(spark, snapshot_dir).messages()


def new_lake(spark: SparkSession, cleansed_format: str = "parquet") -> Lake:
    return Lake(scratch_folder(spark, "lake").path, cleansed_format)


def lake_with_raw_zone(spark: SparkSession, snapshot_dir: str, *datasets: str) -> Lake:
    """Create a lake and load the given snapshot datasets into its raw zone."""
    snapshot = open_snapshot(spark, snapshot_dir)
    lake = new_lake(spark)
    feeds = [RAW_FEEDS[dataset] for dataset in datasets]
    run_in_parallel(
        spark,
        [
            partial(lake.raw.table(feed).overwrite, snapshot.raw_by_day(feed))
            for feed in feeds
        ],
    )
    return lake


def landing_folder(spark: SparkSession, snapshot_dir: str) -> LandingFolder:
    """Restore the latest version of each landing file from the snapshot to a temporary folder."""
    return restore_files(
        open_snapshot(spark, snapshot_dir).files(),
        scratch_folder(spark, "landing").path,
    )


def midnight(day: str) -> Column:
    """Return a timestamp column for midnight UTC on the given date."""
    return lit(f"{day} 00:00:00Z").cast("timestamp")


def replay_messages(
    job: StreamJob, messages_df: DataFrame, broker: FolderTopics, n_batches: int = 2
) -> None:
    """Replay archived messages to a streaming job in batches, oldest first, restarting it between batches."""
    if job.topics:
        messages_df = messages_df.filter(col("topic").isin(*job.topics))
    for batch_df in split_into_batches(messages_df, unix_seconds("sent_at"), n_batches):
        broker.restore(batch_df)
        job.follow(broker).awaitTermination()
