"""Queries that read landing files and publish them to topics."""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    substring_index,
    unix_micros,
    unix_seconds,
)

from zoneflow.datasets import ADS, EXPORT_TYPES, FEEDS, LOGS, SOCIAL_POSTS, Feed
from zoneflow.operators import records, routing
from zoneflow.operators.messages import decode_fields, with_record_id
from zoneflow.plans import publish
from zoneflow.plans.lake import Lake
from zoneflow.queries import sql
from zoneflow.queries.inputs import landing_folder, midnight, new_lake, open_snapshot
from zoneflow.sources.landing import LandingFolder
from zoneflow.sources.snapshot import split_into_batches, restore_files
from zoneflow.streaming.ingest import Watcher


def route_landing_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each landing file's target topic and routing status without reading its contents."""
    files_by_path = (
        open_snapshot(spark, snapshot_dir).table("landing_files").groupBy("path")
    )
    return routing.routing_plan(files_by_path.agg(count("*").alias("n_versions")))


ROUTE_LANDING_FILES_SQL = f"""
SELECT *, CASE WHEN format IS NULL THEN 'ignored' WHEN topic IS NULL THEN 'unrouted' ELSE 'routed' END AS status,
       topic IS NOT NULL AND NOT contains(path, '/') AS in_backfill
FROM {sql.routed_files("(SELECT path, count(*) AS n_versions FROM landing_files GROUP BY path)")}
"""


def _read_feed_records(
    spark: SparkSession, snapshot_dir: str, feed: Feed, file_format: str
) -> DataFrame:
    landing = landing_folder(spark, snapshot_dir)
    feed_files_df = landing.files().filter(
        (col("topic") == feed.topic) & (col("format") == file_format)
    )
    return publish.read_and_publish_rejects(
        landing, feed_files_df, new_lake(spark).topics
    )


def read_ad_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read all ad CSV exports into one DataFrame, handling differences in headers, quoting and line endings."""
    return records.csv_rows(
        _read_feed_records(spark, snapshot_dir, ADS, "csv"), ADS.raw_types
    )


READ_AD_FILES_SQL = f"""
SELECT path, {sql.csv_fields(sql.AD_COLUMNS)} FROM {sql.file_records()} WHERE topic = 'ads' AND format = 'csv'
"""


def read_post_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read all post JSON exports into one DataFrame. Files that are not a single valid array yield no rows."""
    return records.json_rows(
        _read_feed_records(spark, snapshot_dir, SOCIAL_POSTS, "json"),
        SOCIAL_POSTS.raw_types,
    )


READ_POST_FILES_SQL = f"""
SELECT path, {sql.POST_FIELDS} FROM {sql.file_records()} WHERE topic = 'social_posts' AND format = 'json'
"""


def read_log_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse each line of the server log files into its date token and content."""
    return records.log_rows(_read_feed_records(spark, snapshot_dir, LOGS, "txt"))


READ_LOG_FILES_SQL = f"""
SELECT path, {sql.field("date")} AS date, {sql.field("content")} AS content
FROM {sql.file_records()} WHERE topic = 'logs' AND format = 'txt'
"""


def _read_published_messages(lake: Lake) -> DataFrame:
    return with_record_id(lake.topics.read([feed.topic for feed in FEEDS]))


def publish_landing_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the startup backfill on top-level landing files and return the published messages."""
    lake = new_lake(spark)
    publish.backfill(landing_folder(spark, snapshot_dir), lake.topics)
    return _read_published_messages(lake).select("path", "topic", "record_id", "value")


def publish_landing_stream(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Watch the landing folder recursively for new files, across a restart, and return the published messages."""
    lake = new_lake(spark)
    for batch_df in split_into_batches(
        open_snapshot(spark, snapshot_dir).files(), unix_seconds("modified_at")
    ):
        landing = restore_files(batch_df, lake.root / "landing")
        Watcher(landing, lake.topics, lake.manifest).start().awaitTermination()
    return _read_published_messages(lake).select("path", "topic", "record_id")


PUBLISH_LANDING_STREAM_SQL = f"""
SELECT path, topic, {sql.RECORD_ID} AS record_id FROM {sql.file_records()} WHERE topic IS NOT NULL
"""


def rejected_landing_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the entire landing folder and return the dead-letter records.

    These cover unrouted, empty and unreadable files, and rows with too many fields.
    """
    lake = new_lake(spark)
    landing = landing_folder(spark, snapshot_dir)
    publish.publish(landing, landing.files(), lake.topics)
    return publish.read_dead_letters(lake.topics)


REJECTED_LANDING_RECORDS_SQL = f"""
SELECT path, position, line AS text, 'too_many_fields' AS reason
FROM {sql.csv_records(sql.LATEST_FILES)} WHERE topic IS NOT NULL AND len(cells) > len(names)
UNION ALL
SELECT path, 0, NULL, CASE WHEN topic IS NULL THEN 'unrouted' WHEN format = 'json' THEN 'unreadable' ELSE 'empty' END
FROM {sql.LATEST_FILES}
WHERE format IS NOT NULL AND (topic IS NULL OR content = '')
   OR format = 'json' AND {sql.json_of_type("content", "ARRAY")} IS NULL
"""


def publish_to_named_topic(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the unrouted user action exports to a dedicated topic and return the decoded messages."""
    lake, topic = new_lake(spark), "user_actions"
    paths_df = open_snapshot(spark, snapshot_dir).table("landing_files").select("path")
    export_paths_df = paths_df.filter(substring_index("path", "/", -1) == "logs.csv")
    publish.publish_files(
        landing_folder(spark, snapshot_dir), export_paths_df, lake.topics, topic
    )
    published_df = lake.topics.read([topic]).select("path", "topic", "value")
    return decode_fields(published_df, dict.fromkeys(EXPORT_TYPES[topic], "string"))


PUBLISH_TO_NAMED_TOPIC_SQL = f"""
SELECT path, 'user_actions' AS topic, {sql.csv_fields(["log_id", "user_id", "action", "timestamp"])}
FROM {sql.file_records()} WHERE split_part(path, '/', -1) = 'logs.csv'
"""


def _period_number(days: Sequence[str]) -> Column:
    """Return the 1-based index of the period containing `modified_at`, using `days` as period boundaries."""
    return sum(
        ((col("modified_at") >= midnight(day)).cast("int") for day in days), lit(1)
    )


def replay_changed_files(
    spark: SparkSession,
    snapshot_dir: str,
    scan_days: tuple[str, ...] = ("2024-02-20", "2024-03-15"),
) -> DataFrame:
    """Return the file versions published by scanning the folder on each of `scan_days` and once more at the end."""
    lake = new_lake(spark)
    snapshot = open_snapshot(spark, snapshot_dir)
    first_visible_scan = _period_number(scan_days)
    for scan in range(1, len(scan_days) + 2):
        landing = restore_files(
            snapshot.files(first_visible_scan == scan), lake.root / "landing"
        )
        publish.publish_changes(landing, lake.topics, lake.manifest, scan)

    # The manifest records the restore time, so take each version's original modification time from the snapshot.
    grouped_versions = snapshot.table("landing_files").groupBy(
        "path", first_visible_scan.alias("scan")
    )
    is_replay = col("scan") > F.min("scan").over(Window.partitionBy("path"))
    return (
        lake.manifest.read()
        .filter("topic IS NOT NULL")
        .drop("modified_at")
        .join(
            grouped_versions.agg(F.max("modified_at").alias("modified_at")),
            ["path", "scan"],
            "left",
        )
        .select(
            "path",
            "scan",
            "modified_at",
            "topic",
            "n_messages",
            is_replay.alias("is_replay"),
        )
    )


_SCANNED_VERSIONS = sql.last_versions_before("2024-02-20", "2024-03-15")
REPLAY_CHANGED_FILES_SQL = f"""
SELECT path, scan, {sql.utc("modified_at")} AS modified_at, topic, coalesce(n, 0) AS n_messages,
       row_number() OVER (PARTITION BY path ORDER BY scan) > 1 AS is_replay
FROM {_SCANNED_VERSIONS}
LEFT JOIN (SELECT path, modified_at, count(*) AS n FROM {sql.file_records(_SCANNED_VERSIONS)} GROUP BY ALL)
USING (path, modified_at)
WHERE topic IS NOT NULL
"""


def watch_landing_with_edits(
    spark: SparkSession,
    snapshot_dir: str,
    days: tuple[str, str, str] = ("2024-02-20", "2024-03-05", "2024-03-20"),
) -> DataFrame:
    """Return the messages published as a watched folder changes, with one batch scan while the watcher is stopped."""
    lake = new_lake(spark)
    snapshot = open_snapshot(spark, snapshot_dir)
    period_starts_us = []

    def restore_next_period() -> LandingFolder:
        period_starts_us.append(time.time_ns() // 1000)
        return restore_files(
            snapshot.files(_period_number(days) == len(period_starts_us)),
            lake.root / "landing",
        )

    with Watcher(restore_next_period(), lake.topics, lake.manifest).running(
        "1 second"
    ) as watcher:
        watcher.catch_up()
        restore_next_period()
        watcher.catch_up()
    landing = restore_next_period()
    publish.publish_changes(landing, lake.topics, lake.manifest)
    with Watcher(landing, lake.topics, lake.manifest).running("1 second") as watcher:
        watcher.catch_up()
        restore_next_period()
        watcher.catch_up()
    period = sum(
        (unix_micros("sent_at") >= start_us).cast("int")
        for start_us in period_starts_us
    )
    return _read_published_messages(lake).select(
        "path", period.alias("state"), "topic", "record_id"
    )


_WATCHED_VERSIONS = sql.last_versions_before("2024-02-20", "2024-03-05", "2024-03-20")
WATCH_LANDING_WITH_EDITS_SQL = f"""
SELECT path, scan AS state, topic, {sql.RECORD_ID} AS record_id
FROM {sql.file_records(_WATCHED_VERSIONS)} JOIN {_WATCHED_VERSIONS} USING (path, modified_at, topic)
"""
