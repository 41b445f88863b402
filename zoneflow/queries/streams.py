"""Streaming queries. Each replays its full input in batches and restarts the stream between batches."""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_seconds

from zoneflow.functions.times import as_timestamp
from zoneflow.operators.joins import union_by_name
from zoneflow.queries import sql
from zoneflow.queries.inputs import messages, new_lake, raw, replay_messages
from zoneflow.sources.snapshot import split_into_batches
from zoneflow.sources.topics import file_stream
from zoneflow.streaming.ingest import ReplayDeduplicator
from zoneflow.streaming.latency import LiveLatencyWindows, LiveUserResponseTimes
from zoneflow.streaming.survivors import (
    LiveAdsPerformance,
    LiveHashtagCounts,
    LiveTopProducts,
    LiveTransactions,
)
from zoneflow.streaming.visits import LivePurchaseMatches, LiveSessions


def _run_stream_job(
    spark: SparkSession, snapshot_dir: str, job_type: type
) -> DataFrame:
    lake = new_lake(spark)
    job = job_type(lake.stream_folder("live"))
    replay_messages(job, messages(spark, snapshot_dir), lake.topics)
    return job.result()


def _from_files(
    spark: SparkSession, snapshot_dir: str, job_type: type, **time_columns: str
) -> DataFrame:
    """Run a streaming job on Parquet file sources, feeding each dataset in event-time order."""
    lake = new_lake(spark)
    job = job_type(lake.stream_folder("live"))
    dataset_batches = [
        split_into_batches(
            raw(spark, snapshot_dir, dataset), unix_seconds(as_timestamp(col(column)))
        )
        for dataset, column in time_columns.items()
    ]
    input_dirs = [lake.root / dataset for dataset in time_columns]
    for batch_dfs in zip(*dataset_batches):
        for df, input_dir in zip(batch_dfs, input_dirs):
            df.write.mode("append").parquet(str(input_dir))
        sources = [
            file_stream(spark, df.schema).parquet(input_dir.literal)
            for df, input_dir in zip(batch_dfs, input_dirs)
        ]
        job.start(*sources).awaitTermination()
    return job.result()


def stream_cleanse_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally cleanse transactions read directly from the topic."""
    return _run_stream_job(spark, snapshot_dir, LiveTransactions)


STREAM_CLEANSE_TRANSACTIONS_SQL = (
    f"SELECT * FROM {sql.transactions(sql.landed_records('transactions'))}"
)


def stream_top_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 10 products by transaction count, as last published by the streaming job."""
    return _run_stream_job(spark, snapshot_dir, LiveTopProducts)


STREAM_TOP_PRODUCTS_SQL = f"SELECT * FROM {sql.ranking('top-products', sql.transactions(sql.landed_records('transactions')))}"


def stream_ads_performance(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 10 ad names by mean click-through rate, as last published by the streaming job."""
    return _run_stream_job(spark, snapshot_dir, LiveAdsPerformance)


STREAM_ADS_PERFORMANCE_SQL = f"SELECT * FROM {sql.ranking('ads-performance', sql.cleansed_ads(sql.landed_records('ads')))}"


def stream_user_response_times(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Maintain each user's mean response time as log messages arrive."""
    return _run_stream_job(spark, snapshot_dir, LiveUserResponseTimes)


STREAM_USER_RESPONSE_TIMES_SQL = f"""
SELECT user_id, count(response_time) AS n_timed, avg(response_time) AS avg_response_time
FROM {sql.logs(sql.landed_records("logs"))} GROUP BY user_id
"""


def stream_latency_windows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate request counts and response times over one-hour windows sliding every 15 minutes."""
    return _run_stream_job(spark, snapshot_dir, LiveLatencyWindows)


STREAM_LATENCY_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, request_at) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_requests,
       avg(response_time) AS avg_response_time, max(response_time) AS max_response_time
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {sql.timed_requests(sql.landed_records("logs"))})
GROUP BY window_start
"""


def stream_hashtag_counts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Maintain post counts per day and hashtag as new and edited posts arrive."""
    return _run_stream_job(spark, snapshot_dir, LiveHashtagCounts)


STREAM_HASHTAG_COUNTS_SQL = f"""
SELECT date, hashtag, count(*) AS n_posts
FROM (SELECT date, unnest(hashtags) AS hashtag FROM {sql.posts(sql.landed_records("social_posts"))}) GROUP BY ALL
"""


def stream_user_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sessionize user actions, extending and merging sessions as new actions arrive."""
    return _from_files(spark, snapshot_dir, LiveSessions, user_actions="timestamp")


_TIMED_ACTIONS = f"""(
    SELECT DISTINCT *, {sql.parse_timestamp('"timestamp"')} AS acted_at FROM user_actions WHERE acted_at IS NOT NULL)"""
STREAM_USER_SESSIONS_SQL = f"""
SELECT user_id, min(acted_at) AS session_start, max(acted_at) AS session_end, count(*) AS n_actions
FROM {sql.sessions(_TIMED_ACTIONS)} GROUP BY user_id, session
"""


def stream_match_purchases(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Match each purchase action to the user's transactions in the next 10 minutes, across two streams."""
    return _from_files(
        spark,
        snapshot_dir,
        LivePurchaseMatches,
        user_actions="timestamp",
        transactions="date",
    )


STREAM_MATCH_PURCHASES_SQL = f"""
SELECT user_id, acted_at AS purchased_at, count(DISTINCT id) AS n_transactions, min(booked_at) AS first_booked_at
FROM {_TIMED_ACTIONS}
LEFT JOIN (SELECT {sql.parse_integer("user_id")} AS buyer, {sql.parse_timestamp("date")} AS booked_at, {sql.text("transaction_id")} AS id
           FROM raw_transactions WHERE id IS NOT NULL)
ON buyer = user_id AND booked_at BETWEEN acted_at AND acted_at + INTERVAL 10 MINUTE
WHERE action = 'purchase' AND user_id <> -1 GROUP BY ALL
"""


def stream_drop_recent_replays(
    spark: SparkSession, snapshot_dir: str, batch_messages: int = 50_000_000
) -> DataFrame:
    """Count each message's occurrences before and after deduplicating recent replays."""
    lake = new_lake(spark)
    messages_df = messages(spark, snapshot_dir)
    job = ReplayDeduplicator(lake.stream_folder("filter"), by_sent_at=True)
    # Files within a replay batch are unordered, so they must be processed in a single micro-batch.
    n_batches = 2 + messages_df.count() // batch_messages
    replay_messages(
        job, messages_df, replace(lake.topics, batch_bytes=sys.maxsize), n_batches
    )
    deduplicated_df = job.result().selectExpr("topic", "value", "1 AS passed")
    received_df = messages_df.selectExpr("topic", "value", "1 AS received").dropna()
    return (
        union_by_name([received_df, deduplicated_df])
        .groupBy("topic", "value")
        .agg(count("received").alias("n_received"), count("passed").alias("n_passed"))
    )
