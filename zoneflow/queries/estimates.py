"""Approximate queries that run directly on the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import estimates
from zoneflow.operators import cleansing
from zoneflow.queries.inputs import new_lake, raw


def approx_active_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users from stored daily sketches."""
    sketch_table = estimates.user_sketch_table(new_lake(spark).root / "user_sketches")
    estimates.upsert_user_sketches(raw(spark, snapshot_dir, "logs"), sketch_table)
    return estimates.estimate_active_users(sketch_table.read())


def approx_user_latency_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the median and p95 response time for every user, regardless of request volume."""
    return estimates.estimate_user_latency_quantiles(raw(spark, snapshot_dir, "logs"))


def approx_frequent_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the most frequent products in raw transactions, without waiting for cleansing."""
    return estimates.find_frequent_products(raw(spark, snapshot_dir, "transactions"))


def approx_audience_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of feeds, such as buyers who also post."""
    return estimates.estimate_audience_overlap(
        {
            "actions": raw(spark, snapshot_dir, "user_actions"),
            "logs": cleansing.prepare_logs(raw(spark, snapshot_dir, "logs")),
            "posts": raw(spark, snapshot_dir, "social_posts"),
            "transactions": cleansing.cast_columns(
                raw(spark, snapshot_dir, "transactions"), {"user_id": "bigint"}
            ),
        }
    )
