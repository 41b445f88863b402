"""Sessionization and funnel analytics on the cleansed user actions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    try_divide,
    when,
)

from zoneflow.functions.times import utc_day
from zoneflow.operators import timelines
from zoneflow.operators.cleansing import of_known_users

# Inactivity timeout in seconds. A longer gap ends the session.
SESSION_GAP = 1800


def build_sessions(actions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start and end times and its action and purchase counts."""
    counts = [
        count("*").alias("n_actions"),
        count(_action_time("purchase")).alias("n_purchases"),
    ]
    spans = timelines.activity_spans(of_known_users(actions), gap, *counts)
    return timelines.merge_sessions(
        timelines.assign_session_numbers(spans, gap), "n_actions", "n_purchases"
    )


def build_purchase_funnel(actions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count daily sessions that reach each funnel step in order: product view, add to cart, purchase."""
    spans = timelines.activity_spans(
        of_known_users(actions),
        gap,
        F.min(_action_time("view_product")).alias("viewed"),
        # The set is bounded: at most one entry per second of the span.
        collect_set(_action_time("add_to_cart")).alias("cart_times"),
        F.max(_action_time("purchase")).alias("purchased"),
    )
    first_cart_time = array_min(
        F.filter("cart_times", lambda time: time >= col("first_view"))
    )
    sessions = (
        timelines.assign_session_numbers(spans, gap)
        .withColumn(
            "first_view", F.min("viewed").over(Window.partitionBy("user_id", "session"))
        )
        .groupBy("user_id", "session")
        .agg(
            utc_day(F.min("session_start")).alias("date"),
            F.min("viewed").alias("viewed"),
            F.min(first_cart_time).alias("carted"),
            F.max("purchased").alias("purchased"),
        )
    )
    return (
        sessions.groupBy("date")
        .agg(
            count("*").alias("n_sessions"),
            count("viewed").alias("n_viewed"),
            count("carted").alias("n_carted"),
            count_if(col("purchased") >= col("carted")).alias("n_purchased"),
        )
        .withColumn("conversion", try_divide("n_purchased", "n_viewed"))
    )


def _action_time(action: str) -> Column:
    return when(col("action") == action, col("acted_at"))
