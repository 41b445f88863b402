"""Ingestion checks for schema drift, late-arriving data and completeness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    size,
    when,
)

from zoneflow.datasets import ADS, TRANSACTIONS
from zoneflow.functions import json_text
from zoneflow.functions.times import as_date, utc_day
from zoneflow.functions.values import pushdown_barrier, present
from zoneflow.operators import messages, records
from zoneflow.sources.landing import LandingFolder


def detect_header_drift(landing: LandingFolder) -> DataFrame:
    """Compare each distinct CSV header with its feed's schema, reporting missing, extra and reordered columns."""
    feeds = (TRANSACTIONS, ADS)
    topic, actual = col("topic"), col("names")
    expected = coalesce(
        *(when(topic == feed.topic, lit(list(feed.raw_types))) for feed in feeds)
    )
    return (
        landing.headers(
            landing.files().filter(topic.isin([feed.topic for feed in feeds]))
        )
        .withColumnRenamed("header", "names")
        .filter(actual.isNotNull())
        .groupBy("topic", array_join(actual, ",").alias("header"))
        .agg(count("*").alias("n_files"), F.min(actual).alias("names"))
        .select(
            "topic",
            "header",
            "n_files",
            array_except(expected, actual).alias("missing_columns"),
            F.filter(actual, lambda name: ~array_contains(expected, name)).alias(
                "extra_columns"
            ),
            (
                array_intersect(actual, expected) != array_intersect(expected, actual)
            ).alias("reordered"),
        )
    )


def reconcile_transactions(
    landing: LandingFolder, raw_transactions: DataFrame
) -> DataFrame:
    """Reconcile row counts per transaction ID between the landing files and the raw zone."""
    transaction_files = landing.files().filter(col("topic") == TRANSACTIONS.topic)
    landing_counts = (
        records.field_values(landing.records(transaction_files), "transaction_id")
        .withColumn("transaction_id", present(col("transaction_id")))
        .dropna()
        .groupBy("transaction_id")
        .agg(count("*").alias("n_in_files"), F.min("path").alias("first_path"))
    )
    raw_counts = raw_transactions.groupBy("transaction_id").agg(
        count("*").alias("n_in_raw")
    )
    status = (
        "CASE WHEN n_in_raw = 0 THEN 'lost' WHEN n_in_raw < n_in_files THEN 'short' "
        "WHEN n_in_raw = n_in_files THEN 'ok' ELSE 'repeated' END AS status"
    )
    return (
        landing_counts.join(raw_counts, "transaction_id", "left")
        .fillna({"n_in_raw": 0})
        .selectExpr("transaction_id", "n_in_files", "n_in_raw", "first_path", status)
    )


def profile_json_fields(raw_messages: DataFrame) -> DataFrame:
    """Count messages by topic, top-level field and JSON type, with the first and last send times."""
    parsed = raw_messages.select(
        "topic",
        "sent_at",
        pushdown_barrier(json_text.parse_entries(col("value"))).alias("all"),
    )
    entries, keys = col("all"), col("all.key")
    last_per_key = F.filter(
        entries,
        lambda e, i: ~array_contains(F.slice(keys, i + 2, size(keys)), e["key"]),
    )
    deduplicated_entries = when(
        size(array_distinct(keys)) == size(keys), entries
    ).otherwise(last_per_key)
    return (
        parsed.select("topic", "sent_at", inline(deduplicated_entries))
        .groupBy(
            "topic",
            col("key").alias("field"),
            json_text.json_type(col("member")).alias("json_type"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def summarize_late_arrivals(raw_messages: DataFrame) -> DataFrame:
    """Count messages by topic and days between event date and send date, with the cumulative share per topic."""
    days_late = datediff(utc_day(col("sent_at")), as_date(col("dt")))
    counts = (
        messages.decode(raw_messages)
        .filter(isnotnull("dt"))
        .groupBy("topic", days_late.alias("days_late"))
        .agg(count("*").alias("n_messages"))
    )
    dated_count = F.sum(when(isnotnull("days_late"), col("n_messages")))
    topic_window = Window.partitionBy("topic")
    cumulative_count = dated_count.over(
        topic_window.orderBy(asc_nulls_first("days_late"))
    )
    return counts.withColumn(
        "cumulative_share", cumulative_count / dated_count.over(topic_window)
    )
