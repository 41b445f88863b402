"""Server latency analytics. Uses raw logs because cleansing would deduplicate requests with equal response times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from zoneflow.functions import log_lines
from zoneflow.functions.times import time_bucket
from zoneflow.functions.values import pushdown_barrier, null_if_empty
from zoneflow.operators import quantiles, timelines
from zoneflow.operators.cleansing import of_known_users
from zoneflow.scratch import checkpoint

HOUR_SECONDS = 3600


def parse_timed_requests(raw_logs: DataFrame) -> DataFrame:
    """Parse log lines into ``(content, request_at, response_time)``, dropping rows with any null field."""
    content = col("content")
    times = struct(
        log_lines.parse_request_time(content).alias("request_at"),
        log_lines.response_time(content).alias("response_time"),
    )
    return (
        raw_logs.select("content", pushdown_barrier(times).alias("times"))
        .select("content", "times.*")
        .dropna()
    )


def compute_daily_percentiles(
    raw_logs: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact daily response time percentiles after deduplicating replayed log lines."""
    requests = raw_logs.select(
        null_if_empty(col("date")).alias("date"), "content"
    ).distinct()
    counts = checkpoint(
        requests.groupBy(
            "date", log_lines.response_time(col("content")).alias("value")
        ).count()
    )
    totals = counts.groupBy("date").agg(
        F.sum("count").alias("n_requests"),
        F.sum(when(isnotnull("value"), col("count")).otherwise(0)).alias("n_timed"),
        F.max("value").alias("slowest"),
    )
    ranks = {
        f"p{percentile}": quantiles.nearest_rank(percentile)
        for percentile in percentiles
    }
    daily_percentiles = quantiles.values_at_ranks(
        counts, "date", ranks
    ).withColumnRenamed("date", "day")
    return totals.join(daily_percentiles, equal_null("date", "day"), "left").select(
        "date", "n_requests", "n_timed", *ranks, "slowest"
    )


def flag_slow_hours(
    raw_logs: DataFrame, baseline_hours: int = 24, factor: float = 2
) -> DataFrame:
    """Flag hours whose mean response time exceeds ``factor`` times the mean over the preceding ``baseline_hours``."""
    hourly_totals = (
        parse_timed_requests(raw_logs.select("content").distinct())
        .groupBy(time_bucket(unix_seconds("request_at"), HOUR_SECONDS).alias("hour"))
        .agg(count("*").alias("n"), F.sum("response_time").alias("seconds"))
    )
    # Replicate each hour's totals for that hour and every later hour whose baseline window includes it.
    exploded = hourly_totals.withColumn(
        "later", explode(sequence(lit(0), lit(baseline_hours)))
    )
    is_current_hour = col("later") == 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    excess = F.round(col("avg_response_time") - factor * col("baseline"), 9)
    return (
        exploded.groupBy(
            timestamp_seconds((col("hour") + col("later")) * HOUR_SECONDS).alias(
                "hour_start"
            )
        )
        .agg(
            sum_if("n", is_current_hour).alias("n_requests"),
            (sum_if("seconds", is_current_hour) / sum_if("n", is_current_hour)).alias(
                "avg_response_time"
            ),
            (sum_if("seconds", ~is_current_hour) / sum_if("n", ~is_current_hour)).alias(
                "baseline"
            ),
        )
        .filter(isnotnull("n_requests"))
        .withColumn("is_slow", zeroifnull(excess) > 0)
    )


def join_last_request_before_purchase(
    actions: DataFrame, raw_logs: DataFrame, tolerance: int = 1800
) -> DataFrame:
    """As-of join each purchase to the user's latest request at or before it, within ``tolerance`` seconds."""
    purchases = of_known_users(actions.filter("action = 'purchase'")).select(
        "log_id", "user_id", "acted_at", unix_seconds("acted_at").alias("second")
    )
    requests = parse_timed_requests(raw_logs).select(
        log_lines.user_id(col("content")).alias("user_id"),
        unix_seconds("request_at").alias("second"),
        col("response_time").alias("value"),
    )
    return timelines.asof_join(purchases, requests, tolerance).selectExpr(
        "log_id",
        "user_id",
        "acted_at",
        "timestamp_seconds(latest.second) AS request_at",
        "latest.value AS response_time",
    )
