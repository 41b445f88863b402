"""Approximate analytics on the raw zone, using bounded-size summaries to avoid shuffling every row."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
)

from zoneflow.functions.times import as_date
from zoneflow.functions.values import as_integer, pushdown_barrier
from zoneflow.operators.cleansing import of_known_users, prepare_logs
from zoneflow.operators.joins import union_by_name
from zoneflow.session import cached
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Table

# Sketches with 2**15 buckets have a standard error of about 0.6 percent.
SKETCH_BITS = 15
# A large scan produces one sketch per task. They are merged in groups of this size before the final merge.
TASKS_PER_MERGE = 512
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def user_sketch_table(path: LakePath) -> Table:
    """Return the table of daily HyperLogLog user sketches, partitioned by month."""
    return Table(path, "date date, users binary, month date", "month")


def upsert_user_sketches(raw_logs: DataFrame, table: Table) -> None:
    """Merge user IDs from log lines into the stored daily sketches. Reprocessing a line is idempotent."""
    requests = of_known_users(prepare_logs(raw_logs))
    daily_sketches = (
        requests.groupBy("date", _merge_group())
        .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .select(as_date(col("date")).alias("date"), "users")
        .dropna()
        .withColumn("month", trunc("date", "month"))
    )
    with cached(daily_sketches):
        table.update(
            table.partitions_of(daily_sketches),
            lambda existing: existing.union(daily_sketches)
            .groupBy("date", "month")
            .agg(hll_union_agg("users").alias("users")),
        )


def estimate_active_users(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users from daily sketches over rolling windows ending on each date."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("date", age).alias("date"))
        .agg(F.min(age).alias("youngest"), *estimates)
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_user_latency_quantiles(raw_logs: DataFrame) -> DataFrame:
    """Estimate each user's median and 95th-percentile response time across all their log lines."""
    return (
        prepare_logs(raw_logs)
        .groupBy("user_id")
        .agg(
            count("response_time").alias("n_requests"),
            percentile_approx("response_time", [0.5, 0.95], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter("n_requests > 0")
        .selectExpr(
            "user_id", "n_requests", "quantiles[0] AS p50", "quantiles[1] AS p95"
        )
    )


def find_frequent_products(
    raw_transactions: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find products in at least ``min_share`` of the raw rows with a valid product ID, including duplicates.

    Each task's partial counts are bounded by the catalogue size, so exact counting costs no more than
    a sketch. IDs are parsed after aggregation, once per distinct raw value.
    """
    counts = (
        raw_transactions.groupBy("product_id")
        .count()
        .withColumn("product_id", pushdown_barrier(as_integer(col("product_id"))))
        .dropna()
        .groupBy("product_id")
        .agg(F.sum("count").alias("n_estimate"))
    )
    total = counts.agg(F.sum("n_estimate")).scalar()
    return counts.withColumn("n_total", total).filter(
        col("n_estimate") >= col("n_total") * min_share
    )


def estimate_audience_overlap(audiences: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the number of ``user_id`` values shared by each pair of feeds, using one theta sketch per feed."""
    feeds = sorted(audiences)
    feed_users = union_by_name(
        audiences[feed].select(lit(feed).alias("feed"), "user_id") for feed in feeds
    )
    sketches = (
        of_known_users(feed_users)
        .groupBy("feed", _merge_group())
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
        .selectExpr(
            *(
                f"theta_union_agg(if(feed = '{f}', sketch, NULL), {SKETCH_BITS}) AS `{f}`"
                for f in feeds
            )
        )
    )

    def estimate_overlap(a: str, b: str) -> Column:
        size_a = theta_sketch_estimate(a)
        size_b = theta_sketch_estimate(b)
        intersection_size = least(
            theta_sketch_estimate(theta_intersection(a, b)), size_a, size_b
        )
        return struct(lit(a), lit(b), size_a, size_b, intersection_size)

    pairs = array(*(estimate_overlap(a, b) for a, b in combinations(feeds, 2)))
    return sketches.select(inline(pairs)).toDF(
        "feed_a", "feed_b", "users_a", "users_b", "users_both"
    )


def _merge_group() -> Column:
    return floor(spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
