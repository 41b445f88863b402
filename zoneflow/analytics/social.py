"""Hashtag trends and mention graph analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    nullif,
    unix_date,
    zeroifnull,
)

from zoneflow.datasets import UNKNOWN_USER
from zoneflow.operators import graph
from zoneflow.operators.cleansing import of_known_users
from zoneflow.operators.ranking import TOP_K, ranking_order, top
from zoneflow.operators.reports import TOP_PRODUCTS


def top_hashtags_per_day(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` hashtags per day in the cleansed posts, with the previous day's post counts."""
    hashtag_window = Window.partitionBy("hashtag").orderBy(unix_date("date"))
    daily_counts = (
        posts.select("date", explode("hashtags").alias("hashtag"), "user_id")
        .groupBy("date", "hashtag")
        .agg(
            count("*").alias("n_posts"),
            count_distinct(nullif("user_id", lit(UNKNOWN_USER))).alias("n_authors"),
        )
        .withColumn(
            "n_posts_day_before",
            zeroifnull(F.sum("n_posts").over(hashtag_window.rangeBetween(-1, -1))),
        )
    )
    return top(daily_counts, ranking_order("n_posts", "hashtag"), k, per=["date"])


def build_mention_edges(raw_posts: DataFrame) -> DataFrame:
    """Build distinct directed edges from authors to the users they mention, excluding self-mentions."""
    return (
        raw_posts.selectExpr("user_id AS src", "explode(mentions) AS dst")
        .filter("src <> dst")
        .distinct()
    )


def compute_mention_pagerank(raw_posts: DataFrame) -> DataFrame:
    """Compute each user's PageRank and in-degree in the mention graph."""
    return graph.page_rank(build_mention_edges(raw_posts)).toDF(
        "user_id", "n_mentioners", "influence"
    )


def groups(raw_posts: DataFrame) -> DataFrame:
    """Group users by connected component of the mention graph."""
    components = graph.with_component_sizes(
        graph.connected_components(build_mention_edges(raw_posts))
    )
    return components.selectExpr(
        "node AS user_id", "component AS group_id", "size AS group_size"
    )


def compute_hops_from_top_product_buyers(
    raw_posts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each user's mention graph distance, in hops, from the nearest buyer of the most purchased product."""
    top_product_id = (
        TOP_PRODUCTS.rank(transactions.filter(isnotnull("product_id")), k=1)
        .select("product_id")
        .scalar()
    )
    buyers = of_known_users(
        transactions.filter(col("product_id") == top_product_id)
    ).selectExpr("user_id AS node")
    return graph.shortest_distances(buyers, build_mention_edges(raw_posts)).toDF(
        "user_id", "hops", "source_id"
    )
