"""Hashtag and mention graph queries on social posts."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import social
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, raw

_EDGES = """(
    SELECT DISTINCT * FROM (SELECT user_id AS src, unnest(mentions) AS dst FROM raw_social_posts) WHERE src <> dst)"""


def top_hashtags_per_day(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each day's top 10 hashtags by post count, with their counts from the previous day."""
    return social.top_hashtags_per_day(cleansed(spark, snapshot_dir, "social_posts"))


TOP_HASHTAGS_PER_DAY_SQL = f"""
WITH uses AS (SELECT date, hashtag, count(*) AS n_posts, count(DISTINCT nullif(user_id, -1)) AS n_authors
              FROM (SELECT date, user_id, unnest(hashtags) AS hashtag FROM {sql.posts()}) GROUP BY ALL)
SELECT today.date, today.* EXCLUDE (date), coalesce(uses.n_posts, 0) AS n_posts_day_before
FROM {sql.top_ten("uses", "n_posts", "hashtag", per="date")} AS today
LEFT JOIN uses ON uses.hashtag = today.hashtag AND uses.date = today.date - 1
"""


def mention_influence(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each user's influence by PageRank on the mention graph."""
    return social.compute_mention_pagerank(raw(spark, snapshot_dir, "social_posts"))


def mention_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group users into the connected components of the mention graph."""
    return social.groups(raw(spark, snapshot_dir, "social_posts"))


MENTION_GROUPS_SQL = f"""
WITH RECURSIVE
links AS (SELECT src, dst FROM {_EDGES} UNION SELECT dst, src FROM {_EDGES}),
tied(user_id, root) AS (SELECT src, src FROM links
                        UNION SELECT dst, root FROM tied JOIN links ON src = user_id WHERE root < dst)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(root) AS group_id FROM tied GROUP BY user_id)
"""


def mention_reach(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each user's hop distance in the mention graph from a buyer of the top product."""
    return social.compute_hops_from_top_product_buyers(
        raw(spark, snapshot_dir, "social_posts"),
        cleansed(spark, snapshot_dir, "transactions"),
    )
