"""Cross-feed customer analytics and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    lower,
    posexplode,
)

from zoneflow.functions.values import trusted
from zoneflow.operators import graph
from zoneflow.operators.cleansing import of_known_users
from zoneflow.operators.joins import lookup_join, union_by_name


def build_customer_overview(
    transactions: DataFrame,
    logs: DataFrame,
    posts: DataFrame,
    actions: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Aggregate purchases, response times, posts and actions from the cleansed tables into one row per user.

    The four feeds are unioned and aggregated together, which takes one shuffle instead of three joins.
    """
    feeds = [
        transactions.select("user_id", "total_amount", "date"),
        logs.select("user_id", "response_time"),
        posts.select("user_id", lit(True).alias("post")),
        actions.select("user_id", lit(True).alias("action")),
    ]
    measures = {
        "n_transactions": count("date"),
        "revenue": F.sum("total_amount"),
        "last_purchase": F.max("date"),
        "avg_response_time": avg("response_time"),
        "n_posts": count("post"),
        "n_actions": count("action"),
    }
    activity = (
        of_known_users(union_by_name(feeds))
        .groupBy("user_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        users.selectExpr("id AS user_id", "true AS has_account", "city")
        .transform(of_known_users)
        .join(activity, "user_id", "full")
        .fillna(
            {
                "has_account": False,
                "n_transactions": 0,
                "revenue": 0.0,
                "n_posts": 0,
                "n_actions": 0,
            }
        )
    )


def link_accounts(raw_users: DataFrame) -> DataFrame:
    """Assign one customer ID to all accounts transitively linked by a shared email address or customer number.

    Each account is linked only to the lowest account ID with the same identifier, so the number of
    edges grows linearly rather than quadratically with the number of accounts sharing it.
    """
    accounts = raw_users.filter(isnotnull("id"))
    match_keys = array(lower(trusted(col("email"))), trusted(col("customer_unique_id")))
    account_keys = accounts.select(
        col("id").alias("src"), posexplode(match_keys).alias("kind", "value")
    ).dropna()
    id_bounds = account_keys.groupBy("kind", "value").agg(
        F.min("src").alias("dst"), F.max("src").alias("greatest")
    )
    components = graph.connected_components(
        lookup_join(account_keys, id_bounds.filter("dst < greatest"), ["kind", "value"])
    )
    return (
        accounts.select(col("id").alias("node"))
        .distinct()
        .join(graph.with_component_sizes(components), "node", "left")
        .selectExpr(
            "node AS id",
            "coalesce(component, node) AS customer_id",
            "coalesce(size, 1) AS n_accounts",
        )
    )
