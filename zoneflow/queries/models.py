"""Machine learning queries, including backtests against actuals after the training cutoff."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnotnull, lit, zeroifnull

from zoneflow.models import advertising, buyers, demand, lift, recommendations, text
from zoneflow.operators.cleansing import AD_KEY
from zoneflow.queries.inputs import cleansed, raw
from zoneflow.scratch import checkpoint


def recommend_products(
    spark: SparkSession, snapshot_dir: str, as_of: dt.date = dt.date(2024, 3, 25)
) -> DataFrame:
    """Recommend the top ten products for each buyer, training on purchases before `as_of`."""
    return recommendations.recommend(
        cleansed(spark, snapshot_dir, "transactions").filter(col("date") < as_of)
    )


def segment_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return buyers.segment(cleansed(spark, snapshot_dir, "transactions"))


def predict_repeat_purchase(
    spark: SparkSession,
    snapshot_dir: str,
    as_of: dt.date = dt.date(2024, 3, 25),
    horizon: int = 14,
) -> DataFrame:
    """Return each buyer's probability of a repeat purchase within `horizon` days, with the actual outcome."""
    transactions_df = checkpoint(
        cleansed(spark, snapshot_dir, "transactions").select("user_id", "date")
    )
    holdout_df = transactions_df.filter(
        datediff("date", lit(as_of)).between(0, horizon - 1)
    )
    return (
        buyers.repeat_probability(transactions_df, as_of, horizon)
        .join(holdout_df.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            "n_before",
            isnotnull("count").alias("bought_again"),
            "probability",
        )
    )


def predict_ad_conversions(
    spark: SparkSession, snapshot_dir: str, as_of: dt.date = dt.date(2024, 3, 11)
) -> DataFrame:
    """Predict conversions for ads starting on or after `as_of`, training on earlier ads."""
    # Zeros may be imputed nulls, so exclude those ads from both the training and test sets.
    ads_df = cleansed(spark, snapshot_dir, "ads").filter(
        "budget > 0 AND conversions > 0"
    )
    is_train = col("start_date") < as_of
    predictions_df = advertising.predict_conversions(
        ads_df.filter(is_train), ads_df.filter(~is_train)
    )
    return predictions_df.select(*AD_KEY, "conversions", "predicted_conversions")


def forecast_product_demand(
    spark: SparkSession, snapshot_dir: str, start: dt.date = dt.date(2024, 4, 1)
) -> DataFrame:
    """Return forecast and actual daily transaction counts per product for the week beginning on `start`."""
    sales_df = checkpoint(
        cleansed(spark, snapshot_dir, "transactions").select("product_id", "date")
    )
    actuals_df = (
        sales_df.filter(col("date") >= start).groupBy("product_id", "date").count()
    )
    return (
        demand.forecast(sales_df, start)
        .join(actuals_df, ["product_id", "date"], "left")
        .select("product_id", "date", zeroifnull("count").alias("actual"), "forecast")
    )


def discover_post_topics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fit a topic model on the text of all social posts and assign a topic to each."""
    return text.assign_post_topics(cleansed(spark, snapshot_dir, "social_posts"))


def discover_log_templates(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Extract recurring server log templates to identify formats that cleansing cannot parse."""
    return text.extract_log_templates(raw(spark, snapshot_dir, "logs"))


def estimate_ad_sales_lift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate revenue lift from each platform's ad spend, accounting for lagged effects and weekly seasonality."""
    return lift.estimate_sales_lift(
        cleansed(spark, snapshot_dir, "ads"),
        cleansed(spark, snapshot_dir, "transactions"),
    )
