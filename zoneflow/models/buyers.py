"""Buyer segmentation and repeat purchase prediction."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from zoneflow.operators.cleansing import of_known_users
from zoneflow.scratch import checkpoint

# Exponential decay half-lives, in days, for a buyer's short-term and long-term activity features.
HALF_LIVES = (7, 28)


def segment(transactions: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster buyers by recency, frequency and revenue (RFM), using k-means on standardised log features."""
    totals = checkpoint(
        transactions.groupBy("user_id").agg(
            F.max("date").alias("last"),
            count("*").alias("n_transactions"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    (latest_date,) = totals.agg(F.max("last")).first()
    buyers = of_known_users(totals).select(
        "user_id",
        datediff(lit(latest_date), "last").alias("recency_days"),
        "n_transactions",
        "revenue",
    )
    features = _log_standardise(buyers, ["recency_days", "n_transactions", "revenue"])
    if not features:
        return buyers.withColumn("segment", lit(0))

    points = buyers.withColumn("point", array(*features))
    model = KMeans(k=k, seed=seed, maxIter=60, tol=0.01).fit(
        points.select(array_to_vector("point").alias("features"))
    )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return points.withColumn("segment", _nearest(centroids)["segment"]).drop("point")


def _log_standardise(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Log-transform the columns and scale them to zero mean and unit variance. Constant columns are dropped."""
    log_cols = [log1p(greatest(column, lit(0))) for column in columns]
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_cols)
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_cols, stats)
        if has_variance
    ]


def _nearest(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared ``distance`` and index (``segment``) of the centroid nearest to ``point``."""
    distances = (
        " + ".join(f"pow(point[{i}] - {x!r}d, 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS segment)"
        for index, distance in enumerate(distances)
    )
    return array_min(array(*map(expr, candidates)))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """If k-means yields fewer than ``k`` clusters, reseed the rest at the points farthest from their centroids."""
    while True:
        clusters = (
            points.select("point", _nearest(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) == k or farthest.distance < 1e-24:
            return centroids
        centroids = [centroids[cluster.segment] for cluster in clusters] + [
            farthest.point
        ]


def repeat_probability(
    transactions: DataFrame, as_of: dt.date, horizon: int = 14
) -> DataFrame:
    """Predict the probability that each buyer seen before ``as_of`` purchases again within ``horizon`` days.

    Trains a logistic regression on features as of ``horizon`` days earlier, so the labels are fully
    observed. Transactions on or after ``as_of`` are excluded.
    """
    daily_purchases = checkpoint(
        of_known_users(transactions)
        .filter(col("date") < as_of)
        .groupBy("user_id", datediff(lit(as_of), "date").alias("age"))
        .count()
    )
    current_features = daily_purchases.groupBy("user_id").agg(
        F.sum("count").alias("n_before"), _buyer_features(col("age"))
    )
    historical_features = (
        daily_purchases.groupBy("user_id")
        .agg(
            F.max("age").alias("known_for"),
            (F.min("age") <= horizon).cast("double").alias("label"),
            _buyer_features(col("age") - horizon),
        )
        .filter(col("known_for") > horizon)
    )
    training_data = checkpoint(historical_features)
    if training_data.isEmpty():
        return current_features.select(
            "user_id", "n_before", lit(0.5).alias("probability")
        )
    estimator = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("habits"))
    )
    log_odds = sum(
        col("habits")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return current_features.select(
        "user_id",
        "n_before",
        (1 / (1 + exp(-log_odds - model.intercept))).alias("probability"),
    )


def _buyer_features(age: Column) -> Column:
    """Aggregate a buyer's purchase days into recency and time-decayed activity features. Ages below 1 are ignored."""
    past_age = when(age >= 1, age)
    activity = [F.sum(F.pow(0.5, past_age / half_life)) for half_life in HALF_LIVES]
    return array(*map(log1p, [F.min(past_age), *activity])).alias("habits")
