"""Check that each model meets its quality target relative to a naive baseline on the sample snapshot."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from zoneflow.queries import models
from zoneflow.queries.inputs import cleansed


@pytest.fixture(scope="module")
def sales(spark, sample_dir) -> pd.DataFrame:
    sales_df = (
        cleansed(spark, sample_dir, "transactions")
        .select("user_id", "product_id", "date")
        .dropna()
    )
    return sales_df.toArrow().to_pandas()


@pytest.fixture
def result_of(spark, sample_dir):
    return lambda query: query(spark, sample_dir).toArrow().to_pandas()


def test_recommendations_outperform_popularity_baseline(result_of, sales):
    is_known_user = sales.user_id != -1
    is_train = sales.date < dt.date(2024, 3, 25)
    train = sales[is_known_user & is_train]
    test = sales[is_known_user & ~is_train]
    train_items, test_items = (
        split.groupby("user_id").product_id.agg(set) for split in (train, test)
    )
    best_sellers = (
        train.groupby("product_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recommended = (
        result_of(models.recommend_products).groupby("user_id").product_id.agg(set)
    )
    assert recommended.map(len).to_dict() == dict.fromkeys(train_items.index, 10)

    eval_users = test_items.index.intersection(train_items.index)
    baseline = {
        user: [product for product in best_sellers if product not in train_items[user]][
            :10
        ]
        for user in eval_users
    }
    hits, baseline_hits = (
        sum(not test_items[user].isdisjoint(recs[user]) for user in eval_users)
        for recs in (recommended, baseline)
    )
    assert hits >= 1.15 * baseline_hits


def test_segments_have_low_within_cluster_variance(result_of):
    buyers = result_of(models.segment_customers)
    features = np.log1p(
        buyers[["recency_days", "n_transactions", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.35 * (features**2).to_numpy().sum()


def test_repeat_purchase_model_meets_auc_and_calibration_targets(result_of):
    buyers = result_of(models.predict_repeat_purchase)
    positives, negatives = (
        buyers.probability[buyers.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.78
    assert buyers.probability.mean() == pytest.approx(
        buyers.bought_again.mean(), abs=0.12
    )


def test_ad_conversion_model_outperforms_mean_baseline(spark, sample_dir, result_of):
    train_df = cleansed(spark, sample_dir, "ads").filter(
        "budget > 0 AND conversions > 0 AND start_date < '2024-03-11'"
    )
    (train_mean,) = train_df.selectExpr("avg(conversions)").first()
    predictions = result_of(models.predict_ad_conversions)
    mae = (predictions.conversions - predictions.predicted_conversions).abs().mean()
    assert mae <= 0.75 * (predictions.conversions - train_mean).abs().mean()


def test_forecast_outperforms_seasonal_naive_baseline(result_of, sales):
    forecasts = result_of(models.forecast_product_demand)
    daily_sales = sales.groupby(["product_id", "date"]).size().to_dict()
    baseline = [
        daily_sales.get((row.product_id, row.date - dt.timedelta(7)), 0)
        for row in forecasts.itertuples()
    ]
    assert ((forecasts.actual - forecasts.forecast) ** 2).sum() < (
        (forecasts.actual - baseline) ** 2
    ).sum()
