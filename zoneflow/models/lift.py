"""Sales lift estimation for each platform's ad spend.

Daily revenue is regressed on adstocked spend, controlling for weekday and trend. The regression is solved in its dual
form, whose matrices have one row and column per day. Spark aggregates all platforms into a Gram matrix and then
recovers each platform's effect from the dual solution, so the model scales to any number of platforms.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    struct,
    trim,
    unix_date,
    when,
)

from zoneflow.analytics.ads import get_active_periods
from zoneflow.analytics.sales import aggregate_sales_by, correct_high_price_outliers
from zoneflow.operators.periods import sum_periods_by_day
from zoneflow.scratch import store
from zoneflow.session import create_small_dataframe
from zoneflow.workers import map_batches

# Geometric adstock parameters: the maximum lag and the candidate daily carry-over rates.
MAX_LAG_DAYS = 14
CARRY_OVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
# Standard deviation of the zero-mean prior on revenue per unit of spend. Spend tends to be collinear across
# platforms, which leaves their individual effects poorly determined.
PRIOR_STDDEV = 2.0
# Candidate daily variances for random-walk drift in baseline revenue, as fractions of the noise variance.
DRIFTS = (0.0, 0.1, 1.0)
# Days whose residual exceeds this many standard deviations are downweighted.
OUTLIER_THRESHOLD = 3.0

_GRAM_SCHEMA = pa.schema({"cell": pa.int64(), "product": pa.float64()})
_EFFECTS_SCHEMA = pa.schema(
    {
        "platform": pa.string(),
        "spend": pa.float64(),
        "revenue_per_spend": pa.float64(),
        "standard_error": pa.float64(),
    }
)


class _RidgeFit(NamedTuple):
    """Dual solution. For daily spend s, the effect is ``s @ slopes`` and the variance reduction ``s @ learned @ s``."""

    carry_over: float
    slopes: np.ndarray
    learned: np.ndarray


def estimate_sales_lift(ads: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate each platform's incremental revenue per unit of spend, with its standard error.

    All platforms and days are used; outlier days are downweighted according to their residuals. An effect
    ``is_identified`` if its standard error is below half the prior's. Revenue is attributed only if the effect is also
    over two standard errors from zero. The estimate is observational: promotions that coincide with campaigns are
    attributed to the campaigns.
    """
    spark = ads.sparkSession
    revenue = dict(
        aggregate_sales_by(correct_high_price_outliers(transactions), "date")
        .select(unix_date("date"), "revenue")
        .collect()
    )
    days, period_ids = _split_trading_periods(np.array(sorted(revenue), int))
    spend_days = np.unique(days[:, None] - np.arange(MAX_LAG_DAYS + 1))

    calendar = create_small_dataframe(
        spark, enumerate(spend_days.tolist()), "place int, date date"
    )
    ad_periods = get_active_periods(ads).withColumn("platform", lower(trim("platform")))
    spend = (
        sum_periods_by_day(calendar, ad_periods, ["platform"])
        .join(calendar, "date")
        .groupBy("platform")
    )
    spend = store(
        spend.agg(collect_list(struct("place", "amount")).alias("amounts")), "spend"
    )

    gram_entries = (
        map_batches(
            spend, partial(_compute_partial_gram, len(spend_days)), _GRAM_SCHEMA
        )
        .groupBy("cell")
        .sum("product")
    )
    gram = gram_entries.toArrow().sort_by("cell").column(1).to_numpy()
    fit = _fit_bayesian_ridge(
        np.array([revenue[day] for day in days]), days, period_ids, spend_days, gram
    )

    is_identified = coalesce(col("standard_error") < PRIOR_STDDEV / 2, lit(False))
    is_significant = is_identified & (
        F.abs("revenue_per_spend") > 2 * col("standard_error")
    )
    return map_batches(
        spend,
        partial(_estimate_effects, fit, np.isin(spend_days, days)),
        _EFFECTS_SCHEMA,
    ).select(
        "*",
        is_identified.alias("is_identified"),
        when(is_significant, col("spend") * col("revenue_per_spend")).alias(
            "attributed_revenue"
        ),
        lit(fit and fit.carry_over).cast("double").alias("carry_over"),
        lit(len(days)).alias("n_days"),
    )


def _split_trading_periods(days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sales days and their period IDs, starting a new period after each gap longer than ``MAX_LAG_DAYS``.

    Each period gets its own intercept. That fits a single-day period, such as a mistyped date in 1970, exactly,
    so those days carry no information and are dropped.
    """
    period_ids = np.cumsum(np.diff(days, prepend=days[:1]) > MAX_LAG_DAYS)
    is_multi_day = np.bincount(period_ids)[period_ids] > 1
    return days[is_multi_day], period_ids[is_multi_day]


def _daily_spend_matrix(batch: pa.RecordBatch, n_days: int) -> np.ndarray:
    matrix = np.zeros((len(batch), n_days))
    amounts = batch["amounts"]
    matrix[amounts.value_parent_indices(), amounts.flatten().field("place")] = (
        amounts.flatten().field("amount")
    )
    return matrix


def _compute_partial_gram(
    n_days: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield the flattened ``n_days`` by ``n_days`` Gram matrix of spend for each batch of platforms."""
    for spend in (_daily_spend_matrix(batch, n_days) for batch in batches):
        yield pa.table(
            [np.arange(n_days**2), (spend.T @ spend).ravel()], schema=_GRAM_SCHEMA
        )


def _estimate_effects(
    fit: _RidgeFit | None, is_sales_day: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    for batch in batches:
        spend = _daily_spend_matrix(batch, len(is_sales_day))
        estimates = [pa.nulls(len(batch))] * 2
        if fit:
            variance = PRIOR_STDDEV**2 - (spend @ fit.learned * spend).sum(axis=1)
            estimates = [spend @ fit.slopes, np.sqrt(variance.clip(0))]
        yield pa.table(
            [batch["platform"], spend @ is_sales_day, *estimates],
            schema=_EFFECTS_SCHEMA,
        )


def _fit_bayesian_ridge(
    revenue: np.ndarray,
    days: np.ndarray,
    period_ids: np.ndarray,
    spend_days: np.ndarray,
    gram: np.ndarray,
) -> _RidgeFit | None:
    """Fit a Bayesian ridge with the maximum-likelihood carry-over and drift. Return None if data is insufficient."""
    period_dummies = period_ids[:, None] == np.unique(period_ids)
    controls = np.column_stack(
        [
            np.eye(7)[days % 7],
            period_dummies,
            period_dummies * (days - days[-1:])[:, None],
        ]
    )
    if not len(gram) or len(days) <= controls.shape[1]:
        return None
    # Project out the controls so that only the variation they cannot explain informs the fit.
    null_basis = np.linalg.svd(controls)[0][:, np.linalg.matrix_rank(controls) :]
    adstocks = [
        _adstock_weights(days[:, None] - spend_days, carry_over)
        for carry_over in CARRY_OVERS
    ]
    signal_covs = [
        PRIOR_STDDEV**2 * adstock @ gram.reshape(len(spend_days), -1) @ adstock.T
        for adstock in adstocks
    ]
    random_walk_cov = np.minimum.outer(days, days) - days[0]

    def deviance(covariance: np.ndarray) -> float:
        return np.linalg.slogdet(covariance)[
            1
        ] + revenue @ null_basis @ np.linalg.solve(covariance, revenue @ null_basis)

    # Alternate between estimating each day's noise variance and refitting. Floor the variance for numerical stability.
    min_var = 1e-10 * max(signal_covs[0].max(), 1.0)
    residuals = adjusted_residuals = revenue - np.median(revenue)
    for _ in range(20):
        base_var = max((1.4826 * np.median(np.abs(adjusted_residuals))) ** 2, min_var)
        noise_var = (
            base_var
            * np.clip(residuals**2 / (OUTLIER_THRESHOLD**2 * base_var), 1, 1e4) ** 2
        )
        candidates = (
            (
                index,
                null_basis.T
                @ (signal_cov + drift * base_var * random_walk_cov + np.diag(noise_var))
                @ null_basis,
            )
            for index, signal_cov in enumerate(signal_covs)
            for drift in DRIFTS
        )
        best_index, covariance = min(
            candidates, key=lambda candidate: deviance(candidate[1])
        )
        precision = null_basis @ np.linalg.solve(covariance, null_basis.T)
        # Adjust for leverage: each day influences its own fitted value, so its residual understates its noise.
        residuals = noise_var * (precision @ revenue)
        adjusted_residuals = residuals / np.sqrt(
            (noise_var * precision.diagonal()).clip(1e-9)
        )
    gain = PRIOR_STDDEV**2 * adstocks[best_index].T
    return _RidgeFit(
        CARRY_OVERS[best_index], gain @ precision @ revenue, gain @ precision @ gain.T
    )


def _adstock_weights(lags: np.ndarray, carry_over: float) -> np.ndarray:
    """Return the normalised geometric adstock weight for each lag in days."""
    weights = carry_over ** np.arange(MAX_LAG_DAYS + 1)
    return np.where(
        (lags >= 0) & (lags <= MAX_LAG_DAYS),
        weights.take(lags, mode="clip") / weights.sum(),
        0,
    )
