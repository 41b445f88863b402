"""Short-term demand forecasting per product."""

import datetime as dt
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, isnotnull, lit, posexplode

from zoneflow.scratch import checkpoint

# Exponential decay half-life, in days, for weighting historical sales.
HALF_LIFE = 21


def forecast(transactions: DataFrame, start: dt.date, horizon: int = 7) -> DataFrame:
    """Forecast daily transactions for every product sold before ``start``, as ``(product_id, date, forecast)``.

    Most products sell too rarely to estimate their own weekly seasonality, so it is estimated from total sales
    and scaled by each product's sales share. The full history is used, with recent days weighted more heavily.
    """
    age = datediff(lit(start), "date")
    history = transactions.filter(isnotnull("product_id") & (age > 0))
    sales = checkpoint(history.groupBy("product_id", age.alias("age")).count())

    totals_by_age = dict(sales.groupBy("age").sum("count").collect()) or {1: 1}
    min_age = min(totals_by_age)
    seasonality = _weekly_seasonality(totals_by_age)
    weighted_total = sum(
        total * _decay_weight(age - min_age) for age, total in totals_by_age.items()
    )
    return (
        sales.groupBy("product_id")
        .agg(
            (
                F.sum(col("count") * _decay_weight(col("age") - min_age))
                / weighted_total
            ).alias("share")
        )
        .select(
            "*",
            posexplode(
                lit([seasonality[day_offset % 7] for day_offset in range(horizon)])
            ).alias("ahead", "usual"),
        )
        .select(
            "product_id",
            date_add(lit(start), "ahead").alias("date"),
            (col("share") * col("usual")).alias("forecast"),
        )
    )


def _decay_weight[T](age: T) -> T:
    return 0.5 ** (age / HALF_LIFE)


def _weekly_seasonality(totals_by_age: Mapping[int, int]) -> list[float]:
    """Return baseline sales per weekday, starting at the first forecast day. Weighted medians ignore one-off spikes.

    Days without sales count as zero. Whole weeks without sales are excluded, as the shop is assumed to be closed.
    """
    ages = [
        7 * week + day
        for week in {(age - 1) // 7 for age in totals_by_age}
        for day in range(1, 8)
    ]
    seasonality, min_age = [], min(ages)
    for day_offset in range(7):
        totals = sorted(
            (totals_by_age.get(age, 0), _decay_weight(age - min_age))
            for age in ages
            if -age % 7 == day_offset
        )
        cum_weights = list(accumulate(weight for _, weight in totals))
        # Add-one smoothing avoids a zero forecast for a weekday with no sales history.
        seasonality.append(
            1.0
            + next(
                total
                for (total, _), cum_weight in zip(totals, cum_weights)
                if 2 * cum_weight >= cum_weights[-1]
            )
        )
    return seasonality
