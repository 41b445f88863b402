"""Ad conversion prediction from features known before launch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    lower,
    trim,
    zeroifnull,
)

from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import checkpoint

FACTORS = ("objective", "platform")
# Shrinkage strength: the observed effect of a platform or objective with this many ads is halved.
PRIOR_ADS = 5


def predict_conversions(completed_ads: DataFrame, planned_ads: DataFrame) -> DataFrame:
    """Add ``predicted_conversions`` to planned ads, training on completed ads with a budget and conversions.

    Conversions are modelled as the product of the budget, a base rate, an objective multiplier and a platform
    multiplier. Unseen objectives and platforms get a multiplier of 1. Without training data, predictions are null.
    """
    level_cols = {f"{factor}_level": lower(trim(factor)) for factor in FACTORS}
    group_stats = checkpoint(
        completed_ads.withColumns(level_cols)
        .groupBy(*level_cols)
        .agg(
            count("*").alias("n"),
            avg(log("conversions") - log("budget")).alias("log_rate"),
        )
    )
    (base_log_rate,) = group_stats.selectExpr("sum(n * log_rate) / sum(n)").first()
    group_stats = group_stats.withColumn("fitted", lit(base_log_rate).cast("double"))
    scored = planned_ads.withColumns(
        {**level_cols, "fitted": lit(base_log_rate).cast("double")}
    )

    for level_col in level_cols:
        effects = group_stats.groupBy(level_col).agg(
            expr(f"sum(n * (log_rate - fitted)) / (sum(n) + {PRIOR_ADS}) AS effect")
        )
        group_stats, scored = (
            _add_effect(df, effects, level_col) for df in (group_stats, scored)
        )
    return scored.select(
        *planned_ads.columns,
        (col("budget") * exp("fitted")).alias("predicted_conversions"),
    )


def _add_effect(df: DataFrame, effects: DataFrame, level_col: str) -> DataFrame:
    with_effect = lookup_join(df, effects, level_col, "left")
    return with_effect.withColumn("fitted", col("fitted") + zeroifnull("effect")).drop(
        "effect"
    )
