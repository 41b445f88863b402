"""Ad performance analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    get,
    grouping_id,
    lit,
    try_divide,
    try_sum,
    zeroifnull,
)

from zoneflow.analytics.sales import aggregate_sales_by
from zoneflow.operators import cleansing
from zoneflow.operators.periods import sum_periods_by_day


def find_collapsed_campaigns(raw_ads: DataFrame) -> DataFrame:
    """Find ad keys where deduplication collapses multiple campaigns, and compare the retained CTR with the mean."""
    return (
        cleansing.prepare_ads(raw_ads)
        .distinct()
        .groupBy(*cleansing.AD_KEY)
        .agg(
            count_distinct("campaign_id").alias("n_campaigns"),
            count("*").alias("n_versions"),
            avg("ctr").alias("mean_ctr"),
            F.min(cleansing.AD_DEDUP_RULE.version()).alias("kept"),
        )
        .filter("n_campaigns > 1")
        .withColumns(
            {"kept_campaign_id": col("kept.campaign_id"), "kept_ctr": col("kept.ctr")}
        )
        .drop("kept")
    )


def find_ctr_mismatches(ads: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find ads whose stored and recomputed click-through rates differ by more than ``tolerance`` percentage points."""
    return (
        ads.filter("impressions > 0 AND clicks > 0")
        .select(*cleansing.AD_KEY, "impressions", "clicks", "ctr")
        .withColumn("computed_ctr", try_divide(100.0 * col("clicks"), "impressions"))
        .withColumn("gap", col("ctr") - col("computed_ctr"))
        .filter(F.round(F.abs("gap"), 6) > tolerance)
    )


def build_efficiency_cube(ads: DataFrame) -> DataFrame:
    """Compute volume-weighted rates and the unweighted mean CTR by platform, by objective, by both and overall."""
    level = get(
        lit(["both", "platform", "objective", "total"]), grouping_id().cast("int")
    )
    measures = {
        "n_ads": count("*"),
        "budget": zeroifnull(F.sum("budget")),
        **{name: try_sum(name) for name in ("impressions", "clicks", "conversions")},
        "avg_ctr": avg("ctr"),
    }
    return (
        ads.cube("platform", "objective")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .selectExpr(
            "level",
            "platform",
            "objective",
            *measures,
            "try_divide(100d * clicks, impressions) AS weighted_ctr",
            "try_divide(100d * conversions, clicks) AS conversion_rate",
            "try_divide(budget, conversions) AS cost_per_conversion",
        )
    )


def get_active_periods(ads: DataFrame) -> DataFrame:
    """Return ads with a valid date range, adding the evenly prorated daily budget as ``amount``."""
    daily_budget = try_divide(
        zeroifnull("budget"), datediff("end_date", "start_date") + 1
    )
    return ads.filter("start_date <= end_date").withColumn("amount", daily_budget)


def compare_spend_to_revenue(ads: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join daily revenue with the number of active ads and their spend."""
    sales = aggregate_sales_by(transactions, "date")
    spend = sum_periods_by_day(sales, get_active_periods(ads)).toDF(
        "date", "n_running_ads", "ad_spend"
    )
    return (
        sales.join(spend, "date", "left")
        .fillna(0, ["n_running_ads", "ad_spend"])
        .withColumn("revenue_per_spend", try_divide("revenue", "ad_spend"))
    )
