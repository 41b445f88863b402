"""Advertising analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import ads
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, raw


def collapsed_ad_campaigns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find distinct campaigns that deduplication collapses into one ad, with the retained and mean CTR."""
    return ads.find_collapsed_campaigns(raw(spark, snapshot_dir, "ads"))


COLLAPSED_AD_CAMPAIGNS_SQL = f"""
SELECT versions.*, campaign_id AS kept_campaign_id, ctr AS kept_ctr
FROM (SELECT ad_name, platform, objective, count(DISTINCT campaign_id) AS n_campaigns, count(*) AS n_versions,
             avg(ctr) AS mean_ctr
      FROM (SELECT DISTINCT * FROM {sql.ads_with_defaults()}) GROUP BY ALL) AS versions
JOIN {sql.cleansed_ads()} USING (ad_name, platform, objective)
WHERE n_campaigns > 1
"""


def ad_ctr_mismatches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find ads whose stored click-through rate differs from the rate computed from clicks and impressions."""
    return ads.find_ctr_mismatches(cleansed(spark, snapshot_dir, "ads"))


AD_CTR_MISMATCHES_SQL = f"""
SELECT ad_name, platform, objective, impressions, clicks, ctr, 100 * clicks::DOUBLE / impressions AS computed_ctr,
       ctr - computed_ctr AS gap
FROM {sql.cleansed_ads()} WHERE impressions > 0 AND clicks > 0 AND round(abs(gap), 6) > 0.1
"""


def ad_efficiency_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build a cube of volume-weighted click-through and conversion rates by platform and objective."""
    return ads.build_efficiency_cube(cleansed(spark, snapshot_dir, "ads"))


AD_EFFICIENCY_CUBE_SQL = f"""
SELECT *, 100 * clicks::DOUBLE / nullif(impressions, 0) AS weighted_ctr,
       100 * conversions::DOUBLE / nullif(clicks, 0) AS conversion_rate,
       budget / nullif(conversions, 0) AS cost_per_conversion
FROM (SELECT ['both', 'platform', 'objective', 'total'][grouping(platform, objective) + 1] AS level,
             platform, objective,
             count(*) AS n_ads, coalesce(sum(budget), 0) AS budget, try_cast(sum(impressions) AS BIGINT) AS impressions,
             try_cast(sum(clicks) AS BIGINT) AS clicks, try_cast(sum(conversions) AS BIGINT) AS conversions,
             avg(ctr) AS avg_ctr
      FROM {sql.cleansed_ads()} GROUP BY CUBE (platform, objective) HAVING count(*) > 0)
"""


def ad_budget_against_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare daily revenue with the number of active ads and their daily spend."""
    return ads.compare_spend_to_revenue(
        cleansed(spark, snapshot_dir, "ads"),
        cleansed(spark, snapshot_dir, "transactions"),
    )


AD_BUDGET_AGAINST_SALES_SQL = f"""
SELECT sales.*, count(start_date) AS n_running_ads, coalesce(sum(budget / (end_date - start_date + 1)), 0) AS ad_spend,
       revenue / nullif(ad_spend, 0) AS revenue_per_spend
FROM (SELECT date, count(*) AS n_transactions, sum(total_amount) AS revenue
      FROM {sql.transactions()} GROUP BY ALL) AS sales
LEFT JOIN {sql.cleansed_ads()} ON sales.date BETWEEN start_date AND end_date
GROUP BY sales.date, n_transactions, revenue
"""
