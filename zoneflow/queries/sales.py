"""Sales and customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import customers, sales
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, raw


def daily_sales_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate transactions, buyers, units and revenue by day and payment method, with daily and grand totals."""
    return sales.build_daily_rollup(cleansed(spark, snapshot_dir, "transactions"))


DAILY_SALES_ROLLUP_SQL = f"""
SELECT CASE grouping(date, payment_method) WHEN 0 THEN 'method' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       date, payment_method, count(*) AS n_transactions, count(*) FILTER (is_incomplete) AS n_incomplete,
       count(DISTINCT user_id) FILTER (user_id <> -1) AS n_buyers,
       coalesce(sum(quantity), 0)::DECIMAL(38, 0) AS units, sum(total_amount) AS revenue
FROM {sql.transactions()} GROUP BY ROLLUP (date, payment_method) HAVING count(*) > 0
"""


def top_products_per_category(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each category's top 10 products by transaction count, with revenue and share of transactions."""
    return sales.top_products_per_category(
        cleansed(spark, snapshot_dir, "transactions"),
        cleansed(spark, snapshot_dir, "products"),
    )


_SOLD = f"""(
    SELECT *, n_transactions / sum(n_transactions) OVER (PARTITION BY category) AS share
    FROM (SELECT coalesce(category, 'Unknown') AS category, product_id, title, count(*) AS n_transactions,
                 sum(total_amount) AS revenue
          FROM {sql.transactions()} LEFT JOIN {sql.cleansed_products()} ON product_id = id
          WHERE product_id IS NOT NULL GROUP BY ALL))"""
TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, * EXCLUDE (category) FROM {sql.top_ten(_SOLD, "n_transactions", "product_id", per="category")}
"""


def weekly_buyer_retention(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute weekly buyer retention, with cohorts defined by week of first purchase."""
    return sales.compute_weekly_retention(cleansed(spark, snapshot_dir, "transactions"))


WEEKLY_BUYER_RETENTION_SQL = f"""
SELECT *, first(n_buyers) OVER (PARTITION BY cohort_week ORDER BY weeks_later) AS cohort_size,
       n_buyers / cohort_size AS retention
FROM (SELECT cohort_week, ((date - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT user_id) AS n_buyers
      FROM (SELECT *, date_trunc('week', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_week
            FROM {sql.transactions()} WHERE user_id <> -1)
      GROUP BY ALL)
"""


def products_bought_together(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product pairs bought by the same user on the same day, with their lift."""
    return sales.find_copurchased_products(
        cleansed(spark, snapshot_dir, "transactions")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT user_id, date, product_id FROM {sql.transactions()}
          WHERE product_id IS NOT NULL AND user_id <> -1))
SELECT *, n_baskets * (SELECT count(DISTINCT (user_id, date)) FROM entries) / (n_a * n_b) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets, a.n AS n_a, b.n AS n_b
      FROM entries AS a JOIN entries AS b USING (user_id, date) WHERE a.product_id < b.product_id GROUP BY ALL)
WHERE n_baskets >= 2
"""


def unusual_transaction_amounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return transactions whose unit price is above 10x or below 0.1x the product's median."""
    return sales.find_price_outliers(cleansed(spark, snapshot_dir, "transactions"))


UNUSUAL_TRANSACTION_AMOUNTS_SQL = f"""
SELECT transaction_id, product_id, date, total_amount / quantity AS unit_price,
       median(unit_price) OVER (PARTITION BY product_id) AS median_unit_price, unit_price / median_unit_price AS ratio
FROM {sql.transactions()} WHERE product_id IS NOT NULL AND quantity > 0 AND total_amount > 0
QUALIFY round(ratio, 6) NOT BETWEEN 0.1 AND 10
"""


def customer_overview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize purchases, response times, posts and site actions in one row per user."""
    datasets = ("transactions", "logs", "social_posts", "user_actions", "users")
    return customers.build_customer_overview(
        *(cleansed(spark, snapshot_dir, dataset) for dataset in datasets)
    )


CUSTOMER_OVERVIEW_SQL = f"""
SELECT user_id, coalesce(known, false) AS has_account, city, coalesce(bought, 0) AS n_transactions,
       coalesce(spent, 0) AS revenue, last_purchase, avg_response_time,
       coalesce(posted, 0) AS n_posts, coalesce(acted, 0) AS n_actions
FROM (SELECT id AS user_id, true AS known, city FROM {sql.users()})
FULL JOIN (SELECT user_id, count(*) AS bought, sum(total_amount) AS spent, max(date) AS last_purchase
           FROM {sql.transactions()} GROUP BY ALL) USING (user_id)
FULL JOIN (SELECT user_id, avg(response_time) AS avg_response_time FROM {sql.logs()} GROUP BY ALL) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS posted FROM {sql.posts()} GROUP BY ALL) USING (user_id)
FULL JOIN (SELECT user_id, count(*) AS acted FROM {sql.actions()} GROUP BY ALL) USING (user_id)
WHERE user_id <> -1
"""


def link_duplicate_accounts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign one customer ID to accounts linked directly or transitively by email address or customer number."""
    return customers.link_accounts(raw(spark, snapshot_dir, "users"))


LINK_DUPLICATE_ACCOUNTS_SQL = f"""
WITH RECURSIVE
traits AS (SELECT id,
                  unnest(['e' || lower({sql.null_if_flagged_bad("email")}), 'c' || {sql.null_if_flagged_bad("customer_unique_id")}]) AS trait
           FROM raw_users WHERE id IS NOT NULL),
links AS (SELECT DISTINCT a.id, b.id AS other FROM traits AS a JOIN traits AS b USING (trait)),
tied(id, root) AS (SELECT id, id FROM traits UNION SELECT other, root FROM tied JOIN links USING (id))
SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_accounts
FROM (SELECT id, min(root) AS customer_id FROM tied GROUP BY id)
"""
