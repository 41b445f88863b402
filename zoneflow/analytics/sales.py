"""Sales analytics on the cleansed transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    element_at,
    equal_null,
    expr,
    grouping,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
    zeroifnull,
)

from zoneflow.datasets import UNKNOWN_USER
from zoneflow.functions.times import week_start
from zoneflow.operators.cleansing import of_known_users
from zoneflow.operators.joins import lookup_join
from zoneflow.operators.pairs import count_frequent_pairs
from zoneflow.operators.quantiles import medians
from zoneflow.operators.ranking import TOP_K, ranking_order, top
from zoneflow.scratch import checkpoint


def aggregate_sales_by(transactions: DataFrame, key: str) -> DataFrame:
    """Compute ``n_transactions`` and ``revenue`` grouped by ``key``."""
    return transactions.groupBy(key).agg(
        count("*").alias("n_transactions"), F.sum("total_amount").alias("revenue")
    )


def build_daily_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up transactions, exact distinct buyers, units and revenue by day and payment method, by day, and overall."""
    level = element_at(
        lit(["method", "day", "total"]),
        grouping("date") + grouping("payment_method") + 1,
    )
    measures = {
        "n_transactions": count("*"),
        "n_incomplete": count_if("is_incomplete"),
        "n_buyers": count_distinct(nullif("user_id", lit(UNKNOWN_USER))),
        "units": F.sum(zeroifnull("quantity").cast("decimal(38, 0)")),
        "revenue": F.sum("total_amount"),
    }
    return (
        transactions.rollup("date", "payment_method")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "date", "payment_method", *measures)
    )


def top_products_per_category(
    transactions: DataFrame, products: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each category's top ``k`` products by transaction count, with their revenue and transaction share."""
    catalogue = products.select(col("id").alias("product_id"), "title", "category")
    sales = aggregate_sales_by(
        transactions.filter(isnotnull("product_id")), "product_id"
    )
    enriched_sales = catalogue.join(sales, "product_id", "right").fillna(
        {"category": "Unknown"}
    )
    category_totals = enriched_sales.groupBy("category").agg(
        F.sum("n_transactions").alias("in_category")
    )
    return (
        top(
            enriched_sales,
            ranking_order("n_transactions", "product_id"),
            k,
            per=["category"],
        )
        .join(category_totals, "category")
        .withColumn("share", col("n_transactions") / col("in_category"))
        .drop("in_category")
    )


def compute_weekly_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly buyer retention for cohorts defined by the week of first purchase."""
    user_weeks = (
        of_known_users(transactions)
        .select("user_id", week_start(col("date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    # Every cohort member buys in week 0, so the maximum weekly buyer count is the cohort size.
    return (
        user_weeks.groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("n_buyers"))
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_buyers") / col("cohort_size"))
    )


def find_copurchased_products(transactions: DataFrame) -> DataFrame:
    """Find product pairs in at least two baskets and compute their lift. A basket is one user's purchases in a day."""
    basket_items = checkpoint(
        of_known_users(transactions)
        .filter(isnotnull("product_id"))
        .select(
            struct("user_id", "date").alias("basket"), col("product_id").alias("item")
        )
        .distinct()
    )
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    product_counts = basket_items.groupBy("item").count()
    pairs = count_frequent_pairs(basket_items)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, product_counts.toDF(side, f"n_{side}"), side)
    lift = col("n") * total_baskets / (col("n_a").cast("double") * col("n_b"))
    pairs_with_lift = pairs.select("a", "b", "n", "n_a", "n_b", lift.alias("lift"))
    return pairs_with_lift.withColumnsRenamed(
        {"a": "product_a", "b": "product_b", "n": "n_baskets"}
    )


def find_price_outliers(transactions: DataFrame, factor: float = 10) -> DataFrame:
    """Find transactions whose unit price is more than ``factor`` times above or below the product's median."""
    unit_prices = transactions.filter(
        "product_id IS NOT NULL AND quantity > 0 AND total_amount > 0"
    ).selectExpr(
        "transaction_id",
        "product_id",
        "date",
        "try_divide(total_amount, quantity) AS unit_price",
    )
    median_prices = medians(unit_prices, "product_id", "unit_price").withColumnRenamed(
        "median", "median_unit_price"
    )
    return (
        lookup_join(unit_prices, median_prices, "product_id")
        .select(
            *unit_prices.columns,
            "median_unit_price",
            try_divide("unit_price", "median_unit_price").alias("ratio"),
        )
        .filter(~F.round("ratio", 6).between(1 / factor, factor))
    )


def correct_high_price_outliers(
    transactions: DataFrame, factor: float = 10
) -> DataFrame:
    """Return all transactions, repricing high outliers from ``find_price_outliers`` at the product's median unit price.

    This corrects amounts entered in cents without changing legitimate bulk orders.
    """
    high_outliers = (
        find_price_outliers(transactions, factor)
        .filter("ratio > 1")
        .selectExpr("transaction_id AS id", "ratio")
    )
    joined = transactions.join(
        high_outliers, equal_null("transaction_id", "id"), "left"
    )
    return joined.withColumn(
        "total_amount", expr("total_amount / coalesce(ratio, 1)")
    ).drop("id", "ratio")
