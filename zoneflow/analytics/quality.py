"""Data quality checks for issues that cleansing masks: dropped rows, filled nulls and conflicting duplicates."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from zoneflow.datasets import AD_TYPES, TRANSACTION_TYPES, UNKNOWN_USER
from zoneflow.functions.values import present
from zoneflow.operators import cleansing
from zoneflow.operators.joins import union_by_name
from zoneflow.session import create_small_dataframe


def audit_cleansing(
    raw_transactions: DataFrame, raw_ads: DataFrame, raw_logs: DataFrame
) -> DataFrame:
    """Classify every raw row as undated, duplicate or kept, and count default-filled and incomplete rows."""
    transactions_audit = _audit_dataset(
        "transactions",
        cleansing.cast_columns(raw_transactions, TRANSACTION_TYPES),
        cleansing.TRANSACTION_DEDUP_RULE.key,
        undated=isnull("date"),
        filled=_any_null(cleansing.TRANSACTION_DEFAULTS),
        incomplete=cleansing.is_incomplete(),
    )
    typed_ads = cleansing.cast_columns(raw_ads, AD_TYPES).withColumn(
        "has_gap", _any_null(cleansing.AD_DEFAULTS)
    )
    ads_audit = _audit_dataset(
        "ads",
        typed_ads.fillna(cleansing.AD_DEFAULTS),
        cleansing.AD_KEY,
        filled=col("has_gap"),
    )
    logs = cleansing.prepare_logs(raw_logs)
    return transactions_audit.union(ads_audit).union(
        _audit_dataset("logs", logs, logs.columns)
    )


def _audit_dataset(
    dataset: str, df: DataFrame, key_columns: Sequence[str], **flags: Column
) -> DataFrame:
    flagged = df.withColumns(
        dict.fromkeys(("undated", "filled", "incomplete"), lit(False)) | flags
    )
    # Deduplication prefers complete rows, so a key is incomplete only if all its rows are.
    key_stats = flagged.groupBy("undated", *key_columns).agg(
        count("*").alias("n"),
        count_if("filled").alias("n_filled"),
        bool_and("incomplete").alias("incomplete"),
    )
    return key_stats.selectExpr(
        f"'{dataset}' AS dataset",
        "zeroifnull(sum(n)) AS n_raw",
        "zeroifnull(sum(n) FILTER (WHERE undated)) AS n_undated",
        "zeroifnull(sum(n_filled) FILTER (WHERE NOT undated)) AS n_filled",
        "zeroifnull(sum(n - 1) FILTER (WHERE NOT undated)) AS n_duplicates",
        "count_if(NOT undated) AS n_kept",
        "count_if(incomplete AND NOT undated) AS n_incomplete",
    )


def _any_null(defaults: Mapping[str, object]) -> Column:
    return reduce(or_, map(isnull, defaults))


def profile_columns(
    dataset: str, raw_df: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Compute missing, unparseable and distinct counts and the maximum length of each raw string column in one scan.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    value = col("value")
    counts = (
        raw_df.unpivot([], list(types), "column_name", "value")
        .groupBy("column_name", present(value).alias("value"))
        .agg(count("*").alias("n"))
    )
    # Placeholder rows keep every column in the result even if the dataset is empty.
    placeholders = create_small_dataframe(
        raw_df.sparkSession, [(name, None, 0) for name in types], counts.schema
    )
    is_unparseable = coalesce(
        *(
            when(
                col("column_name").isin(
                    [name for name in types if types[name] == dtype]
                ),
                parse(value).isNull(),
            )
            for dtype, parse in cleansing.TYPE_PARSERS.items()
        )
    )
    return (
        counts.union(placeholders)
        .groupBy(lit(dataset).alias("dataset"), "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(value.isNull(), col("n"))).alias("n_missing"),
            F.sum(
                when(value.isNotNull() & is_unparseable, col("n")).otherwise(0)
            ).alias("n_unreadable"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_conflicting_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Find transaction IDs whose duplicates conflict after casting and null filling, and list the differing columns."""
    value_columns = [name for name in TRANSACTION_TYPES if name != "transaction_id"]
    versions = (
        cleansing.prepare_transactions(raw_transactions)
        .filter(isnotnull("transaction_id"))
        .groupBy("transaction_id", *value_columns)
        .count()
    )
    diff_exprs = (
        f"if(min({c}) < max({c}) OR count({c}) BETWEEN 1 AND count(*) - 1, '{c}', NULL)"
        for c in value_columns
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            array_compact(array(*map(expr, diff_exprs))).alias("differing_columns"),
        )
        .filter("n_versions > 1")
    )


def find_orphan_references(
    transactions: DataFrame, logs: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Find user and product IDs in cleansed rows that have no matching ``id`` in the users or products export."""
    user_id_expr = f"nullif(user_id, {UNKNOWN_USER})"
    transaction_refs = transactions.selectExpr(
        f"stack(2, 'transactions.user_id', 'user', {user_id_expr}, 'transactions.product_id', 'product', product_id) "
        "AS (source, kind, id)"
    )
    log_refs = logs.selectExpr(
        "'logs.user_id' AS source", "'user' AS kind", f"{user_id_expr} AS id"
    )
    known_ids = (
        users.selectExpr("'user' AS kind", "id")
        .union(products.selectExpr("'product'", "id"))
        .distinct()
    )
    # A union's inputs get tasks by byte size. Aggregate first, or the many narrow log rows skew into one or two tasks.
    ref_counts = union_by_name(
        df.dropna().groupBy("source", "kind", "id").agg(count("*").alias("n_rows"))
        for df in (transaction_refs, log_refs)
    )
    return ref_counts.join(known_ids, ["kind", "id"], "left_anti").select(
        "source", "id", "n_rows"
    )
