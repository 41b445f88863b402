"""Cleansing rules for the raw datasets.

Each ``clean_*`` function turns a raw dataset into its cleansed table with one shuffle. The row-level
transformations are exposed separately as ``prepare_*`` for merges, streams and audits. Duplicating or
reordering the input never changes a result.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    transform,
    when,
    xxhash64,
)

from zoneflow.datasets import AD_TYPES, TRANSACTION_TYPES, UNKNOWN_USER
from zoneflow.functions import json_text, log_lines
from zoneflow.functions.times import as_timestamp, leading_date, post_time, utc_day
from zoneflow.functions.values import (
    as_integer,
    as_number,
    pushdown_barrier,
    null_if_empty,
    present,
    trusted,
)
from zoneflow.operators.sieve import build_bloom_filter, split_by_bloom_filter
from zoneflow.operators.survivors import DedupRule
from zoneflow.scratch import keep, store

# Defaults for missing or unparseable values. Columns not listed here stay null.
TRANSACTION_DEFAULTS = {
    "user_id": UNKNOWN_USER,
    "total_amount": 0.0,
    "payment_method": "Unknown",
}
AD_DEFAULTS = {
    "ad_name": "Unknown Ad",
    "platform": "Unknown",
    "objective": "Unknown",
    "impressions": 0,
    "clicks": 0,
    "conversions": 0,
    "ctr": 0.0,
    "cpc": 0.0,
    "conversion_rate": 0.0,
}
ACTION_DEFAULTS = {"user_id": UNKNOWN_USER, "action": "Unknown"}

AD_KEY = ("ad_name", "platform", "objective")

TRANSACTION_DEDUP_RULE = DedupRule(
    key=["transaction_id"],
    order=[
        "is_incomplete",
        "date",
        "user_id",
        "product_id",
        "quantity",
        "total_amount",
        "payment_method",
    ],
)
AD_DEDUP_RULE = DedupRule(
    key=AD_KEY, order=["date", *(name for name in AD_TYPES if name not in AD_KEY)]
)
POST_DEDUP_RULE = DedupRule(
    key=["post_id"],
    first="-unix_micros(posted_at)",
    order=["user_id", "content", "hashtags", "mentions", "posted_at", "date"],
)
ACTION_DEDUP_RULE = DedupRule(
    key=["log_id"], order=["acted_at", "user_id", "action", "date"]
)
PRODUCT_DEDUP_RULE = DedupRule(
    key=["id"],
    order=[
        "price",
        "category",
        "title",
        "description",
        "image",
        "rating_rate",
        "rating_count",
    ],
)
USER_DEDUP_RULE = DedupRule(
    key=["id"],
    first="~revision",
    order=[
        "email",
        "username",
        "firstname",
        "lastname",
        "city",
        "zipcode",
        "phone",
        "customer_unique_id",
        "revision",
    ],
)

TYPE_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "string": present,
    "bigint": as_integer,
    "double": as_number,
    "date": leading_date,
}


def cast_columns(raw: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Missing and unparseable values become null."""
    return raw.select(
        *(_cast_column(name, data_type) for name, data_type in column_types.items())
    )


def is_incomplete() -> Column:
    """Check whether a transaction is missing its product or quantity. Such rows are flagged but kept."""
    return isnull("product_id") | isnull("quantity")


def read_transactions(raw: DataFrame) -> DataFrame:
    """Cast transaction columns, fill defaults and flag incomplete rows."""
    return (
        cast_columns(raw, TRANSACTION_TYPES)
        .fillna(TRANSACTION_DEFAULTS)
        .withColumn("is_incomplete", is_incomplete())
    )


def prepare_transactions(raw: DataFrame) -> DataFrame:
    """Parse transactions and drop those without a date."""
    return read_transactions(raw).filter(isnotnull("date"))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Deduplicate by transaction id across all days, preferring complete rows, then the earliest."""
    return TRANSACTION_DEDUP_RULE.apply(prepare_transactions(raw))


def prepare_ads(raw: DataFrame) -> DataFrame:
    """Cast ad columns, fill defaults and set ``date`` to the start date. Undated ads are kept."""
    return (
        cast_columns(raw, AD_TYPES)
        .fillna(AD_DEFAULTS)
        .withColumn("date", col("start_date"))
    )


def clean_ads(raw: DataFrame) -> DataFrame:
    """Return the earliest ad per name, platform and objective, even across campaigns."""
    return AD_DEDUP_RULE.apply(prepare_ads(raw))


def prepare_logs(raw: DataFrame) -> DataFrame:
    """Extract the date token, response time and user id of each server log line."""
    content = col("content")
    return raw.select(
        null_if_empty(col("date")).alias("date"),
        log_lines.response_time(content).alias("response_time"),
        log_lines.user_id(content).alias("user_id"),
    )


def clean_logs(raw: DataFrame) -> DataFrame:
    """Deduplicate parsed log lines. Requests with the same date, user and response time count as one."""
    return prepare_logs(raw).distinct()


def read_social_posts(raw: DataFrame) -> DataFrame:
    """Parse post timestamps and normalize hashtags and mentions to sorted, distinct arrays."""
    tags = transform(
        F.filter("hashtags", lambda tag: tag != ""), lambda tag: lower(tag)
    )
    return (
        raw.select(
            "post_id",
            "user_id",
            "content",
            _sorted_set(tags).alias("hashtags"),
            _sorted_set(array_compact("mentions")).alias("mentions"),
            post_time(col("timestamp")).alias("posted_at"),
        )
        .fillna({"user_id": UNKNOWN_USER})
        .withColumn("date", utc_day(col("posted_at")))
    )


def prepare_social_posts(raw: DataFrame) -> DataFrame:
    """Parse posts and drop those without a valid timestamp."""
    return read_social_posts(raw).filter(isnotnull("posted_at"))


def clean_social_posts(raw: DataFrame) -> DataFrame:
    """Return the latest version of each post, so that an edit replaces the original."""
    return POST_DEDUP_RULE.apply(prepare_social_posts(raw))


def read_user_actions(raw: DataFrame) -> DataFrame:
    """Parse user actions and fill defaults. ``user_id`` may be numeric (exports) or a string (raw zone)."""
    parsed = raw.select(
        present(col("log_id")).alias("log_id"),
        as_integer(col("user_id").cast("string")).alias("user_id"),
        present(col("action")).alias("action"),
        as_timestamp(col("timestamp")).alias("acted_at"),
    )
    return parsed.fillna(ACTION_DEFAULTS).withColumn("date", utc_day(col("acted_at")))


def clean_user_actions(raw: DataFrame) -> DataFrame:
    """Return the earliest row per ``log_id``, dropping rows without a valid timestamp."""
    return ACTION_DEDUP_RULE.apply(read_user_actions(raw).filter(isnotnull("acted_at")))


def clean_products(raw: DataFrame) -> DataFrame:
    """Return the lowest-priced row per product id, with its rating flattened."""
    rating = col("rating")
    products = (
        raw.filter(isnotnull("id"))
        .withColumn(
            "rating",
            pushdown_barrier(json_text.parse_dict_text(rating, ["rate", "count"])),
        )
        .select(
            "id",
            _cast_column("title", "string"),
            _cast_column("price", "double"),
            *(
                _cast_column(name, "string")
                for name in ("description", "category", "image")
            ),
            json_text.number(json_text.member(rating, "rate")).alias("rating_rate"),
            json_text.integer(json_text.member(rating, "count")).alias("rating_count"),
        )
    )
    return PRODUCT_DEDUP_RULE.apply(products)


def clean_users(raw: DataFrame) -> DataFrame:
    """Return the highest revision of each account, flattened. The password column is never read."""
    nested_fields = {"name": ["firstname", "lastname"], "address": ["city", "zipcode"]}
    accounts = raw.filter(isnotnull("id"))
    for column, names in nested_fields.items():
        accounts = accounts.withColumn(
            column, pushdown_barrier(json_text.parse_dict_text(col(column), names))
        )
    users = accounts.select(
        "id",
        lower(trusted(col("email"))).alias("email"),
        trusted(col("username")).alias("username"),
        *(
            json_text.string(json_text.member(col(column), name)).alias(name)
            for column, names in nested_fields.items()
            for name in names
        ),
        trusted(col("phone")).alias("phone"),
        trusted(col("customer_unique_id")).alias("customer_unique_id"),
        as_integer(col("__v")).alias("revision"),
    )
    return USER_DEDUP_RULE.apply(users)


def parse_raw_rows(dataset: str, raw: DataFrame) -> DataFrame:
    """Parse a raw-zone dataset with its cleansing parser, keeping duplicates and undated rows."""
    if dataset == "logs":
        return prepare_logs(raw)
    parse, _, _ = _get_cleansing_rules(dataset)
    return parse(raw)


def cleanse_with_counts(dataset: str, raw: DataFrame) -> DataFrame:
    """Cleanse a raw-zone dataset and, in the same pass, count each output row's source rows in ``n_raw``.

    Rows dropped for having no date are counted in one extra row, the only one where ``is_kept`` is false.
    """
    if dataset == "logs":
        logs = prepare_logs(raw)
        return logs.groupBy(*logs.columns).agg(
            count("*").alias("n_raw"), lit(True).alias("is_kept")
        )
    parse, rule, is_kept = _get_cleansing_rules(dataset)
    return _deduplicate_with_counts(parse(raw), rule, is_kept)


def cleanse_with_bloom_filter(dataset: str, raw: DataFrame) -> DataFrame:
    """Cleanse like ``cleanse_with_counts``, avoiding a full shuffle for data read and written by date partition.

    Only the key hashes and the candidate duplicates are shuffled. Any number of rows may have a false
    ``is_kept``. Log rows are barely wider than a hash, so they are shuffled directly.

    The parsed and deduplicated rows are persisted until the enclosing ``scratch_scope`` exits, so the raw files are
    parsed once however often the result is used.
    """
    # Rebalance after persisting: inside the persisted plan, it would not split a skewed date partition.
    if dataset == "logs":
        return keep(cleanse_with_counts(dataset, raw)).hint("rebalance", "date")
    _, rule, is_kept = _get_cleansing_rules(dataset)
    parsed = keep(parse_raw_rows(dataset, raw))
    key_hash = xxhash64(*rule.key)
    duplicate_hashes = (
        parsed.groupBy(key_hash.alias("fingerprint")).count().filter("count > 1")
    )
    unique_rows, candidates = split_by_bloom_filter(
        parsed,
        key_hash,
        store(build_bloom_filter(duplicate_hashes, col("fingerprint")), "repeated"),
    )
    unique_rows = unique_rows.withColumns({"n_raw": lit(1), "is_kept": is_kept})
    return (
        keep(_deduplicate_with_counts(candidates, rule, is_kept))
        .hint("rebalance", "date")
        .unionByName(unique_rows)
    )


def _get_cleansing_rules(
    dataset: str,
) -> tuple[Callable[[DataFrame], DataFrame], DedupRule, Column]:
    return {
        "transactions": (read_transactions, TRANSACTION_DEDUP_RULE, isnotnull("date")),
        "ads": (prepare_ads, AD_DEDUP_RULE, lit(True)),
        "social_posts": (read_social_posts, POST_DEDUP_RULE, isnotnull("date")),
        "user_actions": (read_user_actions, ACTION_DEDUP_RULE, isnotnull("date")),
    }[dataset]


def _deduplicate_with_counts(
    rows: DataFrame, rule: DedupRule, is_kept: Column
) -> DataFrame:
    key_cols = [when(is_kept, col(name)).alias(name) for name in rule.key]
    deduplicated = rows.groupBy(is_kept.alias("is_kept"), *key_cols).agg(
        F.min(rule.version()), count("*")
    )
    return deduplicated.toDF("is_kept", *rule.key, "best", "n_raw").select(
        *rule.unpack("best"), "n_raw", "is_kept"
    )


def of_known_users(rows: DataFrame) -> DataFrame:
    """Return the rows with a known ``user_id``."""
    return rows.filter(col("user_id") != UNKNOWN_USER)


@cache
def _cast_column(name: str, data_type: str) -> Column:
    return TYPE_PARSERS[data_type](col(name)).alias(name)


def _sorted_set(elements: Column) -> Column:
    return coalesce(sort_array(array_distinct(elements)), array())
