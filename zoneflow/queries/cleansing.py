"""Queries that build and incrementally update the cleansed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    substring,
    unix_seconds,
    when,
    zeroifnull,
)

from zoneflow.datasets import LOGS, TRANSACTIONS
from zoneflow.functions.times import post_time, utc_text
from zoneflow.operators.cleansing import TRANSACTION_DEDUP_RULE, clean_transactions
from zoneflow.operators.joins import union_by_name
from zoneflow.operators.messages import decode_feed
from zoneflow.plans import cleanse, maintain
from zoneflow.queries import sql
from zoneflow.queries.inputs import (
    lake_with_raw_zone,
    landing_folder,
    midnight,
    new_lake,
    open_snapshot,
    raw,
)
from zoneflow.scratch import checkpoint
from zoneflow.sources.exports import read_export
from zoneflow.sources.snapshot import split_into_batches


def _cleanse_from_raw_zone(
    spark: SparkSession, snapshot_dir: str, dataset: str
) -> DataFrame:
    lake = lake_with_raw_zone(spark, snapshot_dir, dataset)
    cleanse.rebuild(lake.raw, lake.cleansed, dataset)
    return lake.cleansed.read(dataset)


def _cleanse_from_export(
    spark: SparkSession, snapshot_dir: str, dataset: str
) -> DataFrame:
    zone = new_lake(spark).cleansed
    cleanse.overwrite_if_nonempty(raw(spark, snapshot_dir, dataset), zone, dataset)
    return zone.read(dataset)


def cleanse_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild cleansed transactions from raw zone CSV files: cast types, fill nulls and deduplicate by ID."""
    return _cleanse_from_raw_zone(spark, snapshot_dir, "transactions")


CLEANSE_TRANSACTIONS_SQL = f"SELECT * FROM {sql.transactions()}"


def cleanse_ads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild cleansed ads from raw zone CSV files, deduplicated by name, platform and objective."""
    return _cleanse_from_raw_zone(spark, snapshot_dir, "ads")


CLEANSE_ADS_SQL = f"SELECT * FROM {sql.cleansed_ads()}"


def cleanse_logs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild cleansed logs from raw zone CSV files, deduplicated by date, response time and user."""
    return _cleanse_from_raw_zone(spark, snapshot_dir, "logs")


CLEANSE_LOGS_SQL = f"SELECT * FROM {sql.logs()}"


def cleanse_social_posts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the cleansed posts table: parse timestamps, normalize arrays and keep each post's latest version."""
    return _cleanse_from_export(spark, snapshot_dir, "social_posts")


CLEANSE_SOCIAL_POSTS_SQL = f"SELECT * FROM {sql.posts()}"


def cleanse_user_actions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the cleansed user actions table: parse timestamps, fill nulls and deduplicate by ID."""
    return _cleanse_from_export(spark, snapshot_dir, "user_actions")


CLEANSE_USER_ACTIONS_SQL = f"SELECT * FROM {sql.actions()}"


def cleanse_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the cleansed products table: cast types and deduplicate by ID."""
    return _cleanse_from_export(spark, snapshot_dir, "products")


CLEANSE_PRODUCTS_SQL = f"SELECT * FROM {sql.cleansed_products()}"


def cleanse_product_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the cleansed products table from the unrouted catalog CSV exports in the landing folder."""
    lake = new_lake(spark)
    export_df = read_export(landing_folder(spark, snapshot_dir), "products")
    cleanse.overwrite_if_nonempty(export_df, lake.cleansed, "products")
    return lake.cleansed.read("products")


_EXPORTED_PRODUCTS = f"""(
    SELECT {sql.parse_integer(sql.field("id"))} AS id,
           {sql.csv_fields(["title", "price", "description", "category", "image", "rating"])}
    FROM {sql.file_records()} WHERE topic IS NULL AND split_part(path, '/', -1) LIKE 'products%.csv')"""
CLEANSE_PRODUCT_FILES_SQL = f"SELECT * FROM {sql.cleansed_products(_EXPORTED_PRODUCTS)}"


def cleanse_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the cleansed users table: flatten fields, keep each account's latest revision and drop passwords."""
    return _cleanse_from_export(spark, snapshot_dir, "users")


CLEANSE_USERS_SQL = f"SELECT * FROM {sql.users()}"


def cleanse_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild transactions, ads and logs in one run and return a summary row per dataset."""
    lake = lake_with_raw_zone(spark, snapshot_dir, *cleanse.REPORT_DATASETS)
    return cleanse.rebuild_zone(lake.raw, lake.cleansed)


CLEANSE_ZONE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, if(n_raw > 0, 'written', 'skipped') AS status, n_raw,
           if(n_raw > 0, n_rows, NULL) AS n_cleansed, if(n_raw > 0, n_dates, NULL) AS n_days
    FROM (SELECT count(*) AS n_rows, count(DISTINCT [date]) AS n_dates, (SELECT count(*) FROM raw_{dataset}) AS n_raw
          FROM {subquery})
    """
    for dataset, subquery in (
        ("transactions", sql.transactions()),
        ("ads", sql.cleansed_ads()),
        ("logs", sql.logs()),
    )
)


def normalize_post_timestamps(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Normalize raw post timestamps (epoch milliseconds or text) to one string format and derive the UTC date."""
    return (
        raw(spark, snapshot_dir, "social_posts")
        .select(
            "post_id",
            "timestamp",
            utc_text(post_time(col("timestamp"))).alias("normalized"),
        )
        .withColumn("day", substring("normalized", 1, 10))
    )


NORMALIZE_POST_TIMESTAMPS_SQL = f"""
SELECT post_id, "timestamp", strftime({sql.parse_post_timestamp('"timestamp"')}, '%Y-%m-%d %H:%M:%S') AS normalized,
       normalized[:10] AS day
FROM raw_social_posts
"""


def merge_cleansed_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert topic messages into the cleansed transactions in batches and label each row with its change type."""
    snapshot = open_snapshot(spark, snapshot_dir)
    zone = new_lake(spark).cleansed
    initial_df = checkpoint(clean_transactions(snapshot.raw("transactions")))
    zone.replace("transactions", initial_df)
    for batch_df in split_into_batches(snapshot.messages(), unix_seconds("sent_at")):
        maintain.merge_transactions(zone, decode_feed(batch_df, TRANSACTIONS))

    merged_df = zone.read("transactions")
    version = TRANSACTION_DEDUP_RULE.version()
    before_df = initial_df.select(
        col("transaction_id").alias("start_id"), version.alias("start_version")
    )
    change_type = when(isnull("start_version"), "inserted").when(
        version == col("start_version"), "unchanged"
    )
    return merged_df.join(
        before_df, equal_null("transaction_id", "start_id"), "left"
    ).select(*merged_df.columns, change_type.otherwise("updated").alias("change"))


MERGE_CLEANSED_TRANSACTIONS_SQL = f"""
SELECT merged.*, CASE WHEN start.date IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM start THEN 'updated'
                      ELSE 'unchanged' END AS change
FROM {sql.transactions(f"(FROM raw_transactions UNION ALL BY NAME FROM {sql.landed_records('transactions')})")} AS merged
LEFT JOIN {sql.transactions()} AS start ON merged.transaction_id IS NOT DISTINCT FROM start.transaction_id
"""


def refresh_log_days(
    spark: SparkSession, snapshot_dir: str, new_from: str = "2024-04-01"
) -> DataFrame:
    """Return daily cleansed log counts before and after merging lines sent on or after `new_from`."""
    snapshot = open_snapshot(spark, snapshot_dir)
    zone = new_lake(spark).cleansed
    is_new = col("sent_at") >= midnight(new_from)
    old_logs_df = union_by_name(
        [snapshot.raw("logs"), decode_feed(snapshot.messages().filter(~is_new), LOGS)]
    )
    cleanse.overwrite_if_nonempty(old_logs_df, zone, "logs")
    counts_before_df = checkpoint(zone.read("logs").groupBy("date").count())
    refreshed_partitions = maintain.refresh_log_days(
        zone, decode_feed(snapshot.messages().filter(is_new), LOGS)
    )
    return (
        union_by_name(
            [counts_before_df, zone.read("logs").selectExpr("date", "1 AS after")]
        )
        .groupBy("date")
        .agg(
            zone.table("logs")
            .partition_name()
            .isin(refreshed_partitions)
            .alias("refreshed"),
            zeroifnull(F.sum("count")).alias("n_before"),
            count("after").alias("n_after"),
        )
    )


_OLD_LINES = sql.landed_records(
    "logs", f"(FROM topic_messages WHERE {sql.utc('sent_at')} < '2024-04-01')"
)
_NEW_LINES = sql.landed_records(
    "logs", f"(FROM topic_messages WHERE {sql.utc('sent_at')} >= '2024-04-01')"
)
REFRESH_LOG_DAYS_SQL = f"""
SELECT date, bool_or(in_new) AS refreshed, count(*) FILTER (in_old) AS n_before, count(*) AS n_after
FROM (SELECT date, response_time, user_id, bool_or(is_new) AS in_new, bool_or(NOT is_new) AS in_old
      FROM (SELECT *, false AS is_new FROM {sql.logs(f"(FROM raw_logs UNION ALL BY NAME FROM {_OLD_LINES})")}
            UNION ALL SELECT *, true FROM {sql.logs(_NEW_LINES)})
      GROUP BY ALL)
GROUP BY date
"""
