"""Queries for topic message ingestion and raw zone maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from zoneflow.datasets import ADS, FEEDS, LOGS, SOCIAL_POSTS, TRANSACTIONS, Feed
from zoneflow.operators.joins import lookup_join, union_by_name
from zoneflow.operators.messages import decode, decode_fields, decode_feed
from zoneflow.plans import land, maintain
from zoneflow.queries import sql
from zoneflow.queries.inputs import (
    messages,
    midnight,
    new_lake,
    open_snapshot,
    replay_messages,
)
from zoneflow.scratch import checkpoint


def _land_feed(spark: SparkSession, snapshot_dir: str, feed: Feed) -> DataFrame:
    raw_zone = new_lake(spark).raw
    land.land(messages(spark, snapshot_dir), raw_zone, [feed])
    return raw_zone.table(feed).read()


def land_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append transaction messages to the raw zone as CSV, partitioned by transaction date, and read them back."""
    return _land_feed(spark, snapshot_dir, TRANSACTIONS)


LAND_TRANSACTIONS_SQL = f"SELECT * FROM {sql.landed_records('transactions')}"


def land_ads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append ad messages to the raw zone as CSV, partitioned by start date, and read them back."""
    return _land_feed(spark, snapshot_dir, ADS)


LAND_ADS_SQL = f"SELECT * FROM {sql.landed_records('ads')}"


def land_logs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append log messages to the raw zone as CSV, partitioned by date token, and read them back."""
    return _land_feed(spark, snapshot_dir, LOGS)


LAND_LOGS_SQL = f"SELECT * FROM {sql.landed_records('logs')}"


def land_social_posts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append post messages to the raw zone as JSON array files, partitioned by UTC date, and read them back."""
    return _land_feed(spark, snapshot_dir, SOCIAL_POSTS)


LAND_SOCIAL_POSTS_SQL = f"SELECT * FROM {sql.landed_records('social_posts')}"


def land_logs_jsonl(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append log messages to the raw zone as JSON Lines, then read them back and decode them."""
    raw_zone = new_lake(spark).raw
    land.land_log_lines(messages(spark, snapshot_dir), raw_zone)
    lines_df = raw_zone.log_lines.read().withColumn("value", col("line"))
    return decode_fields(lines_df, LOGS.raw_types).select(
        "dt", "date", "content", "line"
    )


def quarantine_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their partition, offset and rejection reason."""
    raw_zone = new_lake(spark).raw
    land.quarantine(decode(messages(spark, snapshot_dir)), raw_zone)
    return raw_zone.quarantine.read()


QUARANTINE_MESSAGES_SQL = f"""
SELECT topic, partition_id, msg_offset,
       CASE WHEN coalesce(value, '') = '' THEN 'no_value' WHEN record IS NULL THEN 'not_an_object'
            ELSE 'no_day' END AS reason,
       value
FROM {sql.decoded_messages()} WHERE dt IS NULL
"""


def repair_quarantined_messages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The quarantined messages that are sent again because they were only encoded twice or on the wrong topic."""
    lake = new_lake(spark)
    land.quarantine(decode(messages(spark, snapshot_dir)), lake.raw)
    land.resend_repaired(lake.raw, lake.topics)
    return lake.raw.repairs.read()


_ON_EVERY_TOPIC = f"""(
    SELECT topic AS sent_to, partition_id, msg_offset, reason,
           coalesce(if(json_valid(value) AND value LIKE '"%', value, NULL) ->> '$', value) AS value,
           unnest(['transactions', 'ads', 'logs', 'social_posts']) AS topic, unnest([1, 2, 3, 4]) AS preference
    FROM ({QUARANTINE_MESSAGES_SQL}))"""
REPAIR_QUARANTINED_MESSAGES_SQL = f"""
SELECT sent_to AS topic, partition_id, msg_offset, reason, tried.topic AS resend_to, value
FROM {sql.decoded_messages(_ON_EVERY_TOPIC)} AS tried
WHERE dt IS NOT NULL AND (tried.topic = sent_to OR {sql.RECORD_ID} IS NOT NULL)
QUALIFY row_number()
        OVER (PARTITION BY sent_to, partition_id, msg_offset ORDER BY tried.topic <> sent_to, preference) = 1
"""


def consume_topics_to_raw_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream all four topics into the raw zone and return row counts per dataset and date partition."""
    lake = new_lake(spark)
    replay_messages(lake.consumer, messages(spark, snapshot_dir), lake.topics)
    raw_df = union_by_name(
        lake.raw.table(feed).read().select(lit(feed.dataset).alias("dataset"), "dt")
        for feed in FEEDS
    )
    return raw_df.groupBy("dataset", "dt").agg(count("*").alias("n_rows"))


CONSUME_TOPICS_TO_RAW_ZONE_SQL = f"""
SELECT if(topic = 'social_posts', 'social_logs', topic) AS dataset, dt, count(*) AS n_rows
FROM {sql.decoded_messages()} WHERE dt IS NOT NULL GROUP BY ALL
"""


def resume_consumer_after_stop(
    spark: SparkSession, snapshot_dir: str, stop_day: str = "2024-03-01"
) -> DataFrame:
    """Stop the consumer at `stop_day`, resume it and return message counts and the last offset per topic partition."""
    lake = new_lake(spark)
    partition_keys = ["topic", "partition_id"]
    messages_df = messages(spark, snapshot_dir)
    after_stop_df = messages_df.filter(col("sent_at") >= midnight(stop_day))
    stop_offsets_df = after_stop_df.groupBy(partition_keys).agg(
        F.min("msg_offset").alias("stop")
    )
    messages_df = lookup_join(messages_df, stop_offsets_df, partition_keys, "left")

    def consume(condition: str) -> None:
        lake.topics.restore(messages_df.filter(condition))
        lake.consumer.follow(lake.topics).awaitTermination()

    consume("stop IS NULL OR msg_offset < stop")
    (first_run_last_batch_id,) = (
        lake.raw.receipts.read().selectExpr("coalesce(max(batch), -1)").first()
    )
    consume("msg_offset >= stop")

    in_first_run = (col("batch") <= first_run_last_batch_id).cast("int")
    return (
        lake.raw.receipts.read()
        .groupBy(partition_keys)
        .agg(
            F.sum(col("n_landed") * in_first_run).alias("landed_first"),
            F.sum(col("n_landed") * (1 - in_first_run)).alias("landed_second"),
            F.sum("n_rejected").alias("n_rejected"),
            F.max("last_offset").alias("last_offset"),
        )
    )


RESUME_CONSUMER_AFTER_STOP_SQL = f"""
SELECT topic, partition_id, count(dt) FILTER (NOT stopped) AS landed_first, count(dt) FILTER (stopped) AS landed_second,
       count(*) - count(dt) AS n_rejected, max(msg_offset) AS last_offset
FROM (SELECT *, bool_or({sql.utc("sent_at")} >= '2024-03-01')
                OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS stopped
      FROM {sql.decoded_messages()})
GROUP BY ALL
"""


def load_missing_days(
    spark: SparkSession, snapshot_dir: str, loaded_until: str = "2024-03-01"
) -> DataFrame:
    """Backfill missing raw zone partitions from the transactions topic and report the action taken for each date."""
    snapshot = open_snapshot(spark, snapshot_dir)
    table = new_lake(spark).raw.table(TRANSACTIONS)
    table.append(snapshot.raw_by_day(TRANSACTIONS).filter(col("dt") < loaded_until))
    incoming_df = decode_feed(snapshot.messages(), TRANSACTIONS)
    existing_partitions = maintain.load_missing_days(table, incoming_df)

    action = when(table.partition_name().isin(existing_partitions), "kept").otherwise(
        "loaded"
    )
    return (
        union_by_name(
            [
                incoming_df.selectExpr("dt", "1 AS offered"),
                table.read().selectExpr("dt", "1 AS stored"),
            ]
        )
        .groupBy("dt")
        .agg(
            action.alias("action"),
            count("offered").alias("n_offered"),
            count("stored").alias("n_rows"),
        )
    )


LOAD_MISSING_DAYS_SQL = f"""
SELECT dt, if(n_start IS NULL, 'loaded', 'kept') AS action, coalesce(n, 0) AS n_offered, coalesce(n_start, n) AS n_rows
FROM (SELECT {sql.first_word("date")} AS dt, count(*) AS n_start FROM raw_transactions
      WHERE dt <> '' AND dt < '2024-03-01' GROUP BY ALL)
FULL JOIN (SELECT dt, count(*) AS n FROM {sql.landed_records("transactions")} GROUP BY ALL) USING (dt)
"""


def compact_raw_zone(
    spark: SparkSession, snapshot_dir: str, appends: int = 4
) -> DataFrame:
    """Compact logs written in several appends and return each partition's row count and before/after file counts."""
    logs_df = open_snapshot(spark, snapshot_dir).raw_by_day(LOGS)
    table = new_lake(spark).raw.table(LOGS)
    for bucket in range(appends):
        table.append(logs_df.filter(pmod(xxhash64("content"), appends) == bucket))
    files_before_df = checkpoint(
        table.file_sizes().selectExpr("name", "n_files AS files_before")
    )
    maintain.compact(table)
    return (
        table.read()
        .groupBy("dt")
        .agg(
            count("*").alias("n_rows"),
            zeroifnull(F.sum(length("content"))).alias("n_chars"),
        )
        .withColumn("name", table.partition_name())
        .join(files_before_df, "name")
        .join(table.file_sizes().selectExpr("name", "n_files AS files_after"), "name")
        .drop("name")
    )
