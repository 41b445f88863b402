"""Data quality checks, from the landing files through to the cleansed zone."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import ingestion, quality
from zoneflow.datasets import AD_TYPES, TRANSACTION_TYPES
from zoneflow.operators.joins import union_by_name
from zoneflow.queries import sql
from zoneflow.queries.inputs import cleansed, landing_folder, messages, raw


def reconcile_files_with_raw_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile the landing files with the raw zone, flagging missing or duplicated transactions."""
    return ingestion.reconcile_transactions(
        landing_folder(spark, snapshot_dir), raw(spark, snapshot_dir, "transactions")
    )


RECONCILE_FILES_WITH_RAW_ZONE_SQL = f"""
SELECT transaction_id, n_in_files, coalesce(n, 0) AS n_in_raw, first_path,
       CASE sign(n - n_in_files) WHEN -1 THEN 'short' WHEN 0 THEN 'ok' WHEN 1 THEN 'repeated' ELSE 'lost' END AS status
FROM (SELECT {sql.text(sql.field("transaction_id"))} AS transaction_id, count(*) AS n_in_files, min(path) AS first_path
      FROM {sql.file_records()} WHERE topic = 'transactions' GROUP BY ALL)
LEFT JOIN (SELECT transaction_id, count(*) AS n FROM raw_transactions GROUP BY ALL) USING (transaction_id)
WHERE transaction_id IS NOT NULL
"""


def landing_header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each distinct landing CSV header with its feed's schema for missing, extra or reordered columns."""
    return ingestion.detect_header_drift(landing_folder(spark, snapshot_dir))


LANDING_HEADER_DRIFT_SQL = f"""
SELECT topic, array_to_string(names, ',') AS header, n_files,
       [name FOR name IN expected IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(expected, name)] AS extra_columns,
       places <> list_sort(places) AS reordered
FROM (SELECT *, [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
      FROM (SELECT topic, {sql.csv_cells("lines[1]")} AS names, count(*) AS n_files,
                   if(topic = 'ads', {sql.AD_COLUMNS}, {sql.TRANSACTION_COLUMNS}) AS expected
            FROM (SELECT *, {sql.CSV_LINES} AS lines FROM {sql.LATEST_FILES})
            WHERE format = 'csv' AND topic IN ('transactions', 'ads') AND len(lines) > 0 GROUP BY ALL))
"""


def message_field_census(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect producer schema drift."""
    return ingestion.profile_json_fields(messages(spark, snapshot_dir))


MESSAGE_FIELD_CENSUS_SQL = f"""
SELECT topic, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_messages, min({sql.utc("sent_at")}) AS first_sent_at, max({sql.utc("sent_at")}) AS last_sent_at
FROM (SELECT topic, sent_at, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
      FROM (SELECT *, {sql.json_of_type("value", "OBJECT")} AS record FROM topic_messages))
GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize arrival delay in days per topic, showing how long date partitions keep receiving late data."""
    return ingestion.summarize_late_arrivals(messages(spark, snapshot_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT *, CASE WHEN days_late IS NOT NULL
               THEN sum(n_messages) OVER (dated ORDER BY days_late) / sum(n_messages) OVER dated END AS cumulative_share
FROM (SELECT topic, ({sql.utc("sent_at")}::DATE - {sql.date("dt")})::INTEGER AS days_late, count(*) AS n_messages
      FROM {sql.decoded_messages()} WHERE dt IS NOT NULL GROUP BY ALL)
WINDOW dated AS (PARTITION BY topic, days_late IS NULL)
"""


def cleansing_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the raw rows that cleansing drops as undated, removes as duplicates, fills with defaults and retains."""
    return quality.audit_cleansing(
        *(
            raw(spark, snapshot_dir, dataset)
            for dataset in ("transactions", "ads", "logs")
        )
    )


CLEANSING_AUDIT_SQL = f"""
SELECT dataset, n_raw, n_undated, n_filled, n_raw - n_undated - n_kept AS n_duplicates, n_kept, n_incomplete
FROM (
    SELECT 'transactions' AS dataset, count(*) AS n_raw, count(*) - count(date) AS n_undated,
           count(date) FILTER (user_id IS NULL OR total_amount IS NULL OR payment_method IS NULL) AS n_filled,
           (SELECT count(*) FROM {sql.transactions()}) AS n_kept,
           (SELECT count(*) FROM {sql.transactions()} WHERE is_incomplete) AS n_incomplete
    FROM {sql.typed_transactions()}
    UNION ALL
    SELECT 'ads', count(*), 0,
           count(*) - count(ad_name || platform || objective || impressions || clicks || conversions || ctr || cpc
                            || conversion_rate),
           (SELECT count(*) FROM {sql.cleansed_ads()}), 0
    FROM {sql.typed_ads()}
    UNION ALL
    SELECT 'logs', count(*), 0, 0, (SELECT count(*) FROM {sql.logs()}), 0 FROM raw_logs)
"""


def profile_raw_columns(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile missing, unparseable and distinct values in each raw transaction and ad column."""
    schemas = {"transactions": TRANSACTION_TYPES, "ads": AD_TYPES}
    return union_by_name(
        quality.profile_columns(name, raw(spark, snapshot_dir, name), schemas[name])
        for name in schemas
    )


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(value) - (SELECT count({column}) FROM {typed_sql}) AS n_unreadable,
           count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length
    FROM (SELECT {sql.text(column)} AS value FROM raw_{dataset})
    """
    for dataset, columns, typed_sql in (
        ("transactions", sql.TRANSACTION_COLUMNS, sql.typed_transactions()),
        ("ads", sql.AD_COLUMNS, sql.typed_ads()),
    )
    for column in columns
)


def conflicting_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find transaction IDs with conflicting duplicates, where deduplication loses information."""
    return quality.find_conflicting_transactions(
        raw(spark, snapshot_dir, "transactions")
    )


_DIFFERING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sql.TRANSACTION_COLUMNS[1:]
)
CONFLICTING_TRANSACTIONS_SQL = f"""
SELECT * REPLACE ([name FOR name IN differing_columns IF name IS NOT NULL] AS differing_columns)
FROM (SELECT transaction_id, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
             min(date) AS first_date, max(date) AS last_date, [{_DIFFERING}] AS differing_columns
      FROM {sql.transactions_with_defaults()} AS version WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
WHERE n_versions > 1
"""


def orphan_references(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find user and product IDs in the cleansed zone that are missing from the user and product exports."""
    return quality.find_orphan_references(
        cleansed(spark, snapshot_dir, "transactions"),
        cleansed(spark, snapshot_dir, "logs"),
        raw(spark, snapshot_dir, "users"),
        raw(spark, snapshot_dir, "products"),
    )


ORPHAN_REFERENCES_SQL = f"""
SELECT source, id, count(*) AS n_rows
FROM (SELECT 'transactions.user_id' AS source, nullif(user_id, -1) AS id
      FROM {sql.transactions()} ANTI JOIN raw_users ON user_id = raw_users.id
      UNION ALL
      SELECT 'transactions.product_id', product_id
      FROM {sql.transactions()} ANTI JOIN (SELECT id FROM raw_products) ON product_id = id
      UNION ALL
      SELECT 'logs.user_id', nullif(user_id, -1) FROM {sql.logs()} ANTI JOIN raw_users ON user_id = raw_users.id)
WHERE id IS NOT NULL GROUP BY ALL
"""
