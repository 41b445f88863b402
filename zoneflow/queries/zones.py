"""Zone-level jobs: reading and migrating a legacy raw zone, and erasing user data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zoneflow.plans import cleanse, erase
from zoneflow.plans.migrate import Migration
from zoneflow.queries import sql
from zoneflow.queries.inputs import lake_with_raw_zone, new_lake, open_snapshot, raw
from zoneflow.scratch import scratch_folder
from zoneflow.session import run_in_parallel
from zoneflow.sources.old_raw_zone import OldRawZone
from zoneflow.sources.snapshot import restore_files


def _restore_old_zone(spark: SparkSession, snapshot_dir: str) -> OldRawZone:
    files_df = open_snapshot(spark, snapshot_dir).table("raw_zone_files")
    return OldRawZone(
        restore_files(files_df, scratch_folder(spark, "old-zone").path).root,
        escaped=True,
    )


def read_bare_day_folders(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read CSV records from a legacy consumer's raw zone, mapping columns by each file's own header."""
    return _restore_old_zone(spark, snapshot_dir).csv_records()


_OLD_FILES = r"""(
    SELECT path, content, NULL AS modified_at, split_part(path, '/', 1) AS topic, split_part(path, '.', -1) AS format
    FROM raw_zone_files
    WHERE regexp_matches(path, '/[^_./][^/]*[.]\w+$') AND topic || '.' || format
          IN ('transactions.csv', 'ads.csv', 'logs.csv', 'logs.txt', 'social_logs.json'))"""


def _cell(name: str) -> str:
    return f"nullif(cells[list_position(names, '{name}')], '')"


_OWNERS = {
    **dict.fromkeys(sql.TRANSACTION_COLUMNS, ["transactions"]),
    **dict.fromkeys(sql.AD_COLUMNS, ["ads"]),
    "date": ["transactions", "logs"],
    "content": ["logs"],
}
READ_BARE_DAY_FOLDERS_SQL = f"""
SELECT path, topic AS dataset, split_part(path, '/', 2) AS dt,
       {", ".join(f"if(topic IN {datasets}, {_cell(name)}, NULL) AS {name}" for name, datasets in _OWNERS.items())}
FROM {sql.csv_records(_OLD_FILES)} WHERE len(split(path, '/')) = 3
"""


def migrate_old_raw_zone(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Migrate a legacy consumer's raw zone into the current one and return counts per date partition."""
    return Migration(_restore_old_zone(spark, snapshot_dir), new_lake(spark).raw).run()


_OLD_MESSAGES = f"""(
    SELECT path, 'social_posts' AS topic,
           unnest(json_extract({sql.json_of_type("content", "ARRAY")}, '$[*]'))::VARCHAR AS value
    FROM {_OLD_FILES} WHERE format = 'json'
    UNION ALL
    SELECT path, 'logs', unnest(regexp_extract_all(content, '[^\\r\\n]+')) FROM {_OLD_FILES} WHERE format = 'txt')"""
MIGRATE_OLD_RAW_ZONE_SQL = f"""
WITH files AS (
    SELECT path, nullif(array_to_string(split(path, '/')[2:-2], '/'), '') AS dt,
           if(topic = 'logs' AND list_contains({sql.csv_cells("lines[1]")}, 'log_id'), 'user_actions', topic)
               AS dataset,
           format = 'json' AND {sql.json_of_type("content", "ARRAY")} IS NULL AS is_unreadable
    FROM (SELECT *, if(format = 'csv', {sql.CSV_LINES}, NULL) AS lines FROM {_OLD_FILES})
), records AS (
    SELECT path, CASE WHEN topic = 'transactions' THEN {sql.first_word(_cell("date"))}
                      WHEN topic = 'ads' THEN {sql.first_word(_cell("start_date"))}
                      WHEN list_contains(names, 'log_id') THEN {sql.first_word(_cell("timestamp"))}
                      ELSE {_cell("date")} END AS own_day
    FROM {sql.csv_records(_OLD_FILES)}
    UNION ALL
    SELECT path, dt FROM {sql.decoded_messages(_OLD_MESSAGES)}
)
SELECT dataset, dt, count(DISTINCT path) AS n_files, count(DISTINCT path) FILTER (is_unreadable) AS n_unreadable,
       count(*) FILTER (own_day = dt) AS n_landed, count(records.path) - n_landed AS n_quarantined
FROM files LEFT JOIN records USING (path) GROUP BY dataset, dt
"""


def erase_deleted_users(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Erase users who no longer have an account and return deleted, edited and remaining row counts per dataset."""
    datasets = [feed.topic for feed in erase.PERSONAL_DATA_FEEDS]
    lake = lake_with_raw_zone(spark, snapshot_dir, *datasets)
    run_in_parallel(
        spark,
        [
            partial(cleanse.rebuild, lake.raw, lake.cleansed, name, sifted=True)
            for name in datasets
        ],
    )
    return erase.erase_users(
        lake, erase.users_without_account(lake, raw(spark, snapshot_dir, "users"))
    )


def _is_erased(user: str) -> str:
    return f"coalesce({user} <> -1 AND NOT list_contains(accounts, {user}), false)"


def _erasure_sql(
    dataset: str, table: str, user: str, cleanse_fn, mentions: str = "[]::BIGINT[]"
) -> str:
    flagged = f"""(
        SELECT *, {user} AS owner, {_is_erased("owner")} AS is_deleted,
               len([id FOR id IN {mentions} IF {_is_erased("id")}]) > 0 AS loses_mention
        FROM (SELECT *, (SELECT coalesce(list(id) FILTER (id IS NOT NULL), []) FROM raw_users) AS accounts
              FROM {table}))"""
    return f"""
        SELECT '{dataset}' AS dataset, count(DISTINCT owner) FILTER (is_deleted) AS n_users,
               count(*) FILTER (is_deleted) AS n_deleted,
               count(*) FILTER (loses_mention AND NOT is_deleted) AS n_edited, count(*) - n_deleted AS n_raw,
               (SELECT count(*) FROM {cleanse_fn(f"(FROM {flagged} WHERE NOT is_deleted)")}) AS n_cleansed
        FROM {flagged}"""


ERASE_DELETED_USERS_SQL = " UNION ALL ".join(
    [
        _erasure_sql(
            "transactions",
            "raw_transactions",
            sql.parse_integer("user_id"),
            sql.transactions,
        ),
        _erasure_sql("logs", "raw_logs", sql.LOG_USER, sql.logs),
        _erasure_sql(
            "social_logs", "raw_social_posts", "user_id", sql.posts, "mentions"
        ),
        _erasure_sql("user_actions", "user_actions", "user_id", sql.actions),
    ]
)
