"""Tests for legacy raw zone migration and user erasure. All data is synthetic; some files are deliberately malformed."""

import json

import pytest

from tests.helpers import (
    row_counts,
    data_files,
    make_df,
    to_local_path,
    noting_shuffles,
    collect_rows,
    count_rows_read,
    stopping_at,
    make_transaction,
    write_files,
)
from zoneflow.datasets import LOGS, SOCIAL_POSTS, TRANSACTIONS, USER_ACTIONS
from zoneflow.plans import cleanse, erase
from zoneflow.plans.migrate import Migration
from zoneflow.session import create_small_dataframe
from zoneflow.sources.old_raw_zone import OldRawZone
from zoneflow.sources.table import Table

LEGACY_FILES = {
    "transactions/2024-03-01/transactions.csv": 'date,transaction_id,content\r\n2024-03-01 9h,5" a,x,y\r\n2024-03-02,b',
    "transactions/2024-03-01/_transactions.csv": "date\n2024-03-01\n",
    "sauvegarde/2024-03-01/transactions.csv": "date\n2024-03-01\n",
    "ads/2024-03-01/ads.csv": "",
    "logs/2024-03-01/logs.csv": "log_id,user_id,timestamp\nl,7.0,2024-03-01 09:00:00\n",
    "logs/2024-03-02/logs.csv": "log_id\n",
    "logs/14/03/2024/logs.txt": '{"date": "14/03/2024", "content": "c"}\n\n{"date": "14/0',
    "logs/logs.csv": "content,date\nundated,\n",
    "social_logs/1970-01-01/posts.json": json.dumps(
        [{"post_id": "p", "timestamp": 0}] * 2
    ),
    "social_logs/1970-01-01/posts_2.json": '[{"post_id": "cut',
}


@pytest.fixture
def old(landing) -> OldRawZone:
    write_files(landing.root, LEGACY_FILES)
    return OldRawZone(landing.root)


def test_legacy_date_folders_parse_all_records_with_per_file_headers(old):
    assert row_counts(
        old.csv_records(),
        "dataset",
        "dt",
        "transaction_id",
        "user_id",
        "date",
        "content",
    ) == {
        ("transactions", "2024-03-01", '5" a', None, "2024-03-01 9h", None): 1,
        ("transactions", "2024-03-01", "b", None, "2024-03-02", None): 1,
        ("logs", "2024-03-01", None, None, None, None): 1,
    }


def test_migration_processes_each_record_exactly_once_after_interruption(
    spark, lake, old
):
    ingest_and_cleanse(spark, lake, TRANSACTIONS, make_transaction("already there"))
    migration = Migration(old, lake.raw)
    with stopping_at(Table, "_apply", call=6):
        migration.run()
    expected = {
        ("transactions", "2024-03-01", 1, 0, 1, 1),
        ("ads", "2024-03-01", 1, 0, 0, 0),
        ("user_actions", "2024-03-01", 1, 0, 1, 0),
        ("user_actions", "2024-03-02", 1, 0, 0, 0),
        ("logs", "14/03/2024", 1, 0, 1, 1),
        ("logs", None, 1, 0, 0, 1),
        ("social_logs", "1970-01-01", 2, 1, 2, 0),
    }
    assert (
        set(collect_rows(migration.run()))
        == set(collect_rows(migration.run()))
        == expected
    )
    assert sorted(collect_rows(lake.raw.read(TRANSACTIONS), "transaction_id")) == [
        ('5" a',),
        ("already there",),
    ]
    assert cleanse.rebuild(lake.raw, lake.cleansed, "user_actions") == 1
    assert collect_rows(lake.cleansed.read("user_actions"), "user_id") == [(7,)]
    assert sorted(collect_rows(migration.quarantine.read(), "reason", "text")) == [
        ("no_day", "undated,"),
        ("not_an_object", '{"date": "14/0'),
        ("wrong_day", "2024-03-02,b"),
    ]
    assert row_counts(migration.files.read(), "status") == {
        ("taken",): 7,
        ("skipped",): 2,
        ("unreadable",): 1,
    }
    assert all(
        (to_local_path(old.root) / path).read_bytes() == text.encode()
        for path, text in LEGACY_FILES.items()
    )


def ingest_and_cleanse(spark, lake, feed, *records: dict) -> None:
    df = make_df(spark, feed.raw_types, records)
    lake.raw.table(feed).append(df.withColumn("dt", feed.day(df[feed.day_field])))
    cleanse.rebuild(lake.raw, lake.cleansed, feed.topic)


def test_erasure_removes_all_and_only_target_user_data_after_interruption(spark, lake):
    versions = [
        make_transaction("shared", user_id="9.0"),
        make_transaction("shared", "2024-03-05"),
    ]
    others = [
        make_transaction("other", "2024-03-07", user_id=None),
        make_transaction("undated", None, user_id="9"),
    ]
    posts = [("a", 1, [9, None, 1, 8, 9, -1]), ("b", 9, [8]), ("c", None, None)]
    ingest_and_cleanse(spark, lake, TRANSACTIONS, *versions, *others)
    ingest_and_cleanse(
        spark,
        lake,
        LOGS,
        {"date": "é", "content": "user_id=9"},
        {"date": "é", "content": "user_id=1 user_id=9"},
    )
    ingest_and_cleanse(
        spark,
        lake,
        SOCIAL_POSTS,
        *(dict(post_id=p, user_id=u, mentions=m, timestamp="0") for p, u, m in posts),
    )
    ingest_and_cleanse(
        spark, lake, USER_ACTIONS, {"user_id": "1", "timestamp": "2024-03-01 09:00:00"}
    )
    users = erase.users_without_account(
        lake, create_small_dataframe(spark, [(1,), (None,)], "id bigint")
    )
    users = create_small_dataframe(spark, users.collect(), users.schema)
    tables = [lake.raw.table(TRANSACTIONS), lake.cleansed.table("transactions")]
    files_before = list(map(data_files, tables))

    with stopping_at(Table, "_overwrite_partitions", call=3):
        erase.erase_users(lake, users)
    erase.erase_users(lake, users)
    files_after = list(map(data_files, tables))
    assert [
        {day for day in new if new[day] == old.get(day)}
        for old, new in zip(files_before, files_after)
    ] == [
        {"2024-03-05", "2024-03-07"},
        {"2024-03-07"},
    ]
    assert sorted(collect_rows(tables[1].read(), "transaction_id", "user_id")) == [
        ("other", -1),
        ("shared", 1),
    ]
    assert sorted(collect_rows(lake.raw.read(SOCIAL_POSTS), "post_id", "mentions")) == [
        ("a", (None, 1, -1)),
        ("c", None),
    ]
    assert not any(
        b",9.0," in file.read_bytes()
        for file in to_local_path(lake.root).rglob("*.csv")
    )

    assert collect_rows(erase.erase_users(lake, users)) == [
        ("transactions", 0, 0, 0, 2, 2),
        ("logs", 0, 0, 0, 1, 1),
        ("social_logs", 0, 0, 0, 2, 2),
        ("user_actions", 0, 0, 0, 1, 1),
    ]
    assert list(map(data_files, tables)) == files_after


def test_erasure_shuffles_about_one_fingerprint_per_record(spark, lake):
    records = [
        make_transaction(f"t{n % 1990}", f"2024-03-0{1 + n % 3}", user_id=str(n))
        for n in range(2000)
    ]
    ingest_and_cleanse(
        spark,
        lake,
        TRANSACTIONS,
        *records,
        make_transaction("t3", None),
        make_transaction(None),
        make_transaction(""),
    )
    counts_before = row_counts(lake.cleansed.read("transactions"))
    assert cleanse.rebuild(lake.raw, lake.cleansed, "transactions", sifted=True) == 2003
    assert row_counts(lake.cleansed.read("transactions")) == counts_before

    with noting_shuffles(spark) as shuffle_counts:
        results = erase.erase_users(
            lake,
            create_small_dataframe(spark, [(0,), (100,), (101,)], "user_id bigint"),
        )
    assert collect_rows(results)[0] == ("transactions", 3, 3, 0, 2000, 1989)
    assert row_counts(lake.cleansed.read("transactions")) == row_counts(
        cleanse.CLEANERS["transactions"](lake.raw.read(TRANSACTIONS))
    )
    assert sum(shuffle_counts) < 1.2 * len(records)


def test_erasure_and_prefiltered_rebuild_scan_raw_files_once_per_step(spark, lake):
    records = [
        make_transaction(f"t{n % 1990}", f"2024-03-0{1 + n % 3}", user_id=str(n))
        for n in range(2000)
    ]
    ingest_and_cleanse(spark, lake, TRANSACTIONS, *records)
    users = create_small_dataframe(spark, [(100,), (101,), (102,)], "user_id bigint")
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    n_read = count_rows_read(
        spark,
        lambda: cleanse.rebuild(lake.raw, lake.cleansed, "transactions", sifted=True),
    )
    assert n_read // len(records) == 1
    # Six scans: three of raw (find partitions, rewrite, read back), one of staging, two of cleansed (before, after).
    assert (
        count_rows_read(spark, lambda: erase.erase_users(lake, users)) // len(records)
        == 6
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_erasure_retains_each_false_positive_exactly_once(spark, lake, monkeypatch):
    monkeypatch.setattr("zoneflow.operators.sieve.WORDS", 1)
    days = ["2024-03-01", "2024-03-02", "é", None]
    to_retain = [
        make_transaction(key, day, user_id=user)
        for key in ("a", None)
        for day in days
        for user in ("1", None)
    ] * 2
    to_erase = [
        make_transaction("a", day, user_id="100") for day in ("2024-03-01", "é", None)
    ]
    ingest_and_cleanse(spark, lake, TRANSACTIONS, *to_retain, *to_erase, {})
    ingest_and_cleanse(
        spark, lake, LOGS, {}, {}, {"date": "", "content": "user_id=100"}
    )

    results = erase.erase_users(lake, spark.range(100, 400).toDF("user_id"))
    assert collect_rows(results)[:2] == [
        ("transactions", 1, 3, 0, 33, 2),
        ("logs", 1, 1, 0, 2, 1),
    ]
    expected = make_df(spark, TRANSACTIONS.raw_types, [*to_retain, {}])
    assert row_counts(lake.raw.read(TRANSACTIONS).drop("dt")) == row_counts(expected)
    assert row_counts(lake.cleansed.read("transactions")) == row_counts(
        cleanse.CLEANERS["transactions"](expected)
    )


def test_erasure_fails_when_user_remains_in_unmigrated_folder(spark, lake):
    write_files(
        lake.raw.path, {"transactions/2024-03-01/transactions.csv": "user_id\n9\n"}
    )
    with pytest.raises(RuntimeError, match="still name erased users"):
        erase.erase_users(lake, create_small_dataframe(spark, [(9,)], "user_id bigint"))
