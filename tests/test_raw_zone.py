"""Tests for landing messages in the raw zone. The messages are synthetic, and some are deliberately malformed."""

import csv
import json
from collections import Counter
from dataclasses import replace

import pytest

from tests.helpers import (
    row_counts,
    data_files,
    to_local_path,
    make_message_rows,
    messages,
    make_raw_transactions,
    collect_rows,
    stopping_at,
    make_transaction,
    write_files,
)
from zoneflow.datasets import FEEDS, LOGS, SOCIAL_POSTS, TRANSACTIONS
from zoneflow.operators.messages import decode, decode_feed
from zoneflow.plans import land, maintain
from zoneflow.queries import landing as queries
from zoneflow.sources.formats import JSON_ARRAYS
from zoneflow.sources.paths import LakePath
from zoneflow.sources.table import Table

INVALID_MESSAGES = {
    None: "no_value",
    "": "no_value",
    '{"date": "2024-03-01"': "not_an_object",
    "null": "not_an_object",
    json.dumps(json.dumps(make_transaction("twice"))): "not_an_object",
    '{"date": " 2024-03-01"}': "no_day",
    '{"date": NaN, "inner": {"date": "2024-03-01"}}': "no_day",
}


def test_records_land_verbatim_in_csv_with_header(spark, lake):
    payload = '{"total_amount": 12345678.90, "x": 1, "date": "2024-02-30 9h", "payment_method": " a,\\"b\\"\\r\\n\\\\"}'
    for _ in range(2):
        land.land(
            messages(spark, make_message_rows("transactions", [payload])),
            lake.raw,
            [TRANSACTIONS],
        )
    record = (None, None, None, "2024-02-30 9h", None, "12345678.90", ' a,"b"\r\n\\')
    assert row_counts(lake.raw.read(TRANSACTIONS)) == {("2024-02-30", *record): 2}
    with next(
        to_local_path(lake.raw.path).glob("transactions/dt=2024-02-30/*.csv")
    ).open(newline="") as file:
        assert list(csv.reader(file)) == [
            list(TRANSACTIONS.raw_types),
            [field or "" for field in record],
        ]


def test_quarantine_stores_each_rejected_message_once(spark, lake):
    rows = make_message_rows(
        "transactions", [*INVALID_MESSAGES, make_transaction("t")]
    ) + make_message_rows("Ads", ["?"])
    messages_df = messages(spark, rows)
    for _ in range(2):
        land.quarantine(decode(messages_df), lake.raw)
    assert row_counts(lake.raw.quarantine.read(), "value", "reason") == Counter(
        INVALID_MESSAGES.items()
    )


def test_repairable_messages_are_republished_once(spark, lake):
    log_record = {"date": "2024-03-01", "content": "on the wrong topic"}
    messages_df = messages(
        spark,
        make_message_rows("transactions", INVALID_MESSAGES)
        + make_message_rows("ads", [log_record]),
    )
    land.quarantine(decode(messages_df), lake.raw)
    for _ in range(2):
        land.resend_repaired(lake.raw, lake.topics)
    assert sorted(collect_rows(lake.topics.read(), "topic", "value")) == [
        ("logs", json.dumps(log_record)),
        ("transactions", json.dumps(make_transaction("twice"))),
    ]


def test_large_posts_partition_is_split_into_multiple_json_array_files(spark, lake):
    post = {
        "post_id": "p",
        "user_id": "7",
        "content": "été 😀",
        "hashtags": ["a", None],
        "timestamp": 1709337599999,
    }
    table = replace(
        lake.raw.table(SOCIAL_POSTS),
        file_format=replace(JSON_ARRAYS, max_file_bytes=2000),
    )
    table.append(
        decode_feed(
            messages(spark, make_message_rows("social_posts", [post] * 50)),
            SOCIAL_POSTS,
        )
    )
    file_contents = [
        file.read_text("utf-8")
        for file in to_local_path(table.path).glob("dt=2024-03-01/*.json")
    ]
    assert len(file_contents) > 2 and all("été 😀" in text for text in file_contents)
    expected_post = {
        **post,
        "user_id": None,
        "mentions": None,
        "timestamp": "1709337599999",
    }
    assert [element for text in file_contents for element in json.loads(text)] == [
        expected_post
    ] * 50

    maintain.compact(lake.raw.table(SOCIAL_POSTS))
    (compacted_file,) = table.folders()["2024-03-01"].children()
    assert (
        compacted_file.name.endswith(".json")
        and json.loads(compacted_file.read_text()) == [expected_post] * 50
    )


def test_logs_land_as_one_json_object_per_line(spark, make_snapshot):
    log_records = [
        {"date": "14/03/2024", "content": "a\nb\N{LINE SEPARATOR}é"},
        {"date": "x" * 300, "content": ""},
        {"date": "2024-03-01", "content": None},
    ]
    snapshot = make_snapshot(
        topic_messages=make_message_rows("logs", [*log_records, {"date": ""}, None])
    )
    actual = sorted(collect_rows(queries.land_logs_jsonl(spark, snapshot)))
    assert [row[:3] for row in actual] == sorted(
        (record["date"], *record.values()) for record in log_records
    )
    for _, date, content, line in actual:
        assert (
            json.loads(line) == {"date": date, "content": content}
            and len(line.splitlines()) == 1
        )


@pytest.mark.parametrize("call", [2, 8])
def test_consumer_lands_messages_exactly_once_across_restarts(spark, lake, call):
    records = [
        make_transaction("t"),
        {"start_date": "2024-03-01"},
        {"date": "junk"},
        {"timestamp": 0},
    ]
    rows = [
        row
        for feed, record in zip(FEEDS, records)
        for row in make_message_rows(feed.topic, [record, record, "ping"])
    ]
    lake.topics.restore(messages(spark, rows))
    with stopping_at(LakePath, "move_to", call):
        lake.consumer.follow(lake.topics).awaitTermination()
    for _ in range(2):
        lake.consumer.follow(lake.topics).awaitTermination()
    assert [lake.raw.read(feed).count() for feed in FEEDS] == [2] * 4
    assert lake.raw.quarantine.read().count() == 4
    assert row_counts(
        lake.raw.receipts.read(), "n_landed", "n_rejected", "last_offset"
    ) == {(2, 1, 2): 4}


def test_consumer_started_on_empty_broker_receives_first_message(spark, lake):
    query = lake.consumer.follow(lake.topics, every="100 milliseconds")
    try:
        query.processAllAvailable()
        lake.topics.restore(
            messages(spark, make_message_rows("logs", [{"date": "d", "content": "c"}]))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(lake.raw.read(LOGS)) == [("d", "d", "c")]


def test_non_hive_date_directories_are_read_using_csv_headers(spark, lake):
    table = lake.raw.table(TRANSACTIONS)
    table.append(make_raw_transactions(spark, make_transaction("own")))
    files = {
        "2024-03-02/transactions.csv": "date,transaction_id\r\n2024-03-02,a\r\n",
        "2024-03-03/transactions.csv": "transaction_id,canal,date\r\nb,web,2024-03-03,surplus\r\n",
    }
    write_files(table.path, files)
    assert sorted(
        collect_rows(lake.raw.read(TRANSACTIONS), "dt", "transaction_id")
    ) == [
        ("2024-03-01", "own"),
        ("2024-03-02", "a"),
        ("2024-03-03", "b"),
    ]


def test_load_missing_days_recovers_from_failure_and_is_idempotent(spark, lake):
    table = lake.raw.table(TRANSACTIONS)
    table.append(make_raw_transactions(spark, make_transaction("stored", "1")))
    source_df = make_raw_transactions(
        spark, *(make_transaction("offered", day) for day in "1223")
    )
    with stopping_at(LakePath, "move_to", call=3):
        maintain.load_missing_days(table, source_df)
    maintain.load_missing_days(table, source_df)
    files_before = data_files(table)
    maintain.load_missing_days(table, source_df)
    assert data_files(table) == files_before
    assert row_counts(table.read(), "dt", "transaction_id") == {
        ("1", "stored"): 1,
        ("2", "offered"): 2,
        ("3", "offered"): 1,
    }


def test_compaction_sizes_files_skips_compacted_partitions_and_recovers_from_failure(
    spark, lake
):
    table = lake.raw.table(TRANSACTIONS)
    table.append(make_raw_transactions(spark, make_transaction("t", "compact")))
    for _ in range(4):
        table.append(
            make_raw_transactions(
                spark,
                make_transaction("t", "small"),
                *[make_transaction("t", "large")] * 100
            )
        )
    counts_before = row_counts(table.read())
    files_before = data_files(table)
    with stopping_at(Table, "_overwrite_partitions"):
        maintain.compact(table, target_bytes=4000)
    maintain.compact(table, target_bytes=4000)
    files_after = data_files(table)
    assert {day: len(files) for day, files in files_after.items()} == {
        "compact": 1,
        "small": 1,
        "large": 3,
    }
    assert (
        files_after["compact"] == files_before["compact"]
        and row_counts(table.read()) == counts_before
    )


def test_compaction_query_counts_all_rows(spark, make_snapshot):
    log_records = [
        {"date": date, "content": "é" * n or None}
        for date in ("a/b", "é", "", None)
        for n in range(9)
    ]
    partition_stats = queries.compact_raw_zone(
        spark, make_snapshot(raw_logs=log_records)
    ).collect()
    assert {
        (row.dt, row.n_rows, row.n_chars, row.files_after) for row in partition_stats
    } == {
        ("a/b", 9, 36, 1),
        ("é", 9, 36, 1),
        (None, 18, 72, 1),
    }
    assert all(row.files_before > 1 for row in partition_stats)
