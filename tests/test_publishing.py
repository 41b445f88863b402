import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    START,
    row_counts,
    data_files,
    to_local_path,
    collect_rows,
    stopping_at,
    write_files,
)
from zoneflow.plans import publish
from zoneflow.queries import publishing
from zoneflow.session import create_small_dataframe
from zoneflow.sources import topics
from zoneflow.sources.listing import SharedFolder
from zoneflow.sources.paths import WorkFolder
from zoneflow.sources.table import Table
from zoneflow.streaming.ingest import Watcher

SINGLE_AD_CSV = "ad_id,start_date\n1,2024-03-01\n"


def test_backfill_publishes_top_level_files_and_dead_letters_invalid_input(
    landing, lake
):
    files = {
        "ads.csv": SINGLE_AD_CSV + "2,2024-03-01,surplus\n",
        "2024/ads.csv": SINGLE_AD_CSV,
        "products.csv": SINGLE_AD_CSV,
        "ads.parquet": SINGLE_AD_CSV,
        "social_posts.json": "[{",
    }
    write_files(landing.root, files)
    publish.backfill(landing, lake.topics)
    assert collect_rows(lake.topics.read(["ads"]), "path") == [("ads.csv",)]
    assert set(collect_rows(publish.read_dead_letters(lake.topics))) == {
        ("ads.csv", 2, "2,2024-03-01,surplus", "too_many_fields"),
        ("products.csv", 0, None, "unrouted"),
        ("social_posts.json", 0, None, "unreadable"),
    }


def test_backfill_publishes_full_records_from_latest_file_version(spark, make_snapshot):
    versions = [
        ("_ads: 100%.csv", 0, "ad_id\nold\n"),
        ("_ads: 100%.csv", 1, 'extra,ad_id,ctr\n"é ""x""",a1\n'),
        (".social_posts.json", 0, '[{"post_id": 7, "tags": ["a"], "n": NaN}]'),
        ("server_logs.txt", 0, " [x] y \n"),
        ("../ads.csv", 0, SINGLE_AD_CSV),
    ]
    files = [
        dict(path=path, modified_at=START + dt.timedelta(day), content=text)
        for path, day, text in versions
    ]
    published = sorted(
        collect_rows(
            publishing.publish_landing_backfill(
                spark, make_snapshot(landing_files=files)
            )
        )
    )
    assert [(*message[:3], json.loads(message[3])) for message in published] == [
        (
            ".social_posts.json",
            "social_posts",
            "7",
            {"post_id": 7, "tags": ["a"], "n": None},
        ),
        ("_ads: 100%.csv", "ads", "a1", {"extra": 'é "x"', "ad_id": "a1", "ctr": None}),
        ("server_logs.txt", "logs", "[x] y", {"date": "", "content": "[x] y"}),
    ]


def test_explicit_topic_overrides_routing_and_missing_file_is_dead_lettered(
    landing, lake
):
    write_files(
        landing.root,
        {
            "ads [1].csv": SINGLE_AD_CSV,
            "a/logs.csv": SINGLE_AD_CSV,
            "other.csv": SINGLE_AD_CSV,
        },
    )
    publish.publish_files(
        landing, ["ads [1].csv", "gone.csv", "a/logs.csv"], lake.topics, "chosen"
    )
    assert sorted(
        collect_rows(lake.topics.read(["chosen", "ads"]), "topic", "path")
    ) == [
        ("chosen", "a/logs.csv"),
        ("chosen", "ads [1].csv"),
    ]
    assert collect_rows(publish.read_dead_letters(lake.topics), "path", "reason") == [
        ("gone.csv", "missing")
    ]


def test_scan_publishes_only_new_and_modified_files(landing, lake):
    write_files(
        landing.root,
        {
            "ads_same.csv": SINGLE_AD_CSV,
            "a/ads_touched.csv": SINGLE_AD_CSV,
            "ads_empty.csv": "",
        },
    )
    publish.publish_changes(landing, lake.topics, lake.manifest)
    os.utime(to_local_path(landing.root) / "a/ads_touched.csv", (1e9, 1e9))
    for _ in range(2):
        publish.publish_changes(landing, lake.topics, lake.manifest)
    assert sorted(collect_rows(lake.manifest.read(), "scan", "path", "n_messages")) == [
        (1, "a/ads_touched.csv", 1),
        (1, "ads_empty.csv", 0),
        (1, "ads_same.csv", 1),
        (2, "a/ads_touched.csv", 1),
    ]
    assert row_counts(lake.topics.read(["ads"]), "path") == {
        ("ads_same.csv",): 1,
        ("a/ads_touched.csv",): 2,
    }
    assert collect_rows(publish.read_dead_letters(lake.topics), "path", "reason") == [
        ("ads_empty.csv", "empty")
    ]


def test_uninterrupted_scan_does_not_read_claims_table(landing, lake, monkeypatch):
    tables_read, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: tables_read.append(table.path.name)
        or original_read(table, *args),
    )
    write_files(
        landing.root,
        {"ads.csv": SINGLE_AD_CSV, "ads_empty.csv": "", "products.csv": SINGLE_AD_CSV},
    )
    publish.publish_changes(landing, lake.topics, lake.manifest)
    assert tables_read == [lake.manifest.path.name]
    assert sorted(
        collect_rows(lake.manifest.read(), "path", "topic", "n_messages", "scan")
    ) == [
        ("ads.csv", "ads", 1, 1),
        ("ads_empty.csv", "ads", 0, 1),
        ("products.csv", None, 0, 1),
    ]


@pytest.mark.parametrize(
    "call", [2, 3], ids=["before the messages", "before the manifest"]
)
def test_interrupted_scan_publishes_each_file_exactly_once(landing, lake, call):
    write_files(landing.root, {"ads.csv": SINGLE_AD_CSV})
    with stopping_at(Table, "append", call):
        publish.publish_changes(landing, lake.topics, lake.manifest)
    write_files(landing.root, {"ads_later.csv": SINGLE_AD_CSV})
    publish.publish_changes(landing, lake.topics, lake.manifest)
    expected = {("ads.csv",): 1, ("ads_later.csv",): 1}
    assert (
        row_counts(lake.topics.read(), "path")
        == row_counts(lake.manifest.read(), "path")
        == expected
    )


def test_manifest_compaction_recovers_from_failure_without_republishing(
    landing, lake, monkeypatch
):
    monkeypatch.setattr(publish, "TIDY_EVERY", 2)

    def add_file_and_scan(number: int) -> None:
        write_files(landing.root, {f"ads_{number}.csv": SINGLE_AD_CSV})
        publish.publish_changes(landing, lake.topics, lake.manifest)

    write_files(landing.root, {"products.csv": SINGLE_AD_CSV})
    add_file_and_scan(1)
    with stopping_at(Table, "_overwrite_partitions"):
        add_file_and_scan(2)
    add_file_and_scan(3)
    add_file_and_scan(4)
    compacted_files = data_files(lake.manifest)
    publish.publish_changes(landing, lake.topics, lake.manifest)

    assert data_files(lake.manifest) == compacted_files and [
        len(names) for names in compacted_files.values()
    ] == [1, 1]
    entries = {(number, f"ads_{number}.csv"): 1 for number in range(1, 5)}
    assert row_counts(lake.manifest.read(), "scan", "path") == entries | {
        (1, "products.csv"): 1
    }
    assert row_counts(lake.topics.read(["ads"]), "path") == {
        (path,): 1 for _, path in entries
    }
    claim_files = to_local_path(lake.manifest.path).glob("_claims/format=*/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in claim_files] == [0]


def test_watcher_publishes_each_file_exactly_once_across_restarts(landing, lake):
    watcher = Watcher(landing, lake.topics, lake.manifest)
    write_files(landing.root, {"ads.csv": SINGLE_AD_CSV})
    with stopping_at(WorkFolder, "remove", call=3):
        watcher.start().awaitTermination()
    write_files(landing.root, {"day=1/deep/ads.csv": SINGLE_AD_CSV})
    os.utime(to_local_path(landing.root) / "day=1/deep/ads.csv", (1e9, 1e9))
    watcher.start().awaitTermination()
    assert row_counts(lake.topics.read(), "path") == {
        ("ads.csv",): 1,
        ("day=1/deep/ads.csv",): 1,
    }


def test_watcher_detects_modified_files_and_shares_manifest_with_scans(landing, lake):
    write_files(
        landing.root, {"ads_growing.csv": SINGLE_AD_CSV, "ads_same.csv": SINGLE_AD_CSV}
    )
    publish.publish_changes(landing, lake.topics, lake.manifest)
    with Watcher(landing, lake.topics, lake.manifest).running("1 second") as watcher:
        SharedFolder.at(landing.root).write(
            "ads_growing.csv", [SINGLE_AD_CSV.encode(), b"2,2024-03-02\n"]
        )
        watcher.catch_up()
        assert lake.topics.read().count() == 4
    publish.publish_changes(landing, lake.topics, lake.manifest)
    assert row_counts(lake.topics.read(), "path") == {
        ("ads_growing.csv",): 3,
        ("ads_same.csv",): 1,
    }


def test_files_are_published_or_dead_lettered_once_regardless_of_name(landing, lake):
    names = [
        "_ads.csv",
        "_old/ads.csv",
        ".ads.csv",
        "ads_2024-03-01T09:00:00.csv",
        "a\nb/ads {1}*.csv",
    ]
    write_files(
        landing.root,
        dict.fromkeys([*names, "products.csv"], SINGLE_AD_CSV) | {"ads_empty.csv": ""},
    )
    for _ in range(2):
        Watcher(landing, lake.topics, lake.manifest).start().awaitTermination()
    assert sorted(collect_rows(lake.topics.read(["ads"]), "path")) == sorted(zip(names))
    dead_letters_df = publish.read_dead_letters(lake.topics)
    assert sorted(collect_rows(dead_letters_df, "path", "reason")) == [
        ("ads_empty.csv", "empty"),
        ("products.csv", "unrouted"),
    ]


def test_messages_convert_to_and_from_kafka_schema(spark):
    message_df = create_small_dataframe(
        spark,
        [("ads", '{"é":1}', "ads.csv")],
        "topic string, value string, path string",
    )
    outgoing_df = topics.to_kafka(message_df)
    assert collect_rows(outgoing_df) == [("ads", '{"é":1}', (("path", b"ads.csv"),))]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    incoming_df = topics.from_kafka(
        create_small_dataframe(
            spark, [("ads", 2, 9, START, '{"é":1}'.encode())], schema
        )
    )
    assert collect_rows(
        incoming_df, "topic", "partition_id", "msg_offset", "value"
    ) == [("ads", 2, 9, '{"é":1}')]
    options = topics.KafkaTopics(spark, "broker.example:9092").read_options(
        ["ads", "logs"]
    )
    assert (options["subscribe"], options["startingOffsets"]) == (
        "ads,logs",
        "earliest",
    )
    assert (options["minPartitions"], options["maxRecordsPerPartition"]) == (
        "4",
        "250000",
    )
