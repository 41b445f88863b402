"""Tests for how streaming tables handle late data, superseded records and mid-batch failures."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    START,
    row_counts,
    timestamp_at,
    data_files,
    to_local_path,
    make_message_rows,
    messages,
    collect_rows,
    stopping_at,
    make_transaction,
)
from zoneflow.queries.streams import stream_drop_recent_replays
from zoneflow.sources.paths import WorkFolder
from zoneflow.sources.table import NULL_PARTITION, Batch, Table
from zoneflow.streaming.increments import IncrementalTotals
from zoneflow.streaming.ingest import ReplayDeduplicator
from zoneflow.streaming.latency import LiveLatencyWindows, LiveUserResponseTimes
from zoneflow.streaming.survivors import (
    LiveAdsPerformance,
    LiveHashtagCounts,
    LiveTopProducts,
    LiveTransactions,
)
from zoneflow.streaming.visits import LivePurchaseMatches, LiveSessions

DAY_SECONDS = 86_400


@pytest.fixture
def deliver(spark, lake):
    """Return a function that publishes messages by topic and runs a job until it catches up.

    If ``fail_at`` is given, the job is first interrupted at that point and then restarted.
    """

    def publish_and_run(job, fail_at=None, **values_by_topic):
        rows = [
            row
            for topic, values in values_by_topic.items()
            for row in make_message_rows(topic, values)
        ]
        lake.topics.restore(messages(spark, rows))
        if fail_at:
            with stopping_at(*fail_at):
                job.follow(lake.topics).awaitTermination()
        job.follow(lake.topics).awaitTermination()

    return publish_and_run


def at(seconds: int) -> dt.datetime:
    return dt.datetime.fromisoformat(timestamp_at(seconds))


def test_late_duplicate_moves_transaction_to_earlier_partition(lake, deliver):
    job = LiveTransactions(lake.stream_folder("live"))
    deliver(
        job,
        transactions=[
            make_transaction("moves", "2024-03-05"),
            make_transaction(None, "2024-03-06"),
            "ping",
        ],
    )
    files_before = data_files(job.table)
    late_batch = [
        make_transaction("moves", "1999-01-01"),
        make_transaction("", "2024-03-07"),
        make_transaction("undated", "x"),
        "ping",
    ]
    deliver(job, (Table, "_overwrite_partitions"), transactions=late_batch)
    expected = {("moves", dt.date(1999, 1, 1)): 1, (None, dt.date(2024, 3, 6)): 1}
    assert row_counts(job.result(), "transaction_id", "date") == expected
    assert data_files(job.table)["2024-03-06"] == files_before["2024-03-06"]
    assert job.quarantine.read().count() == 2


def test_new_transaction_is_inserted_once_when_partition_overwrite_fails(lake, deliver):
    job = LiveTransactions(lake.stream_folder("live"))
    deliver(job, transactions=[make_transaction("moves", "2024-03-05")])
    late_batch = [make_transaction("moves"), make_transaction("new", "2024-03-09")]
    deliver(job, (Table, "_overwrite_partitions"), transactions=late_batch)
    assert row_counts(job.result(), "transaction_id") == {("moves",): 1, ("new",): 1}


def test_superseded_transaction_is_retracted_from_product_counts(lake, deliver):
    job = LiveTopProducts(lake.stream_folder("live"))
    deliver(
        job,
        transactions=[
            make_transaction("a", product_id=None),
            make_transaction("b"),
            make_transaction("b"),
        ],
    )
    deliver(
        job,
        (Table, "_apply", 2),
        transactions=[
            make_transaction("a", "2024-03-09", product_id="8"),
            make_transaction("b"),
        ],
    )
    assert sorted(collect_rows(job.result())) == [(1, 7, 1), (2, 8, 1)]
    deliver(job, transactions=[make_transaction("a", "2024-03-02")])
    assert json.loads((job.folder / "top-products.json").read_text()) == [
        {"product_id": "7", "count": 2}
    ]


def test_post_edit_retracts_previous_version_from_daily_hashtag_counts(lake, deliver):
    def make_post(post_id, seconds, *hashtags):
        return {
            "post_id": post_id,
            "hashtags": hashtags,
            "timestamp": timestamp_at(seconds),
        }

    job = LiveHashtagCounts(lake.stream_folder("live"))
    deliver(
        job,
        social_posts=[
            make_post("edited", 0, "#A", "#a", "#b"),
            make_post("kept", 2 * DAY_SECONDS, "#a"),
        ],
    )
    deliver(
        job,
        (WorkFolder, "remove"),
        social_posts=[
            make_post("edited", 2 * DAY_SECONDS, "#A"),
            make_post("kept", DAY_SECONDS, "#old"),
        ],
    )
    assert collect_rows(job.result()) == [(dt.date(2024, 3, 3), "#a", 2)]


def test_ad_with_earlier_start_date_replaces_ranked_ad(lake, deliver):
    def make_ad(name, platform, day, ctr):
        return {
            "ad_name": name,
            "platform": platform,
            "start_date": f"2024-03-0{day}",
            "ctr": ctr,
        }

    job = LiveAdsPerformance(lake.stream_folder("live"))
    deliver(
        job,
        ads=[
            make_ad("a", "web", 5, 90),
            make_ad("a", "app", 5, 1),
            make_ad("b", "web", 5, 3),
        ],
    )
    deliver(job, ads=[make_ad("a", "web", 1, 2), make_ad("b", "web", 9, 99)])
    assert sorted(collect_rows(job.result())) == [(1, "b", 3.0), (2, "a", 1.5)]


def test_ads_batch_writes_only_updated_ads(lake, deliver):
    job = LiveAdsPerformance(lake.stream_folder("live"))
    deliver(
        job,
        ads=[
            {"ad_name": f"ad {number}", "start_date": "2024-03-05", "ctr": 1}
            for number in range(50)
        ],
    )
    deliver(job, ads=[{"ad_name": "ad 7", "start_date": "2024-03-01", "ctr": 9}])
    assert job.output_mode == "update" and job.rates.table.read().count() == 51
    assert min(collect_rows(job.result())) == (1, "ad 7", 9.0)


def test_incremental_totals_avoid_full_rewrite_for_small_batches(spark, lake):
    totals = IncrementalTotals(
        lake.root / "totals",
        "id bigint, n bigint",
        {"n": F.sum},
        keep="n <> 0",
        fan_in=2,
    )

    def get_file_sizes() -> dict:
        return {
            file: file.stat().st_size
            for file in to_local_path(totals.path).glob("level=*/*.parquet")
        }

    totals.add(spark.range(100_000).selectExpr("id", "1 AS n"), Batch("writer", 7))
    sizes_before = get_file_sizes()
    for batch_id in (8, 9, 9, 10, 11):
        totals.add(
            spark.range(40).selectExpr("id", f"if(id = {batch_id}, -4, 1) AS n"),
            Batch("writer", batch_id),
        )
        bytes_written = sum(
            size for file, size in get_file_sizes().items() if file not in sizes_before
        )
        assert bytes_written < sum(sizes_before.values()) / 50
    assert row_counts(totals.read(), "n") == {(1,): 100_000 - 40, (5,): 36}
    assert row_counts(totals.table.read(), "level") == {(3,): 100_000, (2,): 40}


def make_request_log(seconds: int, fields: str) -> dict:
    return {
        "date": timestamp_at(seconds)[:10],
        "content": f"[{timestamp_at(seconds)}] {fields}",
    }


def test_response_times_are_deduplicated_across_batches(lake, deliver):
    job = LiveUserResponseTimes(lake.stream_folder("live"))
    first_batch = [
        make_request_log(0, "user_id=1 response_time=1s"),
        make_request_log(0, "user_id=2"),
        make_request_log(0, "response_time=1s"),
    ]
    second_batch = [
        make_request_log(9, "user_id=1 response_time=1.0s"),
        make_request_log(0, "response_time=2s"),
    ]
    deliver(job, logs=first_batch)
    deliver(job, (WorkFolder, "remove"), logs=second_batch)
    assert row_counts(job.result()) == {
        (1, 1, 1.0): 1,
        (2, 0, None): 1,
        (None, 2, 1.5): 1,
    }


def test_late_request_updates_its_event_time_windows(lake, deliver):
    job = LiveLatencyWindows(lake.stream_folder("live"))
    deliver(
        job,
        logs=[
            make_request_log(0, "response_time=1s"),
            make_request_log(90 * DAY_SECONDS, "response_time=9s"),
        ],
    )
    deliver(
        job,
        logs=[
            make_request_log(0, "response_time=1s"),
            make_request_log(900, "response_time=3s"),
        ],
    )
    assert sorted(
        collect_rows(job.result(), "window_start", "n_requests", "avg_response_time")
    )[:5] == [
        (at(-2700), 1, 1.0),
        *((at(start), 2, 2.0) for start in (-1800, -900, 0)),
        (at(900), 1, 3.0),
    ]


def make_action(seconds: int, user: int = 1, name: str = "purchase") -> dict:
    return {
        "log_id": "shared",
        "user_id": user,
        "action": name,
        "timestamp": timestamp_at(seconds),
    }


def test_late_action_merges_sessions_across_midnight(lake, deliver):
    job = LiveSessions(lake.stream_folder("live"))
    deliver(
        job,
        user_actions=[
            make_action(-1900),
            make_action(1700),
            make_action(3501),
            make_action(9 * DAY_SECONDS),
            make_action(0, user=-1),
        ],
    )
    files_before = data_files(job.table)
    deliver(
        job,
        (WorkFolder, "remove"),
        user_actions=[
            make_action(-100),
            make_action(1700),
            make_action(1700, name="logout"),
        ],
    )
    assert sorted(collect_rows(job.result())) == [
        (1, at(-1900), at(1700), 4),
        (1, at(3501), at(3501), 1),
        (1, at(9 * DAY_SECONDS), at(9 * DAY_SECONDS), 1),
    ]
    assert data_files(job.table)["2024-03-10"] == files_before["2024-03-10"]


def test_very_late_action_prunes_partitions_and_still_extends_long_session(
    lake, deliver, monkeypatch
):
    job = LiveSessions(lake.stream_folder("live"))
    original_read = Table.read
    partitions_read = set()
    long_session_actions = [
        make_action(seconds, user=2) for seconds in range(1800, 4 * DAY_SECONDS, 1800)
    ]
    deliver(
        job,
        user_actions=[make_action(day * DAY_SECONDS) for day in range(20)]
        + long_session_actions,
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, days: partitions_read.update(days)
            or original_read(table, days),
        )
        deliver(job, user_actions=[make_action(60), make_action(60, user=2)])
    assert max(partitions_read - {NULL_PARTITION}) == "2024-03-02"
    expected = [
        (1, at(0), at(60), 2),
        (2, at(60), at(4 * DAY_SECONDS - 1800), len(long_session_actions) + 1),
    ]
    assert sorted(collect_rows(job.result().filter("n_actions > 1"))) == expected


def test_purchases_match_transactions_regardless_of_arrival_order(lake, deliver):
    job = LivePurchaseMatches(lake.stream_folder("live"))
    deliver(
        job,
        user_actions=[make_action(-1), make_action(0, user=2)],
        transactions=[make_transaction("early", timestamp_at(5 * DAY_SECONDS + 9))],
    )
    transaction_times = [("a", 5), ("a", 6), ("b", 599), ("c", 600), ("", 1)]
    transactions = [
        make_transaction(transaction_id, timestamp_at(seconds))
        for transaction_id, seconds in transaction_times
    ]
    deliver(
        job,
        (Table, "upsert"),
        user_actions=[make_action(5 * DAY_SECONDS - 9)],
        transactions=transactions,
    )
    assert sorted(collect_rows(job.result())) == [
        (1, at(-1), 2, at(5)),
        (1, at(5 * DAY_SECONDS - 9), 1, at(5 * DAY_SECONDS + 9)),
        (2, at(0), 0, None),
    ]


def make_timed_messages(
    *timed_values: tuple[int, str | None], topic: str = "ads"
) -> list[dict]:
    rows = make_message_rows(topic, [value for _, value in timed_values])
    return [
        {**row, "sent_at": START + dt.timedelta(hours=hours)}
        for row, (hours, _) in zip(rows, timed_values)
    ]


def test_replay_deduplicator_evicts_expired_state(spark, lake):
    job = ReplayDeduplicator(lake.stream_folder("filter"), by_sent_at=True)
    for rows in (
        make_timed_messages((0, "a"), (1, "b")),
        make_timed_messages((23, "a"), (200, "c")),
        make_timed_messages((201, "a")),
    ):
        lake.topics.restore(messages(spark, rows))
        query = job.follow(lake.topics)
        query.awaitTermination()
    assert row_counts(job.result(), "value") == {("a",): 2, ("b",): 1, ("c",): 1}
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_replay_deduplicator_allows_unbounded_lateness_by_default(spark, lake):
    job = ReplayDeduplicator(lake.stream_folder("filter"))
    for rows in (
        make_timed_messages((900, "a")),
        make_timed_messages((0, "late"), (1, "a")),
    ):
        lake.topics.restore(messages(spark, rows))
        job.follow(lake.topics).awaitTermination()
    assert row_counts(job.result(), "value") == {("a",): 1, ("late",): 1}


def test_replay_deduplicator_reduces_duplicates_before_stateful_operator(spark, lake):
    job = ReplayDeduplicator(lake.stream_folder("filter"), by_sent_at=True)
    lake.topics.restore(
        messages(spark, make_timed_messages(*[(2, "hot")] * 3000, (1, "hot"))).coalesce(
            1
        )
    )
    query = job.follow(lake.topics)
    query.awaitTermination()
    assert collect_rows(job.result(), "sent_at") == [(at(3600),)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_recent_replays_are_deduplicated_without_losing_distinct_values(
    spark, make_snapshot
):
    rows = make_timed_messages(
        (0, "old"), (99, "x"), (99, ""), (100, None), (101, "x"), (122, "x")
    ) + make_timed_messages((100, "x"), topic="Ads")
    assert sorted(
        collect_rows(
            stream_drop_recent_replays(spark, make_snapshot(topic_messages=rows))
        )
    ) == [
        ("Ads", "x", 1, 1),
        ("ads", "", 1, 1),
        ("ads", "old", 1, 1),
        ("ads", "x", 3, 1),
    ]
