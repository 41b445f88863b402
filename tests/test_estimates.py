"""Compare approximate results with exact values at user cardinalities that exceed sketch capacity."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import row_counts, make_df, collect_rows
from zoneflow.analytics import estimates
from zoneflow.datasets import LOGS
from zoneflow.queries import estimates as queries


def test_active_user_estimates_handle_date_gaps(spark, make_snapshot):
    start_date = dt.date(2024, 2, 20)
    users = {
        start_date + dt.timedelta(day): range(day * 3000, day * 3000 + 20_000)
        for day in (0, 1, 6, 7, 27, 28, 90)
    }
    log_rows = [
        {"date": str(day), "content": f"user_id={user}"}
        for day in users
        for user in users[day]
    ]
    log_rows += [
        {"date": "2024-02-30", "content": "user_id=1"},
        {"date": "2024-02-22", "content": "boot"},
        {},
    ]
    actual = collect_rows(
        queries.approx_active_users(spark, make_snapshot(raw_logs=log_rows))
    )
    assert sorted(day for day, *_ in actual) == list(users)
    for day, *estimated in actual:
        exact = [
            len({u for d in users if 0 <= (day - d).days < window for u in users[d]})
            for window in (1, 7, 28)
        ]
        assert estimated == pytest.approx(exact, rel=0.03)


def test_sketch_upsert_handles_late_and_duplicate_records(spark, lake):
    table = estimates.user_sketch_table(lake.root / "sketches")
    for users in ("12", "23", "23"):
        log_rows = [
            {"date": "2024-03-01", "content": f"user_id={user}"} for user in users
        ]
        estimates.upsert_user_sketches(make_df(spark, LOGS.raw_types, log_rows), table)
    assert table.read().count() == 1
    assert row_counts(estimates.estimate_active_users(table.read()), "users_1d") == {
        (3,): 1
    }


def test_latency_quantiles_are_observed_values_within_rank_error(spark, make_snapshot):
    rng = random.Random(7)
    n_requests = {1: 1, 2: 2, 3: 21, None: 60_000}
    latencies = {
        user: [rng.randint(1, 90_000) / 1000 for _ in range(n)]
        for user, n in n_requests.items()
    }
    log_rows = [
        {"content": f"user_id={user} response_time={latency}s"}
        for user in latencies
        for latency in latencies[user]
    ]
    log_rows.append({"content": "user_id=4"})
    actual = collect_rows(
        queries.approx_user_latency_quantiles(spark, make_snapshot(raw_logs=log_rows))
    )
    assert {user: n for user, n, *_ in actual} == {
        user: len(latencies[user]) for user in latencies
    }
    for user, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.95), quantiles):
            assert value in latencies[user]
            assert (
                sum(latency <= value for latency in latencies[user])
                >= (probability - 0.01) * n
            )
            assert (
                sum(latency < value for latency in latencies[user])
                <= (probability + 0.01) * n
            )


def test_frequent_products_normalize_ids_and_skip_invalid_values(spark, make_snapshot):
    raw_id_counts = Counter(
        {"7": 10, "7.0": 10, "8": 3000, "junk": 900, None: 900}
    ) + Counter(map(str, range(100, 7080)))
    snapshot = make_snapshot(
        raw_transactions=[{"product_id": raw_id} for raw_id in raw_id_counts.elements()]
    )
    assert sorted(collect_rows(queries.approx_frequent_products(spark, snapshot))) == [
        (7, 20, 10_000),
        (8, 3000, 10_000),
    ]


def test_audience_overlaps_including_an_empty_feed(spark, make_snapshot):
    users = {
        "actions": set(range(90_000)),
        "logs": set(),
        "posts": {1, 2, 2**60},
        "transactions": set(range(60_000, 140_000)),
    }
    snapshot = make_snapshot(
        user_actions=[{"user_id": user} for user in [*users["actions"], None, -1]],
        raw_social_posts=[{"user_id": user} for user in [*users["posts"], 1, -1]],
        raw_transactions=[{"user_id": f"{user}.0"} for user in users["transactions"]],
    )
    assert collect_rows(queries.approx_audience_overlap(spark, snapshot)) == [
        (
            a,
            b,
            *(
                pytest.approx(len(group), rel=0.03, abs=2)
                for group in (users[a], users[b], users[a] & users[b])
            ),
        )
        for a, b in combinations(users, 2)
    ]
