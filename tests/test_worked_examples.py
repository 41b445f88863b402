"""Tests for analytical queries on small synthetic datasets with hand-computed expected results."""

import datetime as dt

from tests.helpers import (
    timestamp_at,
    make_message_rows,
    collect_rows,
    make_transaction,
)
from zoneflow.queries import ads, quality, sales, site

HOUR_SECONDS = 3600


def march_date(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def test_hour_is_flagged_slow_only_above_twice_trailing_24h_mean(spark, make_snapshot):
    requests = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 1),
        (HOUR_SECONDS, 2),
        (24 * HOUR_SECONDS, 3),
        (25 * HOUR_SECONDS, 5),
        (50 * HOUR_SECONDS, 99),
    ]
    log_records = [
        {"content": f"[{timestamp_at(seconds)}] response_time={latency}s"}
        for seconds, latency in requests
    ]
    result_df = site.slow_hours(
        spark, make_snapshot(raw_logs=[*log_records, {"content": "response_time=9s"}])
    )
    assert [row[1:] for row in sorted(collect_rows(result_df))] == [
        (3, 1, None, False),
        (1, 2, 1, False),
        (1, 3, 1.25, True),
        (1, 5, 2.5, False),
        (1, 99, None, False),
    ]


def test_retention_counts_distinct_buyers_per_week_starting_monday(
    spark, make_snapshot
):
    purchases = [
        ("1", 4),
        ("2", 10),
        ("1", 11),
        ("1", 12),
        ("2", 25),
        ("3", 11),
        (None, 4),
    ]
    rows = [
        make_transaction(f"t{n}", str(march_date(day)), user_id=user)
        for n, (user, day) in enumerate(purchases)
    ]
    assert sorted(
        collect_rows(
            sales.weekly_buyer_retention(spark, make_snapshot(raw_transactions=rows))
        )
    ) == [
        (march_date(4), 0, 2, 2, 1),
        (march_date(4), 1, 1, 2, 0.5),
        (march_date(4), 3, 1, 2, 0.5),
        (march_date(11), 0, 1, 1, 1),
    ]


def test_customer_overview_avoids_join_fan_out(spark, make_snapshot):
    snapshot = make_snapshot(
        raw_transactions=[
            make_transaction("a"),
            make_transaction("b", "2024-03-02"),
            make_transaction("c", user_id=None),
        ],
        raw_logs=[
            {"content": f"user_id=1 response_time={latency}"}
            for latency in ("1s", "2s", "9ms")
        ],
        raw_social_posts=[
            {"post_id": post_id, "user_id": 1, "mentions": [8], "timestamp": "0"}
            for post_id in "pq"
        ],
        user_actions=[{"log_id": "l", "user_id": 2, "timestamp": timestamp_at(0)}],
        raw_users=[{"id": 1, "address": "{'city': 'Lille'}"}, {"id": 3}],
    )
    assert sorted(collect_rows(sales.customer_overview(spark, snapshot))) == [
        (1, True, "Lille", 2, 19, march_date(2), 1.5, 2, 0),
        (2, False, None, 0, 0, None, None, 0, 1),
        (3, True, None, 0, 0, None, None, 0, 0),
    ]


def test_orphan_check_compares_keys_as_exact_integers(spark, make_snapshot):
    large_id = 2**53
    purchases = [
        make_transaction(transaction_id, user_id=str(large_id + 1), product_id="8")
        for transaction_id in "aab"
    ]
    snapshot = make_snapshot(
        raw_transactions=[
            *purchases,
            make_transaction("c", user_id=None),
            make_transaction("d", user_id=str(large_id)),
        ],
        raw_logs=[{"content": "user_id=5"}, {"content": "no user"}],
        raw_users=[{"id": large_id}, {"id": large_id}, {}],
        raw_products=[{"id": 7}, {}],
    )
    assert sorted(collect_rows(quality.orphan_references(spark, snapshot))) == [
        ("logs.user_id", 5, 1),
        ("transactions.product_id", 8, 2),
        ("transactions.user_id", large_id + 1, 2),
    ]


def test_duplicates_conflict_only_if_values_differ_after_casting(spark, make_snapshot):
    rows = [
        make_transaction("same"),
        make_transaction("same", "2024-03-01 09:00:00", quantity="1.0"),
        make_transaction("differs"),
        make_transaction("differs"),
        make_transaction("differs", "2024-03-05", product_id=None),
        make_transaction("differs", "undated", user_id="9"),
        make_transaction(None),
        make_transaction(None, quantity="2"),
    ]
    result_df = quality.conflicting_transactions(
        spark, make_snapshot(raw_transactions=rows)
    )
    assert collect_rows(result_df) == [
        ("differs", 3, 2, march_date(1), march_date(5), ("product_id", "date"))
    ]


def test_lateness_can_be_negative_and_invalid_dates_have_null_share(
    spark, make_snapshot
):
    days = ["2024-03-02", "2024-03-01", "2024-03-01", "2024-02-28", "2024-02-30", ""]
    snapshot = make_snapshot(
        topic_messages=make_message_rows("logs", [{"date": day} for day in days])
    )
    actual = collect_rows(
        quality.late_arrival_profile(spark, snapshot),
        "days_late",
        "n_messages",
        "cumulative_share",
    )
    assert set(actual) == {(-1, 1, 0.25), (0, 2, 0.75), (2, 1, 1), (None, 1, None)}


def test_weighted_rates_differ_from_unweighted_mean(spark, make_snapshot):
    columns = (
        "platform",
        "objective",
        "budget",
        "impressions",
        "clicks",
        "conversions",
        "ctr",
    )
    rows = [
        ("web", "reach", "30", "900", "9", "3", "1"),
        ("app", "reach", None, "100", "11", None, "11"),
    ]
    result_df = ads.ad_efficiency_cube(
        spark, make_snapshot(raw_ads=[dict(zip(columns, row)) for row in rows])
    )
    web_metrics = (1, 30, 900, 9, 3, 1, 1, 100 / 3, 10)
    app_metrics = (1, 0, 100, 11, 0, 11, 11, 0, None)
    total_metrics = (2, 30, 1000, 20, 3, 6, 2, 15, 10)
    assert set(collect_rows(result_df)) == {
        ("both", "web", "reach", *web_metrics),
        ("platform", "web", None, *web_metrics),
        ("both", "app", "reach", *app_metrics),
        ("platform", "app", None, *app_metrics),
        ("objective", None, "reach", *total_metrics),
        ("total", None, None, *total_metrics),
    }


def test_rollup_counts_distinct_buyers_and_sums_units_without_overflow(
    spark, make_snapshot
):
    max_int64 = 2**63 - 1
    rows = [
        make_transaction("a", quantity=str(max_int64)),
        make_transaction(
            "b", quantity=str(max_int64), payment_method="Wallet", total_amount="-2"
        ),
        make_transaction("c", "2024-03-02", user_id=None, quantity=None),
    ]
    result_df = sales.daily_sales_rollup(spark, make_snapshot(raw_transactions=rows))
    assert dict(result_df.dtypes)["units"] == "decimal(38,0)"
    assert set(collect_rows(result_df)) == {
        ("method", march_date(1), "Cash", 1, 0, 1, max_int64, 9.5),
        ("method", march_date(1), "Wallet", 1, 0, 1, max_int64, -2),
        ("day", march_date(1), None, 2, 0, 1, 2 * max_int64, 7.5),
        ("method", march_date(2), "Cash", 1, 1, 0, 0, 9.5),
        ("day", march_date(2), None, 1, 1, 0, 0, 9.5),
        ("total", None, None, 3, 1, 1, 2 * max_int64, 17),
    }
