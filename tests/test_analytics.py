"""Test edge cases that the sample snapshot does not cover, using synthetic and sometimes deliberately malformed rows."""

import datetime as dt

from tests.helpers import (
    START,
    timestamp_at,
    make_message_rows,
    collect_rows,
    make_transaction,
)
from zoneflow.queries import ads, quality, site


def make_actions(user_id: int, *steps: tuple[int, str]) -> list[dict]:
    return [
        {
            "log_id": f"{user_id}-{n}",
            "user_id": user_id,
            "action": action,
            "timestamp": timestamp_at(seconds),
        }
        for n, (seconds, action) in enumerate(steps)
    ]


def test_session_ends_only_after_gap_exceeds_thirty_minutes(spark, make_snapshot):
    steps = [(n * 1800, "logout") for n in range(100)] + [
        (100 * 1800 + 1, "purchase")
    ] * 2
    result_df = site.user_sessions(
        spark, make_snapshot(user_actions=make_actions(1, *steps))
    )
    assert sorted(collect_rows(result_df, "n_actions", "n_purchases")) == [
        (2, 2),
        (100, 0),
    ]


def test_funnel_requires_ordered_steps_but_allows_equal_timestamps(
    spark, make_snapshot
):
    view = "view_product"
    cart = "add_to_cart"
    purchase = "purchase"
    rows = [
        *make_actions(1, (0, purchase), (0, cart), (0, view)),
        *make_actions(2, (0, cart), (1, view), (2, purchase)),
        *make_actions(3, (0, cart), (1, view), (2, purchase), (3, cart)),
        *make_actions(4, (86_000, view), (87_000, cart), (88_500, purchase)),
        *make_actions(5, (0, "VIEW_PRODUCT")),
    ]
    result_df = site.purchase_funnel(spark, make_snapshot(user_actions=rows))
    assert collect_rows(result_df) == [(dt.date(2024, 3, 1), 5, 4, 3, 2, 0.5)]


def test_field_census_uses_last_duplicate_key_and_ignores_nested_keys(
    spark, make_snapshot
):
    values = ['{"a": 1, "\\u0061": "1", "": {"b": 1}}', '{"a": NaN}', '{"a": 1', "{}"]
    result_df = quality.message_field_census(
        spark, make_snapshot(topic_messages=make_message_rows("any", values))
    )
    assert sorted(collect_rows(result_df, "field", "json_type", "n_messages")) == [
        ("", "object", 1),
        ("a", "null", 1),
        ("a", "string", 1),
    ]


def test_header_drift_reads_quoted_names_and_skips_files_without_a_header(
    spark, make_snapshot
):
    contents = [
        '\N{BYTE ORDER MARK}\r\n"date",user_id," x",date\r\n1,2,3,4\r\n',
        "\n\n",
        "",
    ]
    files = [
        dict(path=f"transactions_{n}.csv", modified_at=START, content=text)
        for n, text in enumerate(contents)
    ]
    result_df = quality.landing_header_drift(spark, make_snapshot(landing_files=files))
    assert collect_rows(result_df, "header", "extra_columns", "reordered") == [
        ("date,user_id, x,date", (" x",), True)
    ]


def test_quality_reports_include_empty_datasets(spark, make_snapshot):
    snapshot = make_snapshot()
    assert [
        row[1:] for row in collect_rows(quality.cleansing_audit(spark, snapshot))
    ] == [(0,) * 6] * 3
    assert [
        row[2:] for row in collect_rows(quality.profile_raw_columns(spark, snapshot))
    ] == [(0, 0, 0, 0, None)] * 24


def test_large_budget_causes_no_precision_loss_after_its_end_date(spark, make_snapshot):
    snapshot = make_snapshot(
        raw_transactions=[make_transaction(day, f"2024-03-0{day}") for day in "123"],
        raw_ads=[
            {
                "ad_name": "huge",
                "start_date": "2024-03-01",
                "end_date": "2024-03-01",
                "budget": "1" + "0" * 20,
            },
            {
                "ad_name": "small",
                "start_date": "2024-03-01",
                "end_date": "2024-03-02",
                "budget": "1",
            },
        ],
    )
    result_df = ads.ad_budget_against_sales(spark, snapshot)
    assert sorted(collect_rows(result_df, "n_running_ads", "ad_spend")) == [
        (0, 0.0),
        (1, 0.5),
        (2, 1e20),
    ]
