import datetime as dt

import pytest

from tests.helpers import apply_column_function
from zoneflow.functions import log_lines, times, values
from zoneflow.operators import routing

CASES = {
    values.as_integer: {
        "7": 7,
        "007": 7,
        "-7.00": -7,
        "7.": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "7.5",
                " 7",
                "7\n",
                "+7",
                "1e3",
                "٧",
                "nan",
                "",
                None,
            ]
        ),
    },
    values.as_number: {
        "1.50": 1.5,
        ".5": 0.5,
        "-3.": -3.0,
        **dict.fromkeys(
            [
                "1,5",
                "1.2.3",
                ".",
                "-",
                "1e3",
                "5d",
                "Infinity",
                "nan",
                "12.5_bad",
                "1\n",
                "",
                None,
            ]
        ),
    },
    values.trusted: {
        "a": "a",
        " ": " ",
        "NaN": "NaN",
        **dict.fromkeys(["", "nan", "x_bad", None]),
    },
    times.leading_date: {
        "2024-02-29": dt.date(2024, 2, 29),
        "2024-03-01 whenever": dt.date(2024, 3, 1),
        "0001-01-01": dt.date.min,
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-3-1",
                " 2024-03-01",
                "2024-03-01T09",
                "0000-01-01",
                "01/03/2024",
                None,
            ]
        ),
    },
    times.post_time: {
        "0": dt.datetime(1970, 1, 1),
        "1709251200999": dt.datetime(2024, 3, 1, 0, 0, 0, 999_000),
        "2024-09-29 02:30:00": dt.datetime(2024, 9, 29, 2, 30),
        **dict.fromkeys(
            [
                "17092512009990",
                "-1",
                "2024-03-01",
                "2024-03-01 24:00:00",
                "2024-03-01 23:59:60",
                "",
                None,
            ]
        ),
    },
    log_lines.response_time: {
        "x response_time=0.25s": 0.25,
        "db_response_time=2s response_time=3s": 2.0,
        "response_time=250ms response_time=.5s": 0.5,
        **dict.fromkeys(
            [
                "response_time=1.2.3s response_time=1s",
                "RESPONSE_TIME=1s",
                "response_time=250ms",
                None,
            ]
        ),
    },
    log_lines.user_id: {
        "user_id=9007199254740993": 2**53 + 1,
        "proxy_user_id=42 user_id=7": 42,
        "user_id=anonyme user_id=7.": 7,
        **dict.fromkeys(
            ["user_id=7.5", "user_id=-1", "user_id=99999999999999999999", ""]
        ),
    },
    log_lines.day_token: {
        "[2024-03-01 09:00:00] x": "2024-03-01",
        "[2024-03-01] x": "2024-03-01]",
        " x": "",
        "": "",
    },
    log_lines.stripped: {
        "\t a b\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}": "a b",
        " ": "",
    },
    log_lines.lines: {
        "": (),
        "\n": ("",),
        "a\r\n\rb\n": ("a", "", "b"),
        "a\n\nb": ("a", "", "b"),
    },
    routing.topic_of: {
        "transactions_ads.csv": "transactions",
        "2024/social_posts.json": "social_posts",
        "uploads/server_logs.txt": "ads",
        "server_logs/web.txt": "logs",
        **dict.fromkeys(["logs.csv", "Ads.csv", "ads.CSV", "ads.csv.tmp", "ads_csv"]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_handles_valid_and_invalid_input(spark, function):
    expected = CASES[function]
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected)))
        == expected
    )


def test_timestamp_string_and_date_use_utc(spark):
    # The second timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    texts = [
        "1709337599999",
        "2024-09-29 02:30:00",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    normalized = ["2024-03-01 23:59:59", *texts[1:]]
    assert (
        apply_column_function(
            spark, lambda text: times.utc_text(times.post_time(text)), texts
        )
        == normalized
    )
    days = apply_column_function(
        spark, lambda text: times.utc_day(times.post_time(text)), texts
    )
    assert [day.isoformat() for day in days] == [text[:10] for text in normalized]
