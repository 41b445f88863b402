import datetime as dt

from tests.helpers import (
    row_counts,
    make_df,
    make_raw_transactions,
    collect_rows,
    make_transaction,
)
from zoneflow.datasets import ADS, EXPORT_TYPES, LOGS, POST_TYPES
from zoneflow.operators import cleansing
from zoneflow.operators.reports import ADS_PERFORMANCE, LOGS_SUMMARY, TOP_PRODUCTS
from zoneflow.session import create_small_dataframe

MARCH_1 = dt.date(2024, 3, 1)
MARCH_2 = dt.date(2024, 3, 2)

TRANSACTIONS = [
    make_transaction("replayed", "2024-03-01 09:15:00"),
    make_transaction("replayed", "2024-03-01 09:15:00"),
    make_transaction("filled", user_id="nan", total_amount="9,5", payment_method=""),
    make_transaction("widened", user_id="6.0", product_id="8.0", quantity="nan"),
    make_transaction("redated", "2024-02-30"),
    make_transaction("redated", "2024-03-02", product_id="8"),
    make_transaction("completed", "2024-03-01", product_id=None),
    make_transaction("completed", "2024-03-02"),
    make_transaction("unknown product", product_id="x"),
    make_transaction("undated", None),
    make_transaction(None, user_id="10", product_id="9"),
    make_transaction("nan", user_id="9", product_id="9"),
]


def test_transactions_are_cast_filled_flagged_and_deduplicated(spark):
    assert set(
        collect_rows(
            cleansing.clean_transactions(make_raw_transactions(spark, *TRANSACTIONS))
        )
    ) == {
        ("replayed", 1, 7, MARCH_1, 1, 9.5, "Cash", False),
        ("filled", -1, 7, MARCH_1, 1, 0.0, "Unknown", False),
        ("widened", 6, 8, MARCH_1, None, 9.5, "Cash", True),
        ("redated", 1, 8, MARCH_2, 1, 9.5, "Cash", False),
        ("completed", 1, 7, MARCH_2, 1, 9.5, "Cash", False),
        ("unknown product", 1, None, MARCH_1, 1, 9.5, "Cash", True),
        (None, 9, 9, MARCH_1, 1, 9.5, "Cash", False),
    }


def test_result_is_unaffected_by_duplicates_and_row_order(spark):
    original_df = make_raw_transactions(spark, *TRANSACTIONS)
    shuffled_df = make_raw_transactions(spark, *reversed(TRANSACTIONS * 3)).repartition(
        5
    )
    assert row_counts(cleansing.clean_transactions(shuffled_df)) == row_counts(
        cleansing.clean_transactions(original_df)
    )


def test_top_products_break_ties_by_id_with_null_last(spark):
    cleansed_df = cleansing.clean_transactions(
        make_raw_transactions(spark, *TRANSACTIONS)
    )
    assert sorted(collect_rows(TOP_PRODUCTS.rank(cleansed_df))) == [
        (1, 7, 3),
        (2, 8, 2),
        (3, 9, 1),
        (4, None, 1),
    ]
    assert collect_rows(TOP_PRODUCTS.rank(cleansed_df, k=1)) == [(1, 7, 3)]


def test_ad_defaults_are_filled_before_deduplication(spark):
    columns = ("campaign_id", "ad_name", "platform", "objective", "start_date", "ctr")
    rows = [
        ("9", "Spring", "Web", "Visits", "2024-03-01", "14.0"),
        ("10", "Spring", "Web", "Visits", "2024-03-01 08:00:00", "8.0"),
        ("1", "Spring", "Web", "Visits", None, "1.0"),
        ("3", "Spring", "App", "Visits", "soon", "5%"),
        ("4", None, "", "nan", "2024-03-01", "5.0"),
        ("5", "Unknown Ad", "Unknown", "Unknown", "2024-03-02", "9.0"),
    ]
    ads_df = cleansing.clean_ads(
        make_df(spark, ADS.raw_types, [dict(zip(columns, row)) for row in rows])
    )
    assert set(
        collect_rows(ads_df, "campaign_id", "date", "ctr", "clicks", "budget")
    ) == {
        ("10", MARCH_1, 8.0, 0, None),
        ("3", None, 0.0, 0, None),
        ("4", MARCH_1, 5.0, 0, None),
    }
    assert sorted(collect_rows(ADS_PERFORMANCE.rank(ads_df))) == [
        (1, "Unknown Ad", 5.0),
        (2, "Spring", 4.0),
    ]


def test_logs_are_deduplicated_by_date_user_and_response_time(spark):
    contents = [
        "GET /cart user_id=7 response_time=0.25s",
        "GET /home user_id=7.0 response_time=0.250s",
        "GET /pay user_id=7 response_time=1s",
        "GET /faq user_id=8 response_time=250ms",
        "boot response_time=2.0s",
    ]
    log_rows = [{"date": "2024-03-01", "content": content} for content in contents] + [
        {"date": ""},
        {},
    ]
    logs_df = cleansing.clean_logs(make_df(spark, LOGS.raw_types, log_rows))
    assert row_counts(logs_df)[None, None, None] == 1
    assert sorted(collect_rows(LOGS_SUMMARY.rank(logs_df))) == [
        (1, None, 2.0),
        (2, 7, 0.625),
        (3, 8, None),
    ]


def test_means_differing_only_by_floating_point_error_are_tied(spark):
    response_times = [(2, 0.1), (2, 0.2), (1, 0.15)]
    logs_df = create_small_dataframe(
        spark, response_times, "user_id bigint, response_time double"
    )
    assert sorted(collect_rows(LOGS_SUMMARY.rank(logs_df), "rank", "user_id")) == [
        (1, 1),
        (2, 2),
    ]


def test_post_deduplication_keeps_latest_version(spark):
    posts = [
        {"post_id": "a", "hashtags": ["#old"], "timestamp": "2024-03-01 00:00:00"},
        {
            "post_id": "a",
            "hashtags": ["#Été", None, "", "#ÉTÉ", "#a"],
            "mentions": [3, None, 2, 3],
            "timestamp": "1709251200001",
        },
        {"post_id": "a", "timestamp": "later"},
        {"post_id": "b", "user_id": 5, "hashtags": ["#a", "#b"], "timestamp": "0"},
        {"post_id": "b", "user_id": 5, "hashtags": ["#a"], "timestamp": "0"},
    ]
    cleansed_df = cleansing.clean_social_posts(make_df(spark, POST_TYPES, posts))
    assert sorted(
        collect_rows(cleansed_df, "post_id", "user_id", "hashtags", "mentions", "date")
    ) == [
        ("a", -1, ("#a", "#été"), (2, 3), MARCH_1),
        ("b", 5, ("#a",), (), dt.date(1970, 1, 1)),
    ]


def test_action_deduplication_keeps_earliest_row(spark):
    actions = [
        {
            "log_id": "",
            "user_id": 1,
            "action": "login",
            "timestamp": "2024-03-02 10:00:00",
        },
        {"log_id": None, "action": "nan", "timestamp": "2024-03-01 23:00:00"},
        {"log_id": "x", "user_id": 1, "action": "login", "timestamp": "2024-03-01"},
    ]
    cleansed_df = cleansing.clean_user_actions(
        make_df(spark, EXPORT_TYPES["user_actions"], actions)
    )
    assert collect_rows(cleansed_df) == [
        (None, -1, "Unknown", dt.datetime(2024, 3, 1, 23), MARCH_1)
    ]


def test_clean_products_prefers_valid_price_and_flattens_ratings(spark):
    products = [
        {"id": 1, "price": "1.5_bad"},
        {"id": 1, "price": "12.5", "rating": "{'rate': 4, 'count': 17.0}"},
        {"id": 2, "rating": "{'rate': 3.9, 'count': 1"},
        {"id": 3, "rating": "{'rate': '3.9', \"count\": 2}"},
        {"price": "1"},
    ]
    cleansed_df = cleansing.clean_products(
        make_df(spark, EXPORT_TYPES["products"], products)
    )
    assert sorted(
        collect_rows(cleansed_df, "id", "price", "rating_rate", "rating_count")
    ) == [
        (1, 12.5, 4.0, None),
        (2, None, None, None),
        (3, None, None, 2),
    ]


def test_clean_users_keeps_highest_revision_and_drops_password(spark):
    # These accounts and the password are synthetic test data.
    users = [
        {"id": 1, "__v": "9", "email": "old@shop.example"},
        {
            "id": 1,
            "__v": "10.0",
            "email": "ÉVA@Shop.example",
            "name": "{'firstname': 'Éva'}",
            "password": "made-up",
        },
        {"id": 1, "email": "a@shop.example"},
        {
            "id": 2,
            "email": "vide_bad",
            "address": "{'city': 'Nulle-Part', 'zipcode': '01'}",
        },
    ]
    cleansed_df = cleansing.clean_users(
        make_df(spark, {**EXPORT_TYPES["users"], "password": "string"}, users)
    )
    assert "password" not in cleansed_df.columns
    assert sorted(
        collect_rows(cleansed_df, "id", "email", "firstname", "city", "revision")
    ) == [
        (1, "éva@shop.example", "Éva", None, 10),
        (2, None, None, "Nulle-Part", None),
    ]
