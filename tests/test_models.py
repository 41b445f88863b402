"""Check that each model recovers a known pattern in synthetic data, generalizes to held-out rows and avoids temporal leakage."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest

from tests.helpers import timestamp_at, noting_shuffles, collect_rows, make_transaction
from zoneflow.models import recommendations
from zoneflow.models.text import assign_post_topics
from zoneflow.queries import models
from zoneflow.queries.inputs import cleansed
from zoneflow.session import create_small_dataframe

EDGE_CASE_TRANSACTIONS = [
    make_transaction("undated", "soon", user_id="-7"),
    make_transaction(
        "anonymous", "1970-01-01", user_id=None, product_id=None, total_amount="-5"
    ),
    {},
]


def day(offset: int) -> str:
    """Return the ISO date ``offset`` days after Monday, 25 March 2024."""
    return str(dt.date(2024, 3, 25) + dt.timedelta(offset))


def make_purchases(rows) -> list[dict]:
    """Build raw transactions from ``(user, product, day offset, amount)`` tuples, adding duplicates and edge cases."""
    transactions = [
        make_transaction(
            f"t{n}",
            day(offset),
            user_id=str(user),
            product_id=str(product),
            total_amount=f"{amount:.2f}",
        )
        for n, (user, product, offset, amount) in enumerate(rows)
    ]
    return transactions + transactions[:5] + EDGE_CASE_TRANSACTIONS


@pytest.fixture
def chance() -> random.Random:
    return random.Random(8)


def test_recommendations_recover_user_preferences(spark, make_snapshot, chance):
    history = {
        user: chance.sample(range(user % 8 * 12, user % 8 * 12 + 12), 5)
        for user in range(240)
    }
    rows = [
        (user, product, 3 if n == 0 else -9, 1)
        for user in history
        for n, product in enumerate(history[user])
    ]
    rows += [(999, product, -9, 1) for product in range(3, 96)] + [
        (998, 500, -9, 1),
        (1, 501, 0, 1),
    ]
    recs_by_user = defaultdict(list)
    recs_df = models.recommend_products(
        spark, make_snapshot(raw_transactions=make_purchases(rows))
    )
    for user, rank, product, score in sorted(collect_rows(recs_df)):
        assert rank == len(recs_by_user[user]) + 1 and all(
            score <= prev_score for _, prev_score in recs_by_user[user]
        )
        recs_by_user[user].append((product, score))

    products = {user: set(dict(recs_by_user[user])) for user in recs_by_user}
    assert products.pop(999) == {0, 1, 2, 500}
    assert products.keys() == {*history, 998} and all(
        len(recommended) == 10 for recommended in products.values()
    )
    assert all(products[user].isdisjoint([*history[user][1:], 501]) for user in history)
    assert fmean(history[user][0] in products[user] for user in history) > 0.9


def test_top_scoring_product_is_recommended_without_leading_any_latent_factor(
    spark, monkeypatch
):
    item_factors = (
        [[1 - n / 1000, 0.0] for n in range(30)]
        + [[0.0, 0.9 - n / 1000] for n in range(30)]
        + [[0.7, 0.7]]
    )
    user_factors = [[1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]
    purchased = [[0], [1], range(61)]

    def fake_fit(estimator, ratings_df):
        def build_factors(vectors, join_key, index_col):
            factors_df = create_small_dataframe(
                spark, enumerate(vectors), f"{join_key} long, features array<float>"
            )
            return (
                ratings_df.select(join_key, index_col)
                .distinct()
                .join(factors_df, join_key)
                .drop(join_key)
            )

        users_df = build_factors(user_factors, "user_id", "user")
        items_df = build_factors(item_factors, "product_id", "item")
        return SimpleNamespace(userFactors=users_df, itemFactors=items_df)

    monkeypatch.setattr(recommendations.ALS, "fit", fake_fit)
    rows = [
        (user, product)
        for user, products in enumerate(purchased)
        for product in products
    ]
    recs_df = recommendations.recommend(
        create_small_dataframe(spark, rows, "user_id long, product_id long"),
        k=2,
        tastes=2,
    )
    assert sorted(collect_rows(recs_df, "user_id", "rank", "product_id")) == [
        (0, 1, 60),
        (0, 2, 1),
        (1, 1, 0),
        (1, 2, 2),
    ]


def test_top_k_is_exact_across_pages_without_shuffling_candidates(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAGE_PLACES", 32, raising=False)
    monkeypatch.setattr(recommendations, "LOT_BUYERS", 300, raising=False)
    user_factors, item_factors = np.split(
        np.random.default_rng(3).random((600, 4), np.float32), [500]
    )
    purchased = [range(98), *({user % 100, user % 7} for user in range(1, 500))]
    buyers = zip(range(500), map(len, purchased), user_factors.tolist())
    interactions = [
        (user, product)
        for user, products in enumerate(purchased)
        for product in products
    ]
    with noting_shuffles(spark) as shuffle_counts:
        recs_df = recommendations.select_top_k_products(
            create_small_dataframe(
                spark, buyers, "user_id long, count long, likes array<float>"
            ),
            create_small_dataframe(
                spark,
                enumerate(item_factors.tolist()),
                "product_id long, traits array<float>",
            ),
            create_small_dataframe(
                spark, interactions, "user_id long, product_id long"
            ),
            k=8,
        )
    ranked = np.argsort(-user_factors.astype(float) @ item_factors.T).tolist()
    assert sorted(collect_rows(recs_df, "user_id", "rank", "product_id")) == [
        (user, rank, product)
        for user in range(500)
        for rank, product in enumerate(
            [product for product in ranked[user] if product not in purchased[user]][:8],
            1,
        )
    ]
    assert sum(shuffle_counts) < 60 * len(user_factors)


def test_segments_recover_synthetic_rfm_profiles(spark, make_snapshot, chance):
    profiles = [(0, 1, 5), (0, 20, 500), (-60, 1, 5), (-60, 20, 5), (-7, 4, 5000)]
    rows = [
        (user, 1, offset, amount * chance.uniform(1, 1.2))
        for user, (offset, n_purchases, amount) in enumerate(profiles * 20)
        for _ in range(n_purchases)
    ]
    actual = models.segment_customers(
        spark, make_snapshot(raw_transactions=make_purchases(rows))
    ).collect()
    assert sorted(
        (row.user_id, -row.recency_days, row.n_transactions) for row in actual
    ) == [(user, *profiles[user % 5][:2]) for user in range(100)]
    assert (
        len({(row.user_id % 5, row.segment) for row in actual})
        == len({row.segment for row in actual})
        == 5
    )


@pytest.mark.parametrize(
    "amounts",
    [[1], [1] * 200 + [2, 3, 4, 5]],
    ids=["one buyer", "five different points"],
)
def test_segment_count_matches_distinct_point_count(spark, make_snapshot, amounts):
    snapshot = make_snapshot(
        raw_transactions=make_purchases(
            (user, 1, 0, amount) for user, amount in enumerate(amounts)
        )
    )
    actual = set(
        collect_rows(models.segment_customers(spark, snapshot), "revenue", "segment")
    )
    assert sorted(segment for _, segment in actual) == list(range(len(set(amounts))))


def test_repeat_purchases_are_predicted_without_temporal_leakage(
    spark, make_snapshot, chance
):
    rates = {user: chance.choice([0.01, 0.2]) for user in range(400)}
    rows = [
        (user, 1, offset, 1)
        for offset in range(-56, 20)
        for user in rates
        if chance.random() < rates[user]
    ]
    history = [row for row in rows if row[2] < 0]
    predictions = models.predict_repeat_purchase(
        spark, make_snapshot(raw_transactions=make_purchases(rows))
    ).collect()

    repeat_buyers = {user for user, _, offset, _ in rows if 0 <= offset < 14}
    prior_counts = Counter(user for user, *_ in history)
    assert {row[:3] for row in predictions} == {
        (user, n, user in repeat_buyers) for user, n in prior_counts.items()
    }
    positives, negatives = (
        np.array([row.probability for row in predictions if row.bought_again == label])
        for label in (True, False)
    )
    assert (positives[:, None] > negatives).mean() > 0.85
    assert fmean(row.probability for row in predictions) == pytest.approx(
        len(positives) / len(predictions), abs=0.1
    )

    history_only_df = models.predict_repeat_purchase(
        spark, make_snapshot(raw_transactions=make_purchases(history))
    )
    assert dict(
        collect_rows(history_only_df, "user_id", "probability")
    ) == pytest.approx({row[0]: row[3] for row in predictions}, abs=1e-9)


def test_ad_conversions_are_predicted_from_budget_platform_and_objective(
    spark, make_snapshot, chance
):
    def make_ad(name, start_date, platform, objective, budget, conversions):
        values = (
            name,
            start_date,
            platform,
            objective,
            str(budget),
            str(round(conversions)),
        )
        return dict(
            zip(
                (
                    "ad_name",
                    "start_date",
                    "platform",
                    "objective",
                    "budget",
                    "conversions",
                ),
                values,
            )
        )

    ads = []
    for n in range(400):
        platform, objective, budget = (
            chance.choice("ab"),
            chance.choice("xy"),
            chance.randint(200, 900),
        )
        rate = (
            {"a": 0.1, "b": 0.3}[platform]
            * {"x": 1, "y": 2}[objective]
            * chance.uniform(0.95, 1.05)
        )
        ads.append(
            make_ad(
                f"ad {n}",
                day(-30 if n < 300 else 0),
                platform,
                objective,
                budget,
                budget * rate,
            )
        )
    edge_case_ads = [
        make_ad("unseen", day(0), "new", None, 100, 1),
        make_ad("blank", day(0), "a", "x", 100, 0),
        make_ad("undated", None, "a", "x", 1, 1),
    ]

    predictions_df = models.predict_ad_conversions(
        spark, make_snapshot(raw_ads=ads + edge_case_ads)
    )
    predictions = {row.ad_name: row for row in predictions_df.collect()}
    assert 10 < predictions.pop("unseen").predicted_conversions < 60
    assert len(predictions) == 100
    assert all(
        row.predicted_conversions == pytest.approx(row.conversions, rel=0.15)
        for row in predictions.values()
    )

    untrained_df = models.predict_ad_conversions(
        spark, make_snapshot(raw_ads=edge_case_ads)
    )
    assert collect_rows(untrained_df, "predicted_conversions") == [(None,)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, make_snapshot):
    sample_poisson = np.random.default_rng(9).poisson
    daily_sales = {
        (product, offset): sample_poisson(product * (3 if offset % 7 == 5 else 1) / 4)
        for product in range(1, 30)
        for offset in range(-35, 14)
    }
    rows = [
        (1, product, offset, 1)
        for (product, offset), n in daily_sales.items()
        for _ in range(n)
    ]
    rows += [(1, 77, -900, 1), (1, 88, 8, 1)]
    forecasts = models.forecast_product_demand(
        spark, make_snapshot(raw_transactions=make_purchases(rows))
    ).collect()

    holdout_keys = [
        (product, offset) for product in [*range(1, 30), 77] for offset in range(7, 14)
    ]
    expected = [
        (product, day(offset), daily_sales.get((product, offset), 0))
        for product, offset in holdout_keys
    ]
    assert (
        sorted((row.product_id, str(row.date), row.actual) for row in forecasts)
        == expected
    )
    baseline_error = sum(
        (daily_sales.get((p, o), 0) - daily_sales.get((p, o - 7), 0)) ** 2
        for p, o in holdout_keys
    )
    assert (
        sum((row.actual - row.forecast) ** 2 for row in forecasts)
        < 0.75 * baseline_error
    )

    history = make_purchases(row for row in rows if row[2] < 7)
    history_only_df = models.forecast_product_demand(
        spark, make_snapshot(raw_transactions=history)
    )
    assert [row.forecast for row in sorted(history_only_df.collect())] == pytest.approx(
        [row.forecast for row in sorted(forecasts)]
    )


def test_posts_about_one_theme_share_a_topic(spark, make_snapshot, chance):
    themes = [[f"thème{theme}{word}" for word in "abcdef"] for theme in "abcdefghijkl"]
    texts = [
        f"{' '.join(chance.sample(words, 4))} avec {chance.choice(['super', 'colis'])}"
        for words in themes * 50
    ]
    posts = [
        {"post_id": str(n), "content": text, "timestamp": "0"}
        for n, text in enumerate([*texts, None, "", "🎁 !"])
    ]
    topics_df = models.discover_post_topics(
        spark, make_snapshot(raw_social_posts=posts)
    )
    assignments = {int(row.post_id): row for row in topics_df.collect()}
    assert [assignments.pop(n).topic for n in (600, 601, 602)] == [None] * 3
    assert len(assignments) == 600
    assert fmean(row.terms[0] in themes[n % 12] for n, row in assignments.items()) > 0.8


@pytest.mark.parametrize("k", [3, 12])
def test_imbalanced_themes_are_assigned_distinct_topics(
    spark, make_snapshot, chance, k
):
    themes = "a" * 420 + "b" * 150 + "c" * 30
    texts = [
        " ".join(
            ["colis", *(f"thème{theme}{word}" for word in chance.sample("uvwxyz", 4))]
        )
        for theme in themes
    ]
    posts = [
        {"post_id": f"{themes[n]}{n}", "content": text, "timestamp": "0"}
        for n, text in enumerate(texts)
    ]
    posts_df = cleansed(spark, make_snapshot(raw_social_posts=posts), "social_posts")
    assignments = {
        (row.post_id[0], row.topic, row.terms[0][:6])
        for row in assign_post_topics(posts_df, k).collect()
    }
    assert sorted(topic for _, topic, _ in assignments) == list(range(k))
    assert all(term == f"thème{theme}" for theme, _, term in assignments)


def test_log_templates_mask_parameters_and_preserve_rare_patterns(
    spark, make_snapshot, chance
):
    def random_word():
        return "".join(chance.choices("ghijklmnop", k=6))

    contents = [
        f'[{timestamp_at(n)}] GET session={random_word()} user_id={n} response_time=0.{n}s q="{random_word()} x"'
        for n in range(200)
    ]
    contents += [
        f"[{timestamp_at(0)}] GET user_id=1 response_time=250ms",
        "trace a > b > b > b > b",
        "  disk  full",
        "",
        None,
    ]
    templates_df = models.discover_log_templates(
        spark, make_snapshot(raw_logs=[{"content": content} for content in contents])
    )
    assert set(
        collect_rows(
            templates_df, "template", "n_lines", "n_with_user", "n_with_response_time"
        )
    ) == {
        (
            '[<date> <time>] GET session=<*> user_id=<num> response_time=<num>s q="<text>"',
            200,
            200,
            200,
        ),
        ("[<date> <time>] GET user_id=<num> response_time=<num>ms", 1, 1, 0),
        ("trace a > b ...", 1, 0, 0),
        ("disk full", 1, 0, 0),
        ("", 1, 0, 0),
    }


@pytest.mark.parametrize(
    ("effects", "has_sale"),
    [
        ({"useful": 3.0, "useless": 0.0}, False),
        ({"a": 3.0, "b": 0.0, "c": 1.0, "d": 0.5, "e": 2.0}, True),
    ],
    ids=["two platforms", "five platforms and a third of all sales on one day"],
)
def test_sales_lift_recovers_true_effects_and_carryover(
    spark, make_snapshot, chance, effects, has_sale
):
    offsets = range(-120, 0)
    spend = {
        (platform, offset): chance.randint(0, 400)
        for platform in effects
        for offset in offsets
    }
    ads = [
        dict(
            ad_name=day(offset),
            platform=platform,
            start_date=day(offset),
            end_date=day(offset),
            budget=str(budget),
        )
        for (platform, offset), budget in spend.items()
    ]
    ads += [
        {
            "ad_name": "never runs",
            "start_date": day(0),
            "end_date": day(-50),
            "budget": "9999",
        },
        {},
    ]

    def simulate_revenue(offset):
        lift = sum(
            effect * 0.4 * 0.6**lag * spend.get((platform, offset - lag), 0)
            for platform, effect in effects.items()
            for lag in range(15)
        )
        return 2000 + 900 * (offset % 7 == 5) + lift + chance.gauss(0, 10)

    rows = [
        (1, 1, offset, 25)
        for offset in offsets
        for _ in range(round(simulate_revenue(offset) / 25))
    ] + [(1, 1, -9, 250_000)]
    rows += [(1, 1, -40, 25)] * (has_sale * len(rows) // 2)
    estimates = models.estimate_ad_sales_lift(
        spark, make_snapshot(raw_ads=ads, raw_transactions=make_purchases(rows))
    ).collect()
    assert {row.platform: row.revenue_per_spend for row in estimates} == pytest.approx(
        effects, abs=0.15
    )
    assert {(row.carry_over, row.n_days) for row in estimates} == {(0.6, 120)}
    assert all(row.is_identified for row in estimates)
    assert all(
        row.attributed_revenue == row.spend * row.revenue_per_spend
        for row in estimates
        if effects[row.platform]
    )


def test_sales_lift_is_not_identifiable_with_collinear_spend(
    spark, make_snapshot, chance
):
    budgets = {offset: chance.randint(0, 400) for offset in range(-40, 0)}
    ads = [
        dict(
            ad_name=day(offset),
            platform=platform,
            start_date=day(offset),
            end_date=day(offset),
            budget=str(budget),
        )
        for platform in "ab"
        for offset, budget in budgets.items()
    ]
    rows = [
        (1, 1, offset, 2000 + 2 * budget + chance.gauss(0, 5))
        for offset, budget in budgets.items()
    ]
    estimates_df = models.estimate_ad_sales_lift(
        spark, make_snapshot(raw_ads=ads, raw_transactions=make_purchases(rows))
    )
    assert (
        collect_rows(estimates_df, "is_identified", "attributed_revenue")
        == [(False, None)] * 2
    )

    short_history_df = models.estimate_ad_sales_lift(
        spark, make_snapshot(raw_ads=ads, raw_transactions=make_purchases(rows[:5]))
    )
    assert (
        collect_rows(short_history_df, "revenue_per_spend", "is_identified")
        == [(None, False)] * 2
    )


def test_old_purchases_affect_predictions(spark, make_snapshot, chance):
    rows = [
        (user, 1, chance.randint(-40, -1), 1)
        for user in range(60)
        for _ in range(1 + user % 6)
    ]
    snapshot = make_snapshot(
        raw_transactions=make_purchases([*rows, (100, 2, -70, 1), (101, 3, -140, 1)])
    )
    probability = dict(
        collect_rows(
            models.predict_repeat_purchase(spark, snapshot), "user_id", "probability"
        )
    )
    forecast = dict(
        collect_rows(
            models.forecast_product_demand(spark, snapshot)
            .groupBy("product_id")
            .sum("forecast")
        )
    )
    assert probability[100] != probability[101] and forecast[2] > forecast[3] > 0


@pytest.mark.parametrize(
    "name", ["recommend_products", "discover_post_topics", "estimate_ad_sales_lift"]
)
def test_empty_input_returns_no_rows(spark, make_snapshot, name):
    assert getattr(models, name)(spark, make_snapshot()).collect() == []
