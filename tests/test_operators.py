"""Compare the scalable operators with naive reference implementations on random data with a hot key."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col

from tests.helpers import row_counts, collect_rows
from zoneflow.operators import pairs, periods, quantiles, timelines
from zoneflow.operators.running import running_total
from zoneflow.session import create_small_dataframe


@pytest.fixture
def chance() -> random.Random:
    return random.Random(5)


def test_running_totals_accumulate_across_blocks(spark, chance):
    amounts = {
        group: [chance.randint(-3, 9) for _ in range(50)] for group in ("a", None)
    }
    rows = [
        (group, n // 7, n % 7, amount)
        for group in amounts
        for n, amount in enumerate(amounts[group])
    ]
    input_df = create_small_dataframe(
        spark, rows, "g string, block int, n int, amount int"
    )
    result_df = running_total(input_df, "total", col("amount"), ["g"], ["block"], "n")
    totals = [total for group in amounts for total in accumulate(amounts[group])]
    assert row_counts(result_df) == Counter(
        (*row, total) for row, total in zip(rows, totals)
    )


def test_quantiles_and_medians_are_exact(spark, chance):
    groups = {
        "hot": [
            chance.choice([0.0, 1.0, 1 + chance.random() / 1e6, chance.gauss(0, 1e3)])
            for _ in range(2000)
        ],
        "hundred": [float(n) for n in range(100)],
        "one": [1e300],
        None: [1.0, 4.0],
    }
    input_df = create_small_dataframe(
        spark,
        [(g, v) for g in groups for v in [*groups[g], None]],
        "g string, value double",
    )
    percentiles = (1, 7, 50, 95, 100)
    ranks = {
        f"p{percentile}": quantiles.nearest_rank(percentile)
        for percentile in percentiles
    }
    assert set(
        collect_rows(
            quantiles.values_at_ranks(
                input_df.groupBy("g", "value").count(), "g", ranks
            )
        )
    ) == {
        (
            g,
            *(
                sorted(values)[(len(values) * percentile + 99) // 100 - 1]
                for percentile in percentiles
            ),
        )
        for g, values in groups.items()
    }
    assert dict(collect_rows(quantiles.medians(input_df, "g", "value"))) == {
        g: statistics.median(groups[g]) for g in groups
    }


def test_sum_periods_by_day_uses_inclusive_date_ranges(spark, chance):
    days = [dt.date(1969, 11, 1) + dt.timedelta(n) for n in range(130)]
    intervals = [
        (*sorted(chance.choices(days[5:-5], k=2)), float(chance.randint(1, 9)))
        for _ in range(60)
    ]
    intervals += [
        (dt.date.min, dt.date.max, 0.5),
        (days[70], dt.date(2099, 12, 31), 100.0),
    ]
    days += [dt.date.min, dt.date.max]
    result_df = periods.sum_periods_by_day(
        create_small_dataframe(spark, zip(days), "date date"),
        create_small_dataframe(
            spark, intervals, "start_date date, end_date date, amount double"
        ),
    )
    amounts_by_day = {
        day: [amount for start, end, amount in intervals if start <= day <= end]
        for day in days
    }
    assert set(collect_rows(result_df)) == {
        (day, len(amounts), math.fsum(amounts))
        for day, amounts in amounts_by_day.items()
    }


@pytest.mark.parametrize("small", [4, 1000], ids=["with large baskets", "all small"])
def test_frequent_pair_counts_are_exact_for_any_basket_size(spark, chance, small):
    baskets = [
        chance.sample(range(60), size)
        for size in [35, 20, 9, 5, *chance.choices(range(1, 5), k=300)]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = pairs.count_frequent_pairs(
        create_small_dataframe(spark, basket_items, "basket int, item int"), small
    )
    assert row_counts(result_df) == Counter(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_single_bulk_order_does_not_cause_pair_explosion(spark):
    bulk_order_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    basket_items_df = bulk_order_df.union(
        create_small_dataframe(spark, [(1, 5), (1, 9), (1, -1)], bulk_order_df.schema)
    )
    assert collect_rows(pairs.count_frequent_pairs(basket_items_df)) == [(5, 9, 2)]


def test_single_basket_items_are_pruned_before_pairing(spark, monkeypatch):
    generate_pairs = pairs._small_basket_pairs
    input_counts = []
    monkeypatch.setattr(
        pairs,
        "_small_basket_pairs",
        lambda df: input_counts.append(df.count()) or generate_pairs(df),
    )
    basket_items_df = spark.range(600).selectExpr(
        "id div 60 AS basket", "if(id % 60 < 2, id % 60, id) AS item"
    )
    assert collect_rows(pairs.count_frequent_pairs(basket_items_df)) == [
        (0, 1, 10)
    ] and input_counts == [20]


def random_timeline(rng, size: int) -> list[tuple[int, int, int]]:
    return [
        (rng.choice([1, 1, 1, 2, 3]), rng.randint(-300, 300), rng.randint(0, 12))
        for _ in range(size)
    ]


def test_asof_join_matches_latest_event_within_tolerance(spark, chance):
    probes = random_timeline(chance, 400)
    events = random_timeline(chance, 200)
    result_df = timelines.asof_join(
        create_small_dataframe(spark, probes, "user_id int, second bigint, tag int"),
        create_small_dataframe(spark, events, "user_id int, second bigint, value int"),
        within=10,
    )
    assert row_counts(result_df) == Counter(
        (
            user,
            ts,
            tag,
            max(
                (e[1:] for e in events if e[0] == user and 0 <= ts - e[1] <= 10),
                default=None,
            ),
        )
        for user, ts, tag in probes
    )


def test_count_distinct_after_deduplicates_ids_within_window(spark, chance):
    probes = random_timeline(chance, 500)
    events = random_timeline(chance, 400)
    schema = "user_id int, second bigint, id int"
    events_by_probe = defaultdict(list)
    for user, ts, _ in probes:
        events_by_probe[user, ts] = [
            event for event in events if event[0] == user and 0 <= event[1] - ts <= 20
        ]
    result_df = timelines.count_distinct_after(
        create_small_dataframe(spark, probes, schema),
        create_small_dataframe(spark, events, schema),
        within=20,
    )
    assert row_counts(result_df) == Counter(
        (
            *probe,
            len({event[2] for event in matches}),
            min((event[1] for event in matches), default=None),
        )
        for probe, matches in events_by_probe.items()
    )
