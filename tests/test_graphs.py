"""Compare graph queries with Python reference implementations on a graph with a hub, cycles, a long chain and edge cases."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import collect_rows, make_transaction
from zoneflow.operators import graph
from zoneflow.queries import sales, social
from zoneflow.session import create_small_dataframe


def make_mention_graph(chain_length: int) -> tuple[list[dict], set[tuple[int, int]]]:
    rng = random.Random(6)
    chain = [1, *rng.sample(range(1000, 9000), chain_length)]
    mentions = [
        (rng.randint(1, 60), rng.choice([42, rng.randint(-1, 90)])) for _ in range(70)
    ]
    mentions += [
        *pairwise(chain),
        (200, 201),
        (201, 200),
        (300, 300),
        (None, 301),
        (302, None),
        (2**62, 2**62 + 1),
    ]
    posts = [
        {"user_id": author, "mentions": [mentioned] * 2}
        for author, mentioned in mentions
    ] + [{"user_id": 303}]
    return posts, {edge for edge in mentions if None not in edge and edge[0] != edge[1]}


def test_mention_influence_matches_twenty_pagerank_iterations(
    spark, make_snapshot, monkeypatch
):
    monkeypatch.setattr(graph, "SHARD_EDGES", 2)
    posts, edges = make_mention_graph(chain_length=30)
    users = {user for edge in edges for user in edge}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        contributions = dict.fromkeys(
            users,
            sum(scores[user] for user in users if not out_degree[user]) / len(users),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }

    actual = collect_rows(
        social.mention_influence(spark, make_snapshot(raw_social_posts=posts))
    )
    assert sorted(actual) == [
        (user, in_degree[user], pytest.approx(scores[user], rel=1e-10))
        for user in sorted(users)
    ]


def test_mention_groups_match_connected_components_on_long_chain(spark, make_snapshot):
    posts, edges = make_mention_graph(chain_length=400)
    components = {user: {user} for edge in edges for user in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    actual = collect_rows(
        social.mention_groups(spark, make_snapshot(raw_social_posts=posts))
    )
    assert sorted(actual) == sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )


def find_nearest_sources(
    sources: list[int], edges: set[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    visited = frontier = {user: (0, user) for user in sources}
    while frontier:
        candidates = [
            (dst, (frontier[src][0] + 1, frontier[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = {
            dst: label
            for dst, label in sorted(candidates, reverse=True)
            if dst not in visited
        }
        visited = visited | frontier
    return sorted((user, *label) for user, label in visited.items())


def test_mention_reach_returns_distance_from_nearest_buyer(spark, make_snapshot):
    posts, edges = make_mention_graph(chain_length=150)
    sources = [1, 7, 20, 999]
    purchases = [
        make_transaction(f"t{user}", user_id=str(user), product_id="5")
        for user in [*sources, -1]
    ]
    purchases += [
        make_transaction(f"{product}{n}", user_id="200", product_id=product)
        for product in "6x"
        for n in range(5)
    ]
    actual = collect_rows(
        social.mention_reach(
            spark, make_snapshot(raw_social_posts=posts, raw_transactions=purchases)
        )
    )
    assert sorted(actual) == find_nearest_sources(sources, edges)


def test_shortcut_edges_preserve_distances_when_paths_branch_and_merge(spark):
    rng, sources = random.Random(10), [0, 1, 250]
    edges = {*pairwise(range(400)), *pairwise([500, 501, 502, 500]), (502, 100)}
    edges |= {tuple(rng.sample(range(400), 2)) for _ in range(25)}
    distances_df = graph.shortest_distances(
        create_small_dataframe(spark, zip(sources), "node int"),
        create_small_dataframe(spark, edges, "src int, dst int"),
        plain_steps=1,
    )
    assert sorted(collect_rows(distances_df)) == find_nearest_sources(sources, edges)


def test_bidirectional_chain_converges_quickly_with_low_write_amplification(
    spark, monkeypatch
):
    rng = random.Random(12)
    original_store = graph.store
    stored_dfs = []
    edges = {
        *pairwise(range(600)),
        *(tuple(rng.sample(range(100), 2)) for _ in range(4)),
    }
    edges |= {(dst, src) for src, dst in edges}
    monkeypatch.setattr(
        graph,
        "store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    distances_df = graph.shortest_distances(
        create_small_dataframe(spark, [(0,)], "node int"),
        create_small_dataframe(spark, edges, "src int, dst int"),
        plain_steps=1,
    )
    assert sorted(collect_rows(distances_df)) == find_nearest_sources([0], edges)
    assert (
        len(stored_dfs) < 20
        and sum(frontier_df.count() for frontier_df in stored_dfs) < 1.2 * 600
    )


def test_accounts_are_linked_only_by_shared_identifiers(spark, make_snapshot):
    # Synthetic test accounts.
    accounts = [
        (5, "A@shop.example", "c1"),
        (4, "a@shop.example", "c2"),
        (3, "old@shop.example", "c2"),
        (3, "b@shop.example", None),
        (9, "B@shop.example", "x_bad"),
        (6, "c1", "x_bad"),
        (7, "nan", ""),
        (8, "nan", ""),
        (None, "a@shop.example", "c9"),
        (1, None, "c9"),
    ]
    snapshot = make_snapshot(
        raw_users=[
            dict(zip(("id", "email", "customer_unique_id"), row)) for row in accounts
        ]
    )
    assert set(collect_rows(sales.link_duplicate_accounts(spark, snapshot))) == {
        *((account, 3, 4) for account in (3, 4, 5, 9)),
        *((account, account, 1) for account in (1, 6, 7, 8)),
    }
