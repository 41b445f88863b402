import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_rows
from tests.llm.corpus import reference_components, with_conflicting_columns
from zoneflow.llm import embedding_dedup, neighbours
from zoneflow.llm.embedding_dedup import GraphSearchConfig, find_near_duplicates
from zoneflow.llm.neighbours import (
    CollisionCounting,
    measure_recall,
    find_nearest_neighbours,
)
from zoneflow.llm.small_world import SmallWorld
from zoneflow.llm.vectors import normalize_rows
from zoneflow.session import create_small_dataframe

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_embeddings(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def make_clustered_vectors(seed: int) -> np.ndarray:
    """Generate singletons, small clusters with cosine similarities around 0.93, one large cluster and exact duplicates."""
    rng = np.random.default_rng(seed)
    cluster_specs = (
        [(1, 0)] * 900 + [(size, 0.26) for size in range(2, 30)] + [(600, 0.1), (40, 0)]
    )
    clusters = [
        rng.standard_normal(32) + spread * rng.standard_normal((size, 32))
        for size, spread in cluster_specs
    ]
    return rng.permutation(np.vstack([*clusters, clusters[-2][:20]]))


def test_wider_beam_improves_recall():
    vectors = normalize_rows(
        np.random.default_rng(0).standard_normal((2200, 32))
    ).astype(np.float32)
    graph = SmallWorld.build(vectors[:2000], degree=8, beam=32)
    queries = vectors[2000:]
    nearest = (queries @ graph.vectors.T).argmax(axis=1)[:, None]
    narrow_recall, wide_recall = (
        (graph.search(queries, beam)[0] == nearest).any(axis=1).mean()
        for beam in (2, 128)
    )
    assert narrow_recall < 0.8 and wide_recall >= 0.98
    assert [len(layer) for layer in graph.layers] == [2000, 250, 31, 3]
    assert all(layer.max() < len(layer) for layer in graph.layers)


@pytest.mark.parametrize(
    "search", [GraphSearchConfig(), GraphSearchConfig(shard_size=400, first_beam=2)]
)
def test_near_duplicates_against_brute_force(spark, search):
    vectors = make_clustered_vectors(1)
    labels = (np.arange(len(vectors)) % 3 == 0).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    embeddings_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result = find_near_duplicates(embeddings_df, 0.93, search)

    ids, n_links, component_ids, is_kept = np.array(
        sorted(collect_rows(result.vectors))
    ).T
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        n_links == adjacency.sum(axis=1)
    ).mean() >= 0.99
    assert dict(zip(ids, component_ids)) == reference_components(
        ids, zip(*np.nonzero(adjacency))
    )
    assert (is_kept == (ids == component_ids)).all()
    audits = result.audits.collect()
    assert all(
        audit.link_recall >= search.link_recall and audit.nearest_recall >= 0.95
        for audit in audits
    )
    if search.shard_size == 400:
        assert sorted(Counter(audit.space for audit in audits).values()) == [3, 10]
        assert 2 < max(audit.beam for audit in audits)


def make_shard_with_cluster_and_pair() -> tuple[pa.Table, np.ndarray]:
    """Return a shard with a near-duplicate pair (IDs 0 and 1) and a 300-vector cluster, plus the pair's graph indices."""
    vectors = np.eye(8)[[0] * 2 + [1] * 300] + 0.01 * np.random.default_rng(
        0
    ).standard_normal((302, 8))
    keys = dict.fromkeys(("space", "shard", "graph_shard", "query_shard"), [0] * 302)
    table = pa.table(
        {**keys, "vec_id": range(302), "copies": [1] * 302, "vector": vectors.tolist()}
    )
    shard = embedding_dedup._build_graph(GraphSearchConfig(), table)
    return shard, np.flatnonzero(shard["vec_id"].to_numpy() < 2)


def patch_search_to_miss_links(monkeypatch, missed_indices) -> None:
    original_search = embedding_dedup._Tile.search

    def search_with_misses(tile, rows, beam):
        links, beams = original_search(tile, rows, beam)
        return links & ~np.isin(rows, missed_indices)[:, None], beams

    monkeypatch.setattr(embedding_dedup._Tile, "search", search_with_misses)


def test_audit_detects_missed_pair_despite_large_cluster(monkeypatch):
    shard, pair = make_shard_with_cluster_and_pair()
    patch_search_to_miss_links(monkeypatch, pair)
    recall = embedding_dedup._Tile(shard, shard, 0.93).audit(np.arange(302), 64)
    assert recall[0] == pytest.approx(300 / 302) and not GraphSearchConfig().passes(
        *recall
    )


@pytest.mark.parametrize("end", [0, 1])
def test_link_found_from_either_endpoint_is_counted_once(monkeypatch, end):
    shard, pair = make_shard_with_cluster_and_pair()
    patch_search_to_miss_links(monkeypatch, pair[end])
    results = embedding_dedup._search_tile(
        0.93, GraphSearchConfig(), shard
    ).to_pylist()[1:]
    assert {row["vec_id"]: row["n_links"] for row in results} == {
        0: 1,
        1: 1,
    } | dict.fromkeys(range(2, 302), 299)
    assert len({row["root"] for row in results}) == 2


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    singletons = [(vector, 1) for vector in INVALID_VECTORS * 2]
    singletons += [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    cluster = [
        (100, [1.0, 0.0], 1),
        (101, [1.0, 0.0], 1),
        (102, [1e200, 1e199], 1),
        (103, [1e-200, 0.0], 1),
    ]
    rows = [
        *((vec_id, *row) for vec_id, row in enumerate(singletons)),
        *cluster,
        cluster[0],
        (None, [1.0, 0.0], 1),
    ]
    assert sorted(
        collect_rows(
            find_near_duplicates(
                with_conflicting_columns(make_embeddings(spark, rows))
            ).vectors
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        *((vec_id, 3, 100, vec_id == 100) for vec_id in range(100, 104)),
    ]


def test_similarity_threshold_uses_double_precision(spark):
    rotated = [
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.93 + 1e-12, 1), (0.93 - 1e-12, -1))
    ]
    embeddings_df = make_embeddings(
        spark, [(0, [1.0, 0.0], 1), (1, rotated[0], 1), (2, rotated[1], 1)]
    )
    assert sorted(
        collect_rows(
            find_near_duplicates(embeddings_df).vectors, "vec_id", "component_id"
        )
    ) == [(0, 0), (1, 0), (2, 2)]


def test_neighbours_against_brute_force(spark):
    vectors = make_clustered_vectors(2) * 1000
    embeddings_df = make_embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist()))
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, shard_size=700, block_size=40
    )

    by_query = np.array(sorted(collect_rows(neighbours_df))).reshape(-1, 10, 4)
    hits = []
    for query_id, ranked in zip(range(0, len(vectors), 20), by_query, strict=True):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ids = ranked[:, 2].astype(int)
        distances[query_id] = np.inf
        assert ranked[:, 1].tolist() == list(range(1, 11)) and ranked[
            :, 3
        ] == pytest.approx(distances[ids], rel=1e-12)
        assert list(zip(ranked[:, 3], ids)) == sorted(zip(ranked[:, 3], ids))
        hits += np.isin(np.argsort(distances, kind="stable")[:10], ids).tolist()
    assert (
        measure_recall(neighbours_df, embeddings_df, queries_df)
        == pytest.approx(np.mean(hits))
        and np.mean(hits) >= 0.95
    )


def test_computes_exact_distances_only_for_frequently_colliding_vectors(monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((4000, 16))
    candidate_counts = []
    original_distances = neighbours._distances
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda rows, query: candidate_counts.append(len(rows))
        or original_distances(rows, query),
    )
    assert len(list(CollisionCounting()(vectors, vectors[:20], 10))) == 20
    assert sum(candidate_counts) < 0.1 * 20 * len(vectors)


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (10, [1.0, 0.0]),
        (13, [1.0, 0.0]),
        (12, [1.0, 2.0]),
        (11, [1.0, -2.0]),
        (14, [1.0, 0.0, 0.0]),
    ]
    embeddings = [
        *enumerate(INVALID_VECTORS),
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings(spark, ((*row, None) for row in embeddings))
    )
    neighbours_df = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id <= 10 OR vec_id = 14")
    )
    assert sorted(collect_rows(neighbours_df)) == [
        (10, 1, 13, 0.0),
        (10, 2, 11, 2.0),
        (10, 3, 12, 2.0),
    ]
