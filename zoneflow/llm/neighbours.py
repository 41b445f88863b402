"""Approximate nearest neighbours by collision counting (Huang et al., "Query-Aware Locality-Sensitive Hashing").

The index stores one sorted array of projected vectors per random projection line. On each line, a vector collides with
a query if it falls within a window centred on the query's projection. Widening the windows in proportion to the search
radius acts like rehashing into wider buckets without rebuilding the index (virtual rehashing). Vectors that reach the
collision threshold become candidates and get an exact distance, until the nearest candidates are within the radius.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number, sequence, size

from zoneflow.llm.arrays import concat_ranges
from zoneflow.llm.frames import hash_partition_id
from zoneflow.llm.vectors import as_matrix, prepare_vectors
from zoneflow.scratch import store
from zoneflow.workers import map_groups

_NEIGHBOURS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes (vectors, queries, k) and yields the row indices and distances of each query's nearest vectors.
Search = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


class _ProjectionIndex:
    """Paged index of vectors sorted by their projection onto each line. Windows grow by whole pages."""

    PAGE = 32

    def __init__(self, projections: np.ndarray):
        self._lines = np.arange(len(projections))
        self._n_vectors = projections.shape[1]
        order = np.argsort(projections, axis=1)
        padding = ((0, 0), (0, -self._n_vectors % self.PAGE))
        positions = np.pad(
            np.take_along_axis(projections, order, axis=1), padding, "edge"
        )
        self._firsts = _projection_sort_keys(
            self._lines[:, None], positions[:, :: self.PAGE]
        ).ravel()
        self._lasts = _projection_sort_keys(
            self._lines[:, None], positions[:, self.PAGE - 1 :: self.PAGE]
        ).ravel()
        row_indices = np.pad(order, padding, constant_values=self._n_vectors)
        self._pages = row_indices.astype(np.min_scalar_type(self._n_vectors)).reshape(
            -1, self.PAGE
        )

    def window(
        self, centres: np.ndarray, half_width: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[start, stop)`` range of pages within ``half_width`` of the centre on each line."""
        return (
            np.searchsorted(
                self._lasts, _projection_sort_keys(self._lines, centres - half_width)
            ),
            np.searchsorted(
                self._firsts,
                _projection_sort_keys(self._lines, centres + half_width),
                "right",
            ),
        )

    def occurrences(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the occurrences of each vector in the given page ranges."""
        entries = self._pages.take(
            concat_ranges(starts, stops - starts), axis=0
        ).ravel()
        return np.bincount(entries, minlength=self._n_vectors)[: self._n_vectors]

    def typical_width(self, pages: np.ndarray) -> float:
        return np.median(
            (
                self._lasts.take(pages, mode="clip")
                - self._firsts.take(pages, mode="clip")
            ).imag
        )


@dataclass(frozen=True)
class CollisionCounting:
    """LSH search that misses each true neighbour with probability at most ``miss_rate``, regardless of the data.

    A window's half-width is ``reach`` times the search radius. More ``lines`` mean fewer false positives to verify.
    """

    lines: int = 128
    reach: float = 1.2
    miss_rate: float = 0.03
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate`` for a vector within the radius."""
        p = math.erf(self.reach / math.sqrt(2))
        n = self.lines
        cdf = np.cumsum(
            [
                math.comb(n, hits) * p**hits * (1 - p) ** (n - hits)
                for hits in range(n + 1)
            ]
        )
        return int(np.searchsorted(cdf, self.miss_rate, "right"))

    def __call__(
        self, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        directions = np.random.default_rng(self.seed).standard_normal(
            (self.lines, vectors.shape[1])
        )
        index = _ProjectionIndex(directions @ vectors.T)
        for query in queries:
            yield self._nearest(
                index, vectors, query, directions @ query, min(k, len(vectors))
            )

    def _nearest(
        self,
        index: _ProjectionIndex,
        vectors: np.ndarray,
        query: np.ndarray,
        projected_query: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = stops = index.window(projected_query, 0)[0]
        # Start with a radius whose typical window covers a page or two, but above the projection's rounding error.
        radius = max(
            index.typical_width(starts) / 2, 1e-12 * np.abs(query).max(), 1e-300
        )
        collisions = np.zeros(len(vectors), np.int64)
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        kth_distance = np.inf
        while True:
            new_starts, new_stops = index.window(projected_query, self.reach * radius)
            collisions += index.occurrences(
                np.append(new_starts, stops), np.append(starts, new_stops)
            )
            starts, stops = new_starts, new_stops

            candidates = np.flatnonzero(collisions >= self.threshold)
            # Reset the candidates' counts low enough that they cannot reach the threshold again.
            collisions[candidates] = -self.lines - 1
            new_distances = _distances(vectors[candidates], query)
            mask = new_distances <= kth_distance
            rows, distances = _top_k(
                np.append(rows, candidates[mask]),
                np.append(distances, new_distances[mask]),
                k,
            )
            kth_distance = distances[-1] if len(rows) == k else np.inf
            if kth_distance <= radius:
                return rows, distances
            # Collision counts grow at most linearly with the radius, so a smaller step is unlikely to add a candidate.
            radius = min(
                kth_distance,
                radius * max(1.15, self.threshold / max(collisions.max(), 1)),
            )


def brute_force(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run an exact k-NN search, used as the ground truth for measuring recall."""
    return (
        _top_k(np.arange(len(vectors)), _distances(vectors, query), k)
        for query in queries
    )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: Search = CollisionCounting(),
    shard_size: int = 8192,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs have columns ``(vec_id, embedding)``, and a query never matches its own id. ``score`` is the exact
    Euclidean distance in double precision, with ties broken by the smaller id. Every vector is indexed. Vectors are
    hash-partitioned into shards and queries into blocks, and each task searches one (shard, block) pair, so neither
    input has to be small.

    Vectors that are null, empty, zero or have a null or non-finite component are excluded, and a query is only compared
    with vectors of the same dimension. Rows with a null id are dropped, rows are deduplicated by id, other columns
    are ignored, and an empty input returns no rows.
    """
    vectors = store(prepare_vectors(embeddings).dropna(), "vectors")
    queries = store(prepare_vectors(queries).dropna(), "queries")
    n_shards = vectors.count() // shard_size + 1
    n_blocks = queries.count() // block_size + 1
    all_shards, all_blocks = (
        explode(sequence(lit(0), lit(n - 1))) for n in (n_shards, n_blocks)
    )
    replicated_vectors = vectors.select(
        "*", lit(False), hash_partition_id(n_shards, "vec_id"), all_blocks
    )
    replicated_queries = queries.select(
        "*", lit(True), all_shards, hash_partition_id(n_blocks, "vec_id")
    )
    tiles = replicated_vectors.union(replicated_queries).toDF(
        "vec_id", "vector", "is_query", "shard", "block"
    )
    tiles = tiles.withColumn("dimensions", size("vector"))
    candidates = map_groups(
        tiles,
        ["dimensions", "shard", "block"],
        partial(_search_tile, search, k),
        _NEIGHBOURS,
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    results: DataFrame, embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> float:
    """Return recall@k: the fraction of the true ``k`` nearest neighbours in ``results``, or 1 if there are none."""
    exact = find_nearest_neighbours(embeddings, queries, k, brute_force)
    hits = exact.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(expr("coalesce(avg(zeroifnull(hit)), 1)")).first()[0]


def _search_tile(search: Search, k: int, tile: pa.Table) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    if not len(queries) or not len(shard):
        return _NEIGHBOURS.empty_table()
    # Request k + 1 neighbours because a query may match itself.
    rows, distances = zip(
        *search(as_matrix(shard["vector"]), as_matrix(queries["vector"]), k + 1)
    )
    query_ids = np.repeat(
        queries["vec_id"].to_numpy(), [len(matches) for matches in rows]
    )
    vec_ids = shard["vec_id"].to_numpy()[np.concatenate(rows)]
    return pa.table(
        [query_ids, vec_ids, np.concatenate(distances)], schema=_NEIGHBOURS
    ).filter(query_ids != vec_ids)


def _projection_sort_keys(line: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Encode (line, position) as complex keys. These sort by real part first, so one binary search covers all lines."""
    keys = np.empty(position.shape, complex)
    keys.real, keys.imag = line, position
    return keys


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _top_k(
    rows: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rows, distances))[:k]
    return rows[order], distances[order]
