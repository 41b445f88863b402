"""Near-duplicate embedding detection by approximate nearest neighbour search on per-shard small-world graphs."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, size
from pyspark.sql.pandas.types import to_arrow_schema

from zoneflow.llm.frames import hash_partition_id, shuffles_released
from zoneflow.llm.small_world import BATCH_SIZE, SmallWorld
from zoneflow.llm.vectors import as_matrix, normalize_rows, prepare_vectors
from zoneflow.llm.words import splitmix64
from zoneflow.operators.graph import connected_components
from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import store
from zoneflow.workers import map_groups

_NEIGHBOURS_FIELD = pa.field("neighbours", pa.list_(pa.list_(pa.int32())))
# Each tile (shard pair) emits one row per linked vector, plus one audit row with a null vec_id.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (
            "vec_id",
            "n_links",
            "root",
            "space",
            "shard",
            "query_shard",
            "beam",
        )
    }
    | {"link_recall": pa.float64(), "nearest_recall": pa.float64()}
)
# Graph search runs in single precision, so its threshold is lowered by this margin to allow for rounding error.
_MARGIN = 1e-3


@dataclass(frozen=True)
class GraphSearchConfig:
    """Graph construction parameters and search recall targets.

    A recall audit compares the results of ``audited`` queries with brute force. It passes if they find at least
    ``link_recall`` of the true links and ``nearest_recall`` of the nearest neighbours; the latter also covers shards
    with few links. Link recall is averaged over the queries that have links, so that the many links of a large
    cluster cannot mask a missed pair.
    """

    shard_size: int = 16_384
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audited: int = 256
    link_recall: float = 0.999
    nearest_recall: float = 0.95

    def passes(self, link_recall: float, nearest_recall: float) -> bool:
        return link_recall >= self.link_recall and nearest_recall >= self.nearest_recall


class NearDuplicates(NamedTuple):
    # (vec_id, n_links, component_id, kept) for every vector.
    vectors: DataFrame
    # Final beam width and measured recall for each shard pair; space is the minimum vec_id of its label.
    audits: DataFrame


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> NearDuplicates:
    """Link ``(vec_id, embedding, label)`` rows with the same label and a cosine similarity of at least ``threshold``.

    ``n_links`` counts a vector's direct links, ``component_id`` is the minimum id in its connected component, and
    ``kept`` flags the vector with that id. Every link is verified in double precision, so there are no false positives.

    Exact duplicates are merged first. Each label's vectors are hash-partitioned into shards of bounded size, a graph
    is built per shard, and every shard pair (tile) is searched in one direction. A tile doubles its beam width until
    its recall audit passes. It emits only link counts and a spanning forest, so the pairs of a large near-duplicate
    cluster are never materialized.

    A vector has no links if it has no label, is null, empty or zero, or contains a null or non-finite element.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, rows with the same id count as
    one vector, and other columns are ignored. Empty input yields empty output.
    """
    with shuffles_released(embeddings.sparkSession):
        vectors = store(prepare_vectors(embeddings, "label"), "vectors")
        by_vector = (
            vectors.dropna(subset=["vector"])
            .filter("label IS NOT NULL")
            .groupBy("label", "vector")
        )
        deduplicated = store(
            by_vector.agg(
                F.min("vec_id").alias("original"), count("*").alias("copies")
            ),
            "originals",
        )
        exact_duplicates = store(deduplicated.filter("copies > 1"), "copied")
        shards = _assign_shards(deduplicated, search)
        schema = to_arrow_schema(shards.schema).append(_NEIGHBOURS_FIELD)
        nodes = map_groups(
            shards, ["space", "shard"], partial(_build_graph, search), schema
        )
        tiles = nodes.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS other"
        ).selectExpr(
            "*",
            "least(shard, other) AS graph_shard",
            "greatest(shard, other) AS query_shard",
        )
        tile_keys = ["space", "graph_shard", "query_shard"]
        results = store(
            map_groups(
                tiles,
                tile_keys,
                partial(_search_tile, threshold, search),
                _SEARCH_RESULT_SCHEMA,
            ),
            "findings",
        )
        components = connected_components(
            results.selectExpr("vec_id AS src", "root AS dst")
        )

    link_counts = results.groupBy(col("vec_id").alias("original")).agg(
        F.sum("n_links").alias("found")
    )
    linked = link_counts.join(components.toDF("original", "component"), "original")
    with_canonical_id = vectors.join(
        exact_duplicates, ["label", "vector"], "left"
    ).withColumn("original", coalesce("original", "vec_id"))
    clustered = lookup_join(with_canonical_id, linked, "original", "left").selectExpr(
        "vec_id",
        "zeroifnull(found) + zeroifnull(copies - 1) AS n_links",
        "coalesce(component, original) AS component_id",
    )
    audits = results.filter("vec_id IS NULL").drop("vec_id", "n_links", "root")
    return NearDuplicates(
        clustered.withColumn("kept", col("vec_id") == col("component_id")), audits
    )


def _assign_shards(vectors: DataFrame, search: GraphSearchConfig) -> DataFrame:
    vectors = vectors.withColumn("dimensions", size("vector")).withColumnRenamed(
        "original", "vec_id"
    )
    spaces = vectors.groupBy("label", "dimensions").agg(
        F.min("vec_id").alias("space"),
        ceil(count("*") / search.shard_size).alias("n_shards"),
    )
    shard = hash_partition_id(col("n_shards"), "vec_id").alias("shard")
    with_space = lookup_join(vectors, spaces, ["label", "dimensions"])
    return with_space.select("space", "n_shards", shard, "vec_id", "copies", "vector")


def _sort_in_graph_order(shard: pa.Table) -> pa.Table:
    return shard.take(
        np.argsort(splitmix64(shard["vec_id"].to_numpy().view(np.uint64)))
    )


def _build_graph(search: GraphSearchConfig, shard: pa.Table) -> pa.Table:
    """Build the shard's graph and append each node's adjacency lists, one per layer that contains the node."""
    shard = _sort_in_graph_order(shard)
    vectors = normalize_rows(as_matrix(shard["vector"])).astype(np.float32)
    layers = SmallWorld.build(vectors, search.degree, search.build_beam).layers
    neighbours = [
        [layer[node] for layer in layers if node < len(layer)]
        for node in range(len(shard))
    ]
    return shard.append_column(
        _NEIGHBOURS_FIELD, pa.array(neighbours, _NEIGHBOURS_FIELD.type)
    )


class _Tile:
    """One shard's graph, paired with query vectors from the same or another shard."""

    def __init__(self, nodes: pa.Table, queries: pa.Table, threshold: float):
        self.is_own = queries is nodes
        self.threshold = threshold
        self.nodes = normalize_rows(as_matrix(nodes["vector"]))
        self.queries = (
            self.nodes if self.is_own else normalize_rows(as_matrix(queries["vector"]))
        )
        layer_counts = pc.list_value_length(nodes["neighbours"]).to_numpy()
        layers = [
            as_matrix(
                pc.list_element(
                    nodes["neighbours"][: np.count_nonzero(layer_counts > level)], level
                ),
                np.int32,
            )
            for level in range(layer_counts[0])
        ]
        self.graph = SmallWorld(self.nodes.astype(np.float32), layers)

    def search(
        self, rows: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a rows-by-nodes mask of verified links for the given query rows, and their beams.

        Falls back to brute force when the beam width is at least the shard size.
        """
        if beam_width < len(self.nodes):
            queries = self.queries[rows].astype(np.float32)
            beams, cosines = self.graph.search(
                queries, beam_width, hints=rows if self.is_own else None
            )
            link_mask = self.graph.within(
                self.threshold - _MARGIN, queries, beams, cosines
            )
        else:
            beams = np.arange(len(self.nodes))
            link_mask = np.ones((len(rows), len(self.nodes)), bool)
        if self.is_own:
            link_mask[np.arange(len(rows)), rows] = False
        row_idx = np.flatnonzero(link_mask.any(axis=1))
        node_idx = np.flatnonzero(link_mask.any(axis=0))
        link_mask[np.ix_(row_idx, node_idx)] &= (
            self.queries[rows[row_idx]] @ self.nodes[node_idx].T >= self.threshold
        )
        return link_mask, beams

    def audit(self, rows: np.ndarray, beam_width: int) -> tuple[float, float]:
        """Return the mean per-query link recall and the nearest neighbour recall, measured against brute force."""
        cosines = self.queries[rows] @ self.nodes.T
        if self.is_own:
            cosines[np.arange(len(rows)), rows] = -np.inf
        n_true = np.count_nonzero(cosines >= self.threshold, axis=1)
        link_mask, beams = self.search(rows, beam_width)
        nearest_recall = (beams == cosines.argmax(axis=1)[:, None]).any(axis=1).mean()
        link_recalls = (
            np.count_nonzero(link_mask, axis=1)[n_true > 0] / n_true[n_true > 0]
        )
        return link_recalls.mean() if len(link_recalls) else 1.0, nearest_recall


def _search_tile(
    threshold: float, search: GraphSearchConfig, rows: pa.Table
) -> pa.Table:
    space, shard, query_shard = (
        rows[name][0].as_py() for name in ("space", "graph_shard", "query_shard")
    )
    nodes = _sort_in_graph_order(rows.filter(pc.equal(rows["shard"], shard)))
    queries = (
        nodes
        if query_shard == shard
        else _sort_in_graph_order(rows.filter(pc.equal(rows["shard"], query_shard)))
    )
    if not len(nodes) or not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    tile = _Tile(nodes, queries, threshold)

    # Queries are in hash order, so the last ones are a random sample outside the upper layers, where search is easiest.
    sample = np.arange(len(queries))[-search.audited :]
    beam_width = search.first_beam
    while not search.passes(
        *(recall := tile.audit(sample, beam_width))
    ) and beam_width < len(nodes):
        beam_width *= 2

    members = nodes if tile.is_own else pa.concat_tables([nodes, queries])
    ids = members["vec_id"].to_numpy()
    copy_counts = members["copies"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    # Bitmap of the links found so far, used only when a shard queries itself.
    seen_links = np.zeros(
        (len(nodes) if tile.is_own else 0, -(-len(nodes) // 8)), np.uint8
    )
    for start in range(0, len(queries), BATCH_SIZE):
        batch = np.arange(start, min(start + BATCH_SIZE, len(queries)))
        link_mask, _ = tile.search(batch, beam_width)
        row_idx, node_idx = np.nonzero(link_mask)
        query_idx = batch[row_idx] + len(members) - len(queries)
        if tile.is_own:
            # Deduplicate links found from both endpoints: the later query counts one only if the earlier missed it.
            seen_links[batch] = np.packbits(link_mask, axis=1, bitorder="little")
            is_new = (query_idx < node_idx) | (
                seen_links[node_idx, query_idx >> 3] >> (query_idx & 7) & 1 == 0
            )
            query_idx = query_idx[is_new]
            node_idx = node_idx[is_new]
        np.add.at(n_links, query_idx, copy_counts[node_idx])
        np.add.at(n_links, node_idx, copy_counts[query_idx])
        _union_sets(roots, query_idx, node_idx)

    linked = pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )
    audit = dict(
        zip(
            _SEARCH_RESULT_SCHEMA.names[3:],
            (space, shard, query_shard, beam_width, *recall),
        )
    )
    return pa.concat_tables(
        [pa.Table.from_pylist([audit], _SEARCH_RESULT_SCHEMA), linked],
        promote_options="default",
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``roots`` is fully path-compressed on entry and on return."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
