"""Graph algorithms on a DataFrame of edges ``(src, dst)``.

Each iteration is a join and an aggregation, so a hub's neighbours are never collected in a single task. Each
result is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, expr, posexplode, struct

from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import IterationStore, store
from zoneflow.session import cached

# Approximate number of edges per shard when salting a hub's outgoing edges.
SHARD_EDGES = 100_000


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over distinct edges, returning ``(node, in_degree, score)``.

    The score of a dangling node (one without outgoing edges) is redistributed across all nodes.
    """
    edges = store(edges, "edges")
    endpoints = edges.select(posexplode(array("dst", "src")).alias("is_source", "node"))
    degree_aggs = [
        F.sum("is_source").alias("out_degree"),
        F.sum(1 - col("is_source")).alias("in_degree"),
    ]
    nodes = store(endpoints.groupBy("node").agg(*degree_aggs), "nodes")
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.selectExpr("node", "in_degree", "0d AS score")

    # A score is the sum of incoming contributions plus a uniform base score that makes all scores sum to 1.
    initial_state = nodes.selectExpr("node", "out_degree", "0d AS inflow")
    state = initial_state
    base_score = 1 / n_nodes
    rank_store = IterationStore(edges.sparkSession, "ranks")
    with cached(_shard_edges(edges, nodes)) as sharded_edges:
        for _ in range(iterations):
            contributions = state.filter("out_degree > 0").selectExpr(
                "node AS src",
                f"explode(sequence(0, out_degree div {SHARD_EDGES})) AS shard",
                f"(inflow + {base_score!r}d) * {damping!r}d / out_degree AS inflow",
            )
            inflows = sharded_edges.join(contributions, ["src", "shard"]).selectExpr(
                "dst", "0", "inflow"
            )
            next_state = (
                initial_state.union(inflows)
                .groupBy("node")
                .sum("out_degree", "inflow")
                .toDF(*initial_state.columns)
            )
            observation = Observation()
            state = rank_store.advance(
                next_state.observe(observation, expr("sum(inflow) AS inflow"))
            )
            base_score = (1 - observation.get["inflow"]) / n_nodes
    return nodes.join(state, "node").select(
        "node", "in_degree", (col("inflow") + base_score).alias("score")
    )


def _shard_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Partition and sort edges by ``src`` and ``shard``, so a join on these keys shuffles only the other side."""
    hubs = nodes.selectExpr(
        "node AS src", f"out_degree div {SHARD_EDGES} + 1 AS n_shards"
    ).filter("n_shards > 1")
    return (
        lookup_join(edges, hubs, "src", "left")
        .selectExpr("src", "dst", "pmod(xxhash64(dst), coalesce(n_shards, 1)) AS shard")
        .repartition("src", "shard")
        .sortWithinPartitions("src", "shard")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another. A component's id is its smallest node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither adds edges, and together they roughly halve the length of every chain.
    """
    edge_store = IterationStore(edges.sparkSession, "components")
    canonical_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS lower"
    )
    canonical_edges = edge_store.advance(
        _small_star(_large_star(canonical_edges.distinct()))
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = edge_store.advance(_small_star(_large_star(canonical_edges)))
    roots = canonical_edges.select("lower").distinct()
    return canonical_edges.union(roots.select("lower", "lower")).toDF(
        "node", "component"
    )


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Add the ``size`` of each row's ``component``."""
    return lookup_join(
        members,
        members.groupBy("component").agg(F.count("*").alias("size")),
        "component",
    )


def shortest_distances(
    sources: DataFrame, edges: DataFrame, plain_steps: int = 8
) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from a ``node`` in ``sources``.

    Runs a multi-source breadth-first search, breaking ties by the smallest source id. Each step writes only
    its frontier: the routes that improve on the best known ones. Social graphs have a small diameter, so what
    remains after ``plain_steps`` is mostly chains, and each further step first halves those with shortcut edges.
    """
    edge_store = IterationStore(edges.sparkSession, "edges")
    # Each edge represents a path: ``first`` is the node after ``src`` and ``last`` is the node before ``dst``.
    edges = edge_store.advance(
        edges.selectExpr("src", "dst", "1 AS length", "dst AS first", "src AS last")
    )
    frontier = store(
        sources.distinct().selectExpr(
            "node", "struct(0 AS hops, node AS source) AS route"
        ),
        "frontier",
    )
    visited = frontier
    for step in count(1):
        # Shortcuts move edges to earlier nodes, so edges from all visited nodes must be relaxed again.
        candidates = (
            edges.join(
                frontier if step <= plain_steps else visited, col("src") == col("node")
            )
            .groupBy(col("dst").alias("node"))
            .agg(
                expr("min(struct(route.hops + length AS hops, route.source)) AS route")
            )
        )
        is_not_improved = expr("node = known_node AND route >= known_route")
        frontier = store(
            candidates.join(
                visited.toDF("known_node", "known_route"), is_not_improved, "left_anti"
            ),
            "frontier",
        )
        if frontier.isEmpty():
            return (
                visited.groupBy("node")
                .agg(F.min("route").alias("route"))
                .select("node", "route.*")
            )
        visited = visited.union(frontier)
        if step == plain_steps:
            # Every edge so far has had length 1, so the distances of visited nodes are final.
            edges = lookup_join(
                edges, visited.selectExpr("node AS dst"), "dst", "left_anti"
            )
        if step >= plain_steps:
            edges = edge_store.advance(_add_shortcut_edges(edges))


def _add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Extend each edge with exactly one viable predecessor edge back to that edge's source (pointer jumping).

    A shortest path never backtracks, so in a bidirectional chain only one of a node's two incoming edges is viable.
    """
    in_edge = struct(col("src").alias("start"), "length", "first", "last")
    in_edges = edges.groupBy(col("dst").alias("src")).agg(
        F.count("*").alias("n_ways"),
        array_distinct(array(F.min(in_edge), F.max(in_edge))).alias("ways"),
    )
    # Lengths can only overflow in a cycle with no incoming edges.
    return (
        lookup_join(edges, in_edges.filter("n_ways <= 2"), "src", "left")
        .withColumn("ways", expr("filter(ways, way -> way.last <> first)"))
        .withColumn("way", expr("if(size(ways) = 1, ways[0], NULL)"))
        .selectExpr(
            "coalesce(way.start, src) AS src",
            "dst",
            "try_add(length, zeroifnull(way.length)) AS length",
            "coalesce(way.first, first) AS first",
            "last",
        )
        .dropna()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("lower").alias("least")
    )
    return lookup_join(
        edges.toDF("node", "via"), min_neighbours, "via", "left"
    ).selectExpr("node", "coalesce(least, via) AS lower")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("least"))
    relinked = lookup_join(edges, min_neighbours, "node").selectExpr(
        "if(lower = least, node, lower) AS node", "least AS lower"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf (a single edge, to a smaller node) or a root (only larger neighbours)."""
    endpoints = edges.select(
        posexplode(array("lower", "node")).alias("is_upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_upper").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter("down > 0 AND all > 1").isEmpty()
