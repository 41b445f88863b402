"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Two similar sets must share one of their rarest shingles. A longer prefix of rarest shingles requires more matches and
leaves fewer candidate pairs to verify. The prefix length is chosen per document by estimated cost in
``shingle_sets.choose_min_prefix_matches``. Shingles that extend a prefix can only prune candidates, never add them, so
they are compared per pair and excluded from the candidate generation join.

Text is split on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct shingles, compared by
64-bit hash; a text with fewer words than the shingle size becomes a single shingle. Texts are never truncated. A null
or blank text has an empty set and matches nothing, not even another blank text. The threshold is inclusive. Rows with
a null id are dropped, and rows with the same id are deduplicated by keeping the text with the smallest SHA-256. Other
columns are ignored. Empty input yields empty output.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from zoneflow.functions.values import pushdown_barrier
from zoneflow.llm.arrays import MIB
from zoneflow.llm.frames import (
    estimate_partition_count,
    shuffles_released,
    select_texts,
)
from zoneflow.llm.shingle_sets import build_ordered_sets
from zoneflow.operators.graph import connected_components
from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import store

# Approximate number of documents per salt bucket when joining on a prefix shingle.
PORTION = 500
# Cost per posting of another leader round, in join comparisons. A round shuffles every posting and verifies a pair
# for many of them.
MEETINGS_PER_POSTING = 64


class SimilarPairs(NamedTuple):
    # (left_id, right_id, similarity) for every linked pair of distinct texts, with left_id < right_id.
    pairs: DataFrame
    # (doc_id, n_shingles, original): original is the canonical id used in pairs, the minimum id with the same text.
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame, words: int = 5, percent: int = 75, chunk_bytes: int = 4 * MIB
) -> SimilarPairs:
    """Return every pair of distinct texts with a Jaccard similarity of at least ``percent`` percent.

    A cluster of n near duplicates yields about n^2/2 pairs. Use ``find_near_duplicate_groups`` if only groups matter.
    """
    members, prefix_join = _prepare_prefix_join(documents, words, percent, chunk_bytes)
    postings = store(prefix_join.postings(), "postings").withColumn(
        "component", col("doc.id")
    )
    return SimilarPairs(
        prefix_join.verify(
            prefix_join.meet_across(postings, prefix_join.open_shingles(postings))
        ),
        members,
    )


def find_near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 75, chunk_bytes: int = 4 * MIB
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, identifying each connected component by its minimum id.

    The groups match those of ``find_similar_pairs`` exactly, but already connected documents are not compared. Each
    document is first compared only with the leaders (highest-priority documents) of its prefix shingles, which
    connects a large near-duplicate cluster at linear cost. This repeats with new leaders while it is cost-effective.
    All remaining candidate pairs that span different groups are then verified.
    """
    members, prefix_join = _prepare_prefix_join(documents, words, percent, chunk_bytes)
    with shuffles_released(documents.sparkSession):
        components = _find_components(prefix_join).toDF("original", "component")
    component_id = expr(
        "if(n_shingles = 0, doc_id, coalesce(component, original))"
    ).alias("component_id")
    return lookup_join(members, components, "original", "left").select(
        "doc_id", "n_shingles", component_id
    )


def _prepare_prefix_join(
    documents: DataFrame, words: int, percent: int, chunk_bytes: int
) -> tuple[DataFrame, "_PrefixJoin"]:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the threshold is a percentage above 0."
        )
    texts = select_texts(documents)
    with shuffles_released(documents.sparkSession):
        digests = texts.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest")
        digests = store(
            digests.groupBy("doc_id").agg(F.min("digest").alias("digest")), "digests"
        )
        canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
        id_mapping = store(
            lookup_join(digests, canonical_ids, "digest").drop("digest"), "originals"
        )
        exact_duplicates = id_mapping.filter("doc_id <> original")
        sets = store(
            build_ordered_sets(
                texts,
                exact_duplicates,
                words,
                percent,
                estimate_partition_count(texts, chunk_bytes),
            ),
            "shingle-sets",
        )
    members = id_mapping.join(
        sets.selectExpr("doc_id AS original", "size AS n_shingles"), "original"
    )
    return members.select("doc_id", "n_shingles", "original"), _PrefixJoin(
        sets.filter("prefix > 0"), percent
    )


def _find_components(prefix_join: "_PrefixJoin") -> DataFrame:
    """Return ``(node, component)`` rows covering at least every document linked to one with a smaller id."""
    postings = store(prefix_join.postings(), "postings")
    links = store(
        prefix_join.verify(prefix_join.meet_leaders(postings, col("doc.typicality"))),
        "links",
    )
    components = connected_components(links.toDF("src", "dst", "similarity"))
    cost_budget = MEETINGS_PER_POSTING * postings.count()
    join_cost = float("inf")
    for iteration in count():
        clustered = postings.join(components, col("doc.id") == col("node"), "left")
        clustered = clustered.selectExpr(
            "shingle", "doc", "coalesce(component, doc.id) AS component"
        )
        shingles = store(prefix_join.open_shingles(clustered), "open-shingles")
        previous_cost = join_cost
        join_cost = (
            shingles.agg(expr("sum(double(n_docs) * n_outside)")).first()[0] or 0
        )
        if join_cost <= cost_budget or join_cost > 0.75 * previous_cost:
            return _merge_components(
                components,
                prefix_join.verify(prefix_join.meet_across(clustered, shingles)),
            )
        unresolved = postings.join(shingles, "shingle", "left_semi")
        hash_priority = xxhash64("doc.id", lit(iteration))
        components = _merge_components(
            components,
            prefix_join.verify(prefix_join.meet_leaders(unresolved, hash_priority)),
        )


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Update the components incrementally with new links. Only edges between existing components are traversed."""
    for side in ("left", "right"):
        links = links.join(components.toDF(f"{side}_id", side), f"{side}_id", "left")
    component_edges = links.selectExpr(
        "coalesce(left, left_id) AS src", "coalesce(right, right_id) AS dst"
    )
    component_edges = store(component_edges.filter("src <> dst"), "links")
    if component_edges.isEmpty():
        return components
    merged = connected_components(component_edges)
    members = components.filter("node <> component").join(
        merged.toDF("component", "merged"), "component", "left"
    )
    return store(
        members.selectExpr("node", "coalesce(merged, component) AS component").union(
            merged
        ),
        "components",
    )


class _PrefixJoin(NamedTuple):
    """Candidate generation and verification over shingle sets.

    A posting is a ``(shingle, doc)`` row of the inverted index, and a candidate pair is two docs ``a`` and ``b``.
    """

    sets: DataFrame
    percent: int

    def postings(self) -> DataFrame:
        """Return a posting for each shingle that could be the first one a document shares with a match.

        All other common shingles would come after it, so the number remaining from that position (``rest``) must
        reach the minimum overlap, at least with the smallest document that has the shingle in its prefix.
        """
        shortest_prefix = (
            "posexplode(slice(shared, 1, prefix - matches + 1)) AS (place, shingle)"
        )
        postings = self.sets.selectExpr(
            "*", "size(shared) AS n_shared", shortest_prefix
        ).selectExpr(
            "shingle",
            "struct(doc_id AS id, size, n_shared - place AS rest, typicality) AS doc",
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("doc.size").alias("smallest"), F.count("*").alias("n")
        )
        return (
            lookup_join(postings, shingle_stats.filter("n > 1"), "shingle")
            .filter(f"doc.rest >= {self._overlap('doc.size', 'smallest')}")
            .select("shingle", "doc")
        )

    def meet_leaders(self, postings: DataFrame, priority: Column) -> DataFrame:
        """Pair each posting with its shingle's leader, the document with the highest ``priority``."""
        leaders = postings.groupBy("shingle").agg(
            F.max(struct(priority, "doc"))["doc"].alias("b")
        )
        return lookup_join(
            postings.selectExpr("shingle", "doc AS a"), leaders, "shingle"
        ).filter("a.id <> b.id")

    def open_shingles(self, postings: DataFrame) -> DataFrame:
        """Return shingles that span several components, with the largest (``main``) and the posting count outside it."""
        return (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("n_docs"),
                (F.sum("count") - F.max("count")).alias("n_outside"),
                F.max(struct("count", "component"))["component"].alias("main"),
            )
            .filter("n_outside > 0")
        )

    def meet_across(self, postings: DataFrame, shingles: DataFrame) -> DataFrame:
        """Self-join postings on shingle to pair documents from different components, once per shingle.

        The main component is never joined with itself, and frequent shingles are salted to spread them across tasks.
        """
        postings = postings.join(shingles, "shingle").withColumn(
            "n_portions", expr(f"n_docs div {PORTION} + 1")
        )
        replicated = postings.filter("component <> main").selectExpr(
            "shingle",
            "explode(sequence(0, n_portions - 1)) AS portion",
            "component AS own",
            "doc AS a",
        )
        salted = postings.selectExpr(
            "shingle",
            "pmod(xxhash64(doc.id), n_portions) AS portion",
            "component",
            "main",
            "doc AS b",
        )
        return replicated.join(salted, ["shingle", "portion"]).filter(
            "component = main OR component < own"
        )

    def verify(self, candidate_pairs: DataFrame) -> DataFrame:
        """Return ``(left_id, right_id, similarity)`` for pairs that pass the prefix filter and the exact check.

        At most as many of the required common shingles can fall outside the two prefixes as the longer suffix holds.
        Extending both prefixes by one shingle therefore requires one more match.

        A leader can be paired with a third of all documents, so it goes on the left side, whose set is joined last.
        By then its pairs already carry the other set, so Spark's skew handling, which splits a hot key by size in
        bytes, sees their true cost.
        """
        min_overlap = self._overlap("left_size", "right_size")
        pairs = (
            candidate_pairs.filter(
                f"least(a.rest, b.rest) >= {self._overlap('a.size', 'b.size')}"
            )
            .groupBy(least("a.id", "b.id"), greatest("a.id", "b.id"))
            .agg(F.max("b.id").alias("left_id"), F.min("a.id").alias("right_id"))
        )
        prefix_overlaps = self._with_common(pairs, "slice(shared, 1, prefix)")
        filtered_pairs = prefix_overlaps.filter(
            f"common >= {min_overlap} - greatest(left_suffix, right_suffix)"
        )
        links = self._with_common(filtered_pairs, "shared").filter(
            f"common >= {min_overlap}"
        )
        return links.selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
            "common / (left_size + right_size - common) AS similarity",
        )

    def _with_common(self, pairs: DataFrame, shingles_expr: str) -> DataFrame:
        """Add ``common``, the intersection size of the shingles that ``shingles_expr`` selects from each document."""
        pairs = pairs.select("left_id", "right_id")
        sets = self.sets.selectExpr(
            "doc_id", "size", "size(shared) - prefix", shingles_expr
        )
        for side in ("right", "left"):
            columns = [
                f"{side}_{name}" for name in ("id", "size", "suffix", "shingles")
            ]
            pairs = pairs.join(sets.toDF(*columns), columns[0])
        return pairs.withColumn(
            "common",
            pushdown_barrier(
                F.size(array_intersect("left_shingles", "right_shingles"))
            ),
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap at which sets of these sizes match, using integer arithmetic."""
        return f"(({self.percent} * ({size} + {other_size}) + {99 + self.percent}) div {100 + self.percent})"
