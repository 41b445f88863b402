"""Top-k product recommendations for each buyer."""

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    log1p,
    pmod,
    posexplode,
    xxhash64,
)

from zoneflow.operators.cleansing import of_known_users
from zoneflow.operators.joins import lookup_join, union_by_name
from zoneflow.operators.ranking import TOP_K, top
from zoneflow.operators.running import running_total
from zoneflow.scratch import store
from zoneflow.workers import configure_worker_pythonpath

# Target number of purchases per ALS block.
BLOCK_PURCHASES = 5_000_000
# Scoring group size: approximate buyers per hash bucket (``lot``), and positions of each factor ranking per page.
LOT_BUYERS = 8192
PAGE_PLACES = 1024


def recommend(
    transactions: DataFrame, k: int = TOP_K, tastes: int = 14, seed: int = 7
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products for each buyer, or all of them if fewer remain.

    Trains implicit ALS on all purchases with ``tastes`` latent factors. A score is the dot product of the buyer and
    product factors. ``select_top_k_products`` finds each buyer's highest scores across the whole catalogue.
    """
    purchases = of_known_users(transactions).filter(isnotnull("product_id"))
    interactions = store(
        purchases.groupBy("user_id", "product_id").agg(count("*").alias("times")),
        "purchases",
    )
    n_interactions = interactions.count()
    if not n_interactions:
        return interactions.selectExpr(
            "user_id", "1 AS rank", "product_id", "0d AS score"
        )

    buyers = _index_keys(interactions, "user_id", "user")
    products = _index_keys(interactions, "product_id", "item")
    ratings = interactions.join(buyers, "user_id").join(products, "product_id")
    estimator = ALS(
        rank=tastes,
        implicitPrefs=True,
        nonnegative=True,
        alpha=5,
        regParam=0.1,
        maxIter=8,
        seed=seed,
    )
    model = estimator.setNumBlocks(2 + n_interactions // BLOCK_PURCHASES).fit(
        ratings.withColumn("rating", log1p("times"))
    )
    buyers = store(
        buyers.join(model.userFactors.toDF("user", "likes"), "user"), "buyers"
    )
    products = store(
        products.join(model.itemFactors.toDF("item", "traits"), "item"), "products"
    )
    return select_top_k_products(buyers, products, interactions, k)


def select_top_k_products(
    buyers: DataFrame, products: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` unpurchased products ``(product_id, traits)`` for each buyer ``(user_id, count, likes)``.

    Uses Fagin's threshold algorithm, taking candidates from the top of each latent factor's ranking. Factors are
    non-negative, so the next entries in the rankings give an upper bound on any unseen product's score. The search
    depth grows until ``k`` candidates reach that bound or the catalogue is exhausted. Candidate ties are broken by ID.

    Candidates are only materialised inside the scoring task, which emits at most ``k`` rows per buyer and page.
    """
    configure_worker_pythonpath(buyers.sparkSession)
    rankings = store(_rank_products_by_factor(products), "places")
    n_products = products.count()
    pages = rankings.withColumn("page", expr(f"(place - 1) div {PAGE_PLACES}"))
    pages = pages.join(products.select("product_id", "traits"), "product_id")
    results = []
    depth_multiplier = 4
    n_buyers = buyers.count()
    while True:
        buyer_depths = buyers.select(
            "user_id",
            "likes",
            _candidate_depths(k, depth_multiplier, n_products).alias("depths"),
        )
        scored = _top_k_per_page(
            buyer_depths, pages, interactions, k, n_lots=1 + n_buyers // LOT_BUYERS
        )
        # Deduplicate, since a product can appear on different pages in different factor rankings.
        scored = scored.repartition("user_id").distinct()
        top_k = store(
            top(scored, [desc("score"), asc("product_id")], k, per=["user_id"]),
            "offers",
        )

        depths = buyer_depths.select("*", posexplode("likes").alias("taste", "liking"))
        depths = depths.selectExpr(
            "user_id", "taste", "liking", "depths[taste] AS depth"
        )
        next_entries = lookup_join(
            depths.withColumn("place", col("depth") + 1),
            rankings,
            ["taste", "place"],
            "left",
        )
        bounds = next_entries.groupBy("user_id").agg(
            expr("round(sum(double(liking) * weight), 9)").alias("bound"),
            F.max("depth").alias("deepest"),
        )
        unresolved = (
            bounds.filter(col("deepest") < n_products)
            .join(top_k.filter(col("rank") == k), "user_id", "left")
            .filter("score IS NULL OR score < bound")
        )
        buyers = store(buyers.join(unresolved, "user_id", "left_semi"), "buyers")
        results.append(top_k.join(buyers, "user_id", "left_anti"))
        if not (n_buyers := buyers.count()):
            return union_by_name(results)
        depth_multiplier *= 4


def _top_k_per_page(
    buyer_depths: DataFrame,
    pages: DataFrame,
    interactions: DataFrame,
    k: int,
    n_lots: int,
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased candidates per searched page, as ``(user_id, product_id, score)``."""
    buyer_depths = buyer_depths.withColumn(
        "last_page", expr(f"(array_max(depths) - 1) div {PAGE_PLACES}")
    )
    product_pages = pages.groupBy("product_id").agg(collect_set("page").alias("pages"))
    purchased = (
        lookup_join(
            interactions.join(buyer_depths.select("user_id", "last_page"), "user_id"),
            product_pages,
            "product_id",
        )
        .selectExpr(
            "user_id",
            "product_id",
            "explode(filter(pages, page -> page <= last_page)) AS page",
        )
        .groupBy("user_id", "page")
        .agg(collect_list("product_id").alias("owned"))
    )
    buyer_pages = buyer_depths.selectExpr(
        "*",
        f"pmod(xxhash64(user_id), {n_lots}) AS lot",
        "explode(sequence(0L, last_page)) AS page",
    )
    replicated_pages = (
        buyer_pages.select("lot", "page").distinct().join(pages.drop("weight"), "page")
    )
    buyer_pages = buyer_pages.join(purchased, ["user_id", "page"], "left").withColumn(
        "owned", coalesce("owned", array())
    )
    cogrouped = buyer_pages.groupBy("lot", "page").cogroup(
        replicated_pages.toDF(*replicated_pages.columns).groupBy("lot", "page")
    )
    schema = interactions.selectExpr(
        "user_id", "product_id", "0d AS score"
    ).schema.toNullable()
    scored = cogrouped.applyInArrow(
        lambda buyers, page: _score_page(buyers, page, k), schema
    )
    return scored.withColumn("score", F.round("score", 9))


def _score_page(buyers: pa.Table, page: pa.Table, k: int) -> pa.Table:
    page = page.sort_by([("taste", "ascending"), ("place", "ascending")])
    product_ids, first_indices, inverse_indices = np.unique(
        page["product_id"].to_numpy(), return_index=True, return_inverse=True
    )
    item_factors = np.stack(page["traits"].take(first_indices).to_numpy()).astype(
        np.float64
    )
    rankings = inverse_indices.reshape(item_factors.shape[1], -1)
    ranks = page["place"].to_numpy()[: rankings.shape[1]]
    top_rows, top_scores = [], []
    for user_factors, depths, purchased_ids in zip(
        *(buyers[name].to_numpy() for name in ("likes", "depths", "owned"))
    ):
        is_candidate = np.zeros(len(product_ids), bool)
        is_candidate[rankings[ranks <= depths[:, None]]] = True
        is_candidate[product_ids.searchsorted(purchased_ids)] = False
        candidates = np.flatnonzero(is_candidate)
        # Sum in a fixed order so that a product's score is bitwise identical on every page.
        scores = (item_factors[candidates] * user_factors).cumsum(axis=1)[:, -1]
        top_indices = np.argsort(-scores.round(9), kind="stable")[:k]
        top_rows.append(first_indices[candidates[top_indices]])
        top_scores.append(scores[top_indices])
    users = buyers["user_id"].take(
        np.repeat(np.arange(len(buyers)), list(map(len, top_rows)))
    )
    products = page["product_id"].take(np.concatenate(top_rows))
    return pa.table(
        {"user_id": users, "product_id": products, "score": np.concatenate(top_scores)}
    )


def _index_keys(interactions: DataFrame, key: str, name: str) -> DataFrame:
    """Return each distinct ``key`` with its row ``count`` and a sequential index, as ALS does not accept 64-bit IDs."""
    keys = (
        interactions.groupBy(key)
        .count()
        .withColumn("lot", pmod(xxhash64(key), lit(1024)))
    )
    return store(
        running_total(keys, name, lit(1), group=[], block=["lot"], order=key).drop(
            "lot"
        ),
        name,
    )


def _rank_products_by_factor(products: DataFrame) -> DataFrame:
    """Return each product's ``weight`` and rank (``place``) for every latent factor (``taste``)."""
    factor_weights = products.select(
        "product_id", posexplode("traits").alias("taste", "weight")
    ).selectExpr(
        "taste",
        "product_id",
        "weight",
        "struct(-weight, product_id) AS order",
        "floor(-weight * 1000) AS band",
        "if(weight = 0, 1 + pmod(xxhash64(product_id), 64), 0) AS lot",
    )
    rankings = running_total(
        factor_weights,
        "place",
        lit(1),
        group=["taste"],
        block=["band", "lot"],
        order="order",
    )
    return rankings.select("taste", "place", "product_id", "weight")


def _candidate_depths(k: int, depth_multiplier: int, n_products: int) -> Column:
    """Return per-factor search depths: ``depth_multiplier * (count + k)``, scaled relative to the largest factor."""
    depth = f"ceil({depth_multiplier} * (count + {k}) * coalesce(try_divide(liking, array_max(likes)), 1))"
    return expr(f"transform(likes, liking -> least({depth}, {n_products}))")
