"""Exact co-occurrence counts for frequent item pairs in baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from zoneflow.operators.joins import lookup_join
from zoneflow.scratch import checkpoint, store

SMALL_BASKET = 64


def count_frequent_pairs(entries: DataFrame, small: int = SMALL_BASKET) -> DataFrame:
    """Return ``(a, b, n)`` for pairs ``a < b`` that share at least two baskets, given distinct ``(basket, item)`` rows.

    Items that occur in only one basket cannot form a frequent pair and are pruned first. A basket with up to ``small``
    remaining items yields fewer than ``small / 2`` pairs per entry, which is linear. Larger baskets are never
    expanded into all their pairs at once:

    * An item in only one large basket can only form a frequent pair that also occurs in a small basket.
      Those pairs are looked up in the large basket, so a one-off bulk order generates no pairs.
    * Items shared by large baskets are counted in ``small`` by ``small`` tiles, distributed across all tasks.
    """
    frequent_items = entries.groupBy("item").count().filter("count > 1").select("item")
    entries = store(
        lookup_join(entries, frequent_items, "item", "left_semi"), "entries"
    )
    basket_sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = checkpoint(basket_sizes.filter(col("size") > small))
    if large_baskets.isEmpty():
        return _count_pairs(_small_basket_pairs(entries)).filter("n >= 2")

    large_entries = lookup_join(entries, large_baskets, "basket")
    item_counts = large_entries.groupBy("item").agg(
        count("*").alias("n_large"), F.min("basket").alias("basket")
    )
    shared_entries = lookup_join(
        large_entries,
        item_counts.filter("n_large > 1").select("item"),
        "item",
        "left_semi",
    )
    pairs = _small_basket_pairs(
        lookup_join(entries, large_baskets, "basket", "left_anti")
    ).union(_tiled_pairs(shared_entries, small))
    return _add_single_basket_counts(
        _count_pairs(pairs), item_counts.filter("n_large = 1"), large_entries
    ).filter("n >= 2")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("n"))


def _small_basket_pairs(entries: DataFrame) -> DataFrame:
    baskets = entries.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    later_items = F.slice("items", col("position") + 2, size("items"))
    return baskets.select("items", posexplode("items").alias("position", "a")).select(
        "a", explode(later_items).alias("b")
    )


def _tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    # Round up to a power of two so similar-sized baskets are tiled identically and partially aggregate within a task.
    n_strips = F.pow(2, ceil(log2(col("size") / tile_size))).cast("bigint")
    strips = (
        entries.withColumn("n_strips", n_strips)
        .groupBy(
            "basket", "n_strips", pmod(xxhash64("item"), col("n_strips")).alias("row")
        )
        .agg(collect_list("item").alias("down"))
    )
    tiles = strips.withColumn(
        "column", explode(sequence("row", col("n_strips") - 1))
    ).join(
        strips.select(
            "basket", col("row").alias("column"), col("down").alias("across")
        ),
        ["basket", "column"],
    )
    # Tiles are small but expensive to process, so set the partition count explicitly rather than by data size.
    return (
        tiles.repartition(
            entries.sparkSession.sparkContext.defaultParallelism * 4, "row", "column"
        )
        .select(
            (col("row") == col("column")).alias("diagonal"),
            explode("down").alias("x"),
            "across",
        )
        .select("diagonal", "x", explode("across").alias("y"))
        .filter("x < y OR NOT diagonal")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def _add_single_basket_counts(
    counts: DataFrame, single_basket_items: DataFrame, large_entries: DataFrame
) -> DataFrame:
    """Increment a pair's count if one item's only large basket also contains the other item."""
    for side in ("a", "b"):
        counts = lookup_join(
            counts,
            single_basket_items.select("item", "basket").toDF(side, f"basket_{side}"),
            side,
            "left",
        )
    other_item = when(isnotnull("basket_a"), col("b")).otherwise(col("a"))
    probes = counts.select(
        "a",
        "b",
        "n",
        coalesce("basket_a", "basket_b").alias("basket"),
        other_item.alias("item"),
    )
    basket_items = large_entries.select("basket", "item", lit(1).alias("found"))
    return lookup_join(probes, basket_items, ["basket", "item"], "left").select(
        "a", "b", (col("n") + zeroifnull("found")).alias("n")
    )
