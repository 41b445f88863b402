"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, struct, when

# Maps a group's size to the 1-based rank of the target value.
Rank = Callable[[Column], Column]


def nearest_rank(percent: int) -> Rank:
    """Return a function giving the smallest rank with at least ``percent`` of the values at or below it."""
    return lambda n: ceil(n * percent / 100)


def values_at_ranks(
    value_counts: DataFrame, group_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Return one row per group with the value at each named rank, given ``(group_col, value, count)`` rows.

    A per-group histogram with logarithmic bins (each about 0.1% of its value wide) locates the few bins
    that contain the target ranks. Only those bins are sorted.
    """
    value = col("value")
    bin_number = floor(signum(value) * log1p(F.abs(value) * 1e6) * 1000)
    binned = value_counts.filter(value.isNotNull()).select(
        struct(group_col, bin_number.alias("number")).alias("bin"), "value", "count"
    )

    group_window = Window.partitionBy(f"bin.{group_col}")
    cumulative_size = F.sum("size").over(group_window.orderBy("bin.number"))
    histogram = (
        binned.groupBy("bin")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": cumulative_size - col("size"),
                "n": F.sum("size").over(group_window),
            }
        )
    )
    ranks_in_bin = {
        name: rank_fn(col("n")) - col("below") for name, rank_fn in ranks.items()
    }
    target_bins = histogram.filter(
        reduce(or_, (rank.between(1, col("size")) for rank in ranks_in_bin.values()))
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("bin").orderBy("value"))
    return (
        binned.join(target_bins, "bin")
        .withColumn("reached", cumulative_count)
        .groupBy(f"bin.{group_col}")
        .agg(
            *(
                F.min(when(col("reached") >= rank, value)).alias(name)
                for name, rank in ranks_in_bin.items()
            )
        )
    )


def medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values when the count is even."""
    value_counts = df.groupBy(group_col, col(value_col).alias("value")).count()
    middle_values = values_at_ranks(
        value_counts,
        group_col,
        {"low": lambda n: ceil(n / 2), "high": lambda n: floor(n / 2) + 1},
    )
    return middle_values.select(
        group_col, ((col("low") + col("high")) / 2).alias("median")
    )
