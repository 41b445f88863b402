"""Join and union helpers for DataFrames with nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime, and otherwise splits a hot key
    across tasks. Skew handling only applies when both sides come directly from the join's own
    shuffle, which is skipped after an aggregation on the same key. The rebalance hint restores that shuffle.
    """
    return df.join(lookup.hint("rebalance"), join_keys, how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, join_keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, join_keys, "left_anti")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*join_keys).toDF(*(f"other_{name}" for name in join_keys))
    return left.join(
        right_keys, [equal_null(name, f"other_{name}") for name in join_keys], how
    )
