"""Deterministic top-k rankings, with ties broken by item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

TOP_K = 10


def ranking_order(measure_col: str, item_col: str) -> list[Column]:
    """Order by measure descending, then by item.

    The measure is rounded to nine decimals so that floating-point summation order does not decide ties.
    """
    return [desc_nulls_last(F.round(measure_col, 9)), asc_nulls_last(item_col)]


def top(
    df: DataFrame, order_by: Sequence[Column], k: int = TOP_K, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group, which avoids a large shuffle or sort.
    """
    candidates = df if per else df.orderBy(*order_by).limit(k)
    ranked = candidates.withColumn(
        "rank", row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )
    other_cols = [name for name in df.columns if name not in per]
    return ranked.filter(col("rank") <= k).select(*per, "rank", *other_cols)
