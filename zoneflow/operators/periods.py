"""Daily totals over date ranges, without a range join or exploding each period into one row per day.

Dates are bucketed into aligned blocks of 1, 2, 4, ... days (dyadic intervals). A period is the union of at most
two blocks of each length, and a day falls in exactly one of each, so they can be matched with an equi-join.
Amounts are never subtracted, so a day that no period covers totals exactly zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    unix_date,
    when,
)

# Blocks of 2**21 days span the years 1 to 9999.
_BLOCK_LENGTHS = [2**level for level in range(22)]


def sum_periods_by_day(
    days: DataFrame, periods: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the periods ``(start_date, end_date, amount)`` covering each ``date`` in ``days``. Bounds are inclusive.

    Returns ``date``, the ``group_cols``, ``n_periods`` and ``amount`` for days covered by at least one period.
    """
    block_length = col("length")
    start_block = ceil(unix_date("start_date") / block_length)
    end_block = floor((unix_date("end_date") + 1) / block_length)
    # Use a boundary block only if it cannot merge with its sibling into a block of twice the length.
    boundary_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    block_totals = (
        periods.groupBy("start_date", "end_date", *group_cols)
        .agg(count("*").alias("n_periods"), F.sum("amount").alias("amount"))
        .withColumn("length", explode(lit(_BLOCK_LENGTHS)))
        .filter(start_block < end_block)
        .withColumn("block", explode(array_compact(boundary_blocks)))
        .groupBy("length", "block", *group_cols)
        .agg(*_sum_aggregates())
    )
    return (
        days.select("date", explode(lit(_BLOCK_LENGTHS)).alias("length"))
        .withColumn("block", floor(unix_date("date") / block_length))
        .join(block_totals, ["length", "block"])
        .groupBy("date", *group_cols)
        .agg(*_sum_aggregates())
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_periods", "amount")]
