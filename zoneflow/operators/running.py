"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, zeroifnull


def running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group: Sequence[str],
    block: Sequence[str],
    order: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` within each group, including the current row.

    Rows are ordered by the ``block`` columns and then by ``order``. Each block is summed independently and
    offset by the total of the preceding blocks, so the group-level window sees only one row per block.
    """
    block_keys = [*group, *block]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*block_keys)
        .agg(F.sum(amount).alias("block_total"))
        .select(
            struct(*block_keys).alias("block_id"),
            F.sum("block_total").over(preceding_window).alias("block_offset"),
        )
    )
    block_window = (
        Window.partitionBy("block_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("block_id", struct(*block_keys))
        .join(offsets, "block_id")
        .withColumn(
            output_col, zeroifnull("block_offset") + F.sum(amount).over(block_window)
        )
        .drop("block_id", "block_offset")
    )
