"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
    zeroifnull,
)

from zoneflow.scratch import store

# Per-row overhead in addition to the text, so that a partition of empty texts is also bounded in size.
ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``(doc_id, text, *extra_columns)``, dropping null ids and replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_columns
    ).filter("doc_id IS NOT NULL")


def estimate_partition_count(texts: DataFrame, partition_bytes: int) -> int:
    """Return the number of hash partitions needed for each to hold about ``partition_bytes`` of ``text``."""
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 1
    )
    return -(-total_bytes // partition_bytes)


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    """Return a partition id in ``[0, n_partitions)``. It depends only on the keys, so it is stable across retries."""
    return pmod(xxhash64(*keys), lit(n_partitions)).cast("int")


def choose_task_count(spark: SparkSession, min_tasks: int) -> int:
    """Return the larger of the session's shuffle partition count and ``min_tasks``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_tasks)


def repartition_round_robin(
    df: DataFrame, partition_column: str, n_partitions: int
) -> DataFrame:
    """Distribute numbered logical partitions across tasks round-robin, ready for grouping.

    With so few, large groups, Spark's default hash partitioning would cause skew, giving some tasks several times
    their share.
    """
    return df.repartitionById(
        choose_task_count(df.sparkSession, n_partitions // 32), partition_column
    )


def row_as_struct(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with intermediate columns.

    ``exclude`` lists the columns that the operator will add, which replace input columns of the same name.
    """
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in exclude
    ]
    return struct(*(col(f"`{name}`") for name in escaped_names)).alias("row")


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and each row's global ``position`` from a DataFrame read directly from Parquet files.

    Files are ordered numerically by part number, which can exceed five digits in a large table, and then by name.
    Rows from any other source have no defined order and get a null position.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        with_metadata = df.select(
            *columns,
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row_index"),
        )
    except AnalysisException:
        return df.select(*columns, lit(None).cast("long").alias("position"))
    part_number = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    preceding_files = Window.orderBy(part_number, "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offsets = (
        with_metadata.groupBy("file")
        .count()
        .select("file", zeroifnull(F.sum("count").over(preceding_files)).alias("start"))
    )
    return with_metadata.join(store(file_offsets, "file-starts"), "file").selectExpr(
        *columns, "start + row_index AS position"
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup, so Spark deletes each enclosed action's shuffle files as soon as it finishes."""
    is_outermost = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
    if is_outermost:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if is_outermost:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
