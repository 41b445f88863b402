"""Helpers for running Python functions in Spark tasks on Arrow batches and groups of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this package's parent directory to the workers' PYTHONPATH so a checkout runs without installation."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow record batches."""
    configure_worker_pythonpath(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            batch for table in func(batches) for batch in table.to_batches()
        ),
        from_arrow_schema(schema),
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose ``group_cols`` so that each group fits in memory."""
    configure_worker_pythonpath(df.sparkSession)
    return df.groupBy(*group_cols).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Like ``map_batches``, for expensive rows (e.g. one per file). Emit results in batches of about 4 MiB."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, estimated_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            estimated_bytes += 256 + sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if estimated_bytes >= 4 << 20:
                yield pa.Table.from_pylist(buffer, schema)
                buffer, estimated_bytes = [], 0
        yield pa.Table.from_pylist(buffer, schema)

    return map_batches(df, process_batches, schema)
