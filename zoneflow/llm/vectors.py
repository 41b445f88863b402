"""Embedding validation, conversion and normalization for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, struct, when


def prepare_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(vec_id, vector, *extra_cols)``, deduplicated by id.

    ``vector`` is the ``embedding``, or null if that is null, empty, all zeros or has a null or non-finite component.
    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``(vector, *extra_cols)`` is kept.
    """
    # Single-precision values are upcast only inside the tasks, which halves the shuffle size.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(embedding, _is_finite) & exists(
        embedding, lambda value: value != 0
    )
    payload = struct(when(is_valid, embedding).alias("vector"), *extra_cols).alias(
        "version"
    )
    records = embeddings.select(col("vec_id").cast("long"), payload).filter(
        "vec_id IS NOT NULL"
    )
    return (
        records.groupBy("vec_id")
        .agg(F.max("version").alias("version"))
        .select("vec_id", "version.*")
    )


def as_matrix(vectors: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that squaring cannot overflow or underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so this also rejects NaN.
    return F.abs(value) < float("inf")
