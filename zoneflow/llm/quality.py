"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from zoneflow.llm.arrays import MIB, from_binary, slice_by_bytes, to_binary
from zoneflow.llm.frames import (
    estimate_partition_count,
    hash_partition_id,
    shuffles_released,
    select_texts,
)
from zoneflow.llm.words import (
    SPLIT_ON_WHITESPACE_AND_PUNCTUATION,
    Hashes,
    hash_ngrams,
    hash_words,
)
from zoneflow.scratch import scratch_scope, store
from zoneflow.sources.paths import LakePath
from zoneflow.workers import map_groups, configure_worker_pythonpath

# Optimizer states are averaged in stripes of this many values, so no single task receives the full states.
_STRIPE_SIZE = 1 << 15
_STRIPE_SCHEMA = pa.schema(
    {"stripe": pa.int32(), "n_examples": pa.int64(), "state": pa.binary()}
)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes word n-grams of length up to ``order`` into ``2 ** bits`` feature columns.

    Case is preserved, and a run of punctuation counts as a word. An n-gram that repeats within ``echo`` words also
    counts towards a shared repetition feature, so the model learns repetition regardless of which words repeat.
    Each value is the square root of the n-gram's relative frequency, so texts of any length have the same L2 norm.
    """

    bits: int = 19
    order: int = 2
    echo: int = 4

    def of(self, texts: pa.Array | pa.ChunkedArray) -> SparseRows:
        words = hash_words(texts, SPLIT_ON_WHITESPACE_AND_PUNCTUATION)
        cells = np.concatenate(
            [self._cells(hash_ngrams(words, n), n) for n in range(1, self.order + 1)]
        )
        cells, counts = np.unique(cells, return_counts=True)
        rows = cells >> self.bits
        return SparseRows(
            rows,
            cells & ((1 << self.bits) - 1),
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )

    def _cells(self, ngrams: Hashes, repeat_column: int) -> np.ndarray:
        rows = ngrams.owners << self.bits
        cells = rows | (ngrams.values >> (64 - self.bits)).view(np.int64)
        repeats = [
            rows[lag:][cells[lag:] == cells[:-lag]] | repeat_column
            for lag in range(1, self.echo + 1)
        ]
        return np.concatenate([cells, *repeats])


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state holds each feature's adjusted gradient sum and sum of squared gradients."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.1
    l2: float = 0.01
    passes: int = 3

    def weights(self, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. L1 zeroes out those with little evidence."""
        return (np.clip(sums, -self.l1, self.l1) - sums) / (
            (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the state in place with one training example."""
        sums = state[0][columns]
        squares = state[1][columns]
        weights = self.weights(sums, squares)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_squares = squares + gradient**2
        state[0][columns] = (
            sums
            + gradient
            - (np.sqrt(new_squares) - np.sqrt(squares)) / self.alpha * weights
        )
        state[1][columns] = new_squares


@dataclass(frozen=True)
class QualityModel:
    features: NgramHasher
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each row's full ``text`` has label 1.

        All rows are preserved and no shuffle is needed. A null or empty text is scored using only the bias.
        """
        configure_worker_pythonpath(documents.sparkSession)
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            scores = [
                model_bc.value.probabilities(texts[batch])
                for batch in slice_by_bytes(texts, MIB // 2)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return documents.withColumn(
            output_col, predict_probability(col("text").cast("string"))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = self.features.of(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )

    def save(self, path: LakePath) -> None:
        """Write the model to a new JSON file so later crawls can be scored consistently. Zero weights are omitted."""
        if path.exists():
            raise FileExistsError(f"{path} already exists.")
        columns = np.flatnonzero(self.weights)
        sparse = {
            "columns": columns.tolist(),
            "weights": self.weights[columns].tolist(),
        }
        path.write_text(
            json.dumps({"features": asdict(self.features), "bias": self.bias, **sparse})
        )

    @classmethod
    def load(cls, path: LakePath) -> "QualityModel":
        """Load a saved model. It produces exactly the same scores as the original."""
        saved = json.loads(path.read_text())
        features = NgramHasher(**saved["features"])
        weights = np.zeros(1 << features.bits, np.float32)
        weights[saved["columns"]] = saved["weights"]
        return cls(features, weights, saved["bias"])


def train(
    documents: DataFrame,
    labels: DataFrame,
    features: NgramHasher = NgramHasher(),
    learner: Ftrl = Ftrl(),
    epochs: int = 2,
    max_examples: int = 50_000,
    shard_bytes: int = 8 * MIB,
) -> QualityModel:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, label)``.

    Up to ``max_examples`` labelled documents are sampled by id hash and read in full. They are hash-partitioned into
    shards of about ``shard_bytes``. In each epoch, every shard trains from the same broadcast state, and the resulting
    states are averaged. Only that state, whose size is determined by ``features``, is collected to the driver.

    Labels other than 0 and 1 are ignored, and multiple labels for one document are averaged. Rows with a null id are
    dropped, and duplicate documents count once. With no training examples, the model scores every text 0.5.
    """
    spark = documents.sparkSession
    # The last column is the bias.
    state = np.zeros((2, (1 << features.bits) + 1), np.float32)
    with scratch_scope(), shuffles_released(spark):
        labelled = select_texts(documents).join(
            broadcast(_sample_labels(labels, max_examples)), "doc_id"
        )
        examples = store(labelled.distinct(), "examples")
        shards = examples.withColumn(
            "shard",
            hash_partition_id(
                estimate_partition_count(examples, shard_bytes), "doc_id", lit(1)
            ),
        )
        for epoch in range(0 if examples.isEmpty() else epochs):
            state_bc = spark.sparkContext.broadcast(state)
            shard_states = map_groups(
                shards,
                ["shard"],
                partial(_train_shard, features, learner, state_bc, epoch),
                _STRIPE_SCHEMA,
            )
            averaged = (
                map_groups(shard_states, ["stripe"], _average_stripes, _STRIPE_SCHEMA)
                .toArrow()
                .sort_by("stripe")
            )
            state = from_binary(averaged["state"], "f4")[0].reshape(state.shape)
            state_bc.unpersist()
    weights = learner.weights(*state)
    return QualityModel(features, weights[:-1], float(weights[-1]))


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("double")
    ).dropna()
    valid_labels = valid_labels.filter("label IN (0, 1)")
    n_documents = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    # Downsample first so the final top-N does not have to merge the top N rows of every partition.
    bucket = pmod(xxhash64("doc_id"), lit(1 << 60))
    n_buckets = 1 << 60
    sampled = valid_labels.filter(
        bucket < n_buckets * min(1.0, (2 * limit + 100) / max(n_documents, 1))
    )
    return (
        sampled.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(bucket, "doc_id")
        .limit(limit)
    )


def _train_shard(
    features: NgramHasher, learner: Ftrl, start: Broadcast, epoch: int, shard: pa.Table
) -> pa.Table:
    examples = list(
        _iter_examples(
            features, shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        )
    )
    state = start.value.copy()
    rng = np.random.default_rng(epoch)
    for _ in range(learner.passes):
        for index in rng.permutation(len(examples)):
            learner.learn(state, *examples[index])
    offsets = np.append(np.arange(0, state.size, _STRIPE_SIZE), state.size)
    stripes = np.arange(len(offsets) - 1)
    return pa.table(
        [stripes, [len(examples)] * len(stripes), to_binary(state.ravel(), offsets)],
        schema=_STRIPE_SCHEMA,
    )


def _iter_examples(
    features: NgramHasher, shard: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield ``(columns, values, label)`` for each text, with the bias appended as an extra feature."""
    for batch in slice_by_bytes(shard["text"], MIB // 2):
        rows, columns, values = features.of(shard["text"][batch])
        labels = shard["label"][batch].to_pylist()
        offsets = np.searchsorted(rows, np.arange(1, len(labels)))
        for row_columns, row_values, label in zip(
            np.split(columns, offsets), np.split(values, offsets), labels
        ):
            yield np.append(row_columns, 1 << features.bits), np.append(
                row_values, 1
            ).astype(np.float32), label


def _average_stripes(stripes: pa.Table) -> pa.Table:
    counts = stripes["n_examples"].to_numpy()
    states = from_binary(stripes["state"], "f4")[0].reshape(len(counts), -1)
    mean = np.average(states, axis=0, weights=counts).astype(np.float32)
    return pa.table(
        [stripes["stripe"][:1], [counts.sum()], [mean.tobytes()]], schema=_STRIPE_SCHEMA
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -60, 60)))
