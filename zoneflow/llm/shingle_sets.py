"""Shingle sets sorted by ascending corpus-wide document frequency, as required for prefix filtering.

Documents are hash-partitioned into chunks and shingles into cells. Both have a fixed size, so their number grows with
the corpus. Each chunk sends its partial counts to the cells, which return the global totals. A shingle is therefore
shuffled once per chunk, regardless of its frequency. Most shingles are unique and are never stored or joined.
"""

from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from zoneflow.llm.arrays import from_binary, lengths_to_offsets, to_binary
from zoneflow.llm.frames import repartition_round_robin, hash_partition_id
from zoneflow.llm.words import SPLIT_ON_WHITESPACE, Hashes, hash_ngrams, hash_words
from zoneflow.operators.joins import union_by_name
from zoneflow.workers import map_groups, configure_worker_pythonpath

SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        # Shingles that may also occur in other documents, rarest first. Null if too few to reach the threshold.
        "shared": pa.list_(pa.int64()),
        # The number of shared shingles in the document's prefix, and how many of those a candidate must match.
        "prefix": pa.int32(),
        "matches": pa.int32(),
        # Mean log document frequency of the shingles. Among near-duplicates, the least modified one scores highest.
        "typicality": pa.float32(),
    }
)
_COUNTS_SCHEMA = pa.schema(
    {
        "chunk": pa.int32(),
        "cell": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"chunk": pa.int32(), "cell": pa.int32(), "totals": pa.binary()}
)


def build_ordered_sets(
    texts: DataFrame,
    duplicates: DataFrame,
    ngram_size: int,
    threshold_pct: int,
    n_chunks: int,
) -> DataFrame:
    """Return a ``SHINGLE_SET_SCHEMA`` row for each ``doc_id`` in ``texts`` that is not in ``duplicates``."""

    def group_by_chunk(df: DataFrame) -> GroupedData:
        return repartition_round_robin(df, "chunk", n_chunks).groupBy("chunk")

    configure_worker_pythonpath(texts.sparkSession)
    shingler = _Shingler(ngram_size, threshold_pct, n_cells=-(-n_chunks // 2))
    chunk = hash_partition_id(n_chunks, "doc_id").alias("chunk")
    # Both passes reuse the same shuffle of the texts. Hashing them twice is cheaper than persisting the hashes.
    chunks = group_by_chunk(texts.select(chunk, "doc_id", "text"))
    excluded = duplicates.select(chunk, "doc_id").toDF("chunk", "copy")
    counts = chunks.cogroup(group_by_chunk(excluded)).applyInArrow(
        lambda chunk_texts, side_input: shingler.count(chunk_texts, side_input),
        from_arrow_schema(_COUNTS_SCHEMA),
    )
    totals = map_groups(
        repartition_round_robin(counts, "cell", shingler.n_cells),
        ["cell"],
        _sum_global_counts,
        _TOTALS_SCHEMA,
    )
    return chunks.cogroup(
        group_by_chunk(union_by_name([totals, excluded]))
    ).applyInArrow(
        lambda chunk_texts, side_input: shingler.order(chunk_texts, side_input),
        from_arrow_schema(SHINGLE_SET_SCHEMA),
    )


def choose_min_prefix_matches(counts: np.ndarray, min_overlap: int) -> int:
    """Choose how many prefix shingles a candidate must match, given the ascending counts of the shared shingles.

    A similar document contains at least ``min_overlap`` of them, and so one of the first
    ``len(counts) - min_overlap + 1``. The other documents containing those are the candidates. Each shingle added to
    the prefix costs one comparison per candidate and allows one more match to be required. With m required matches,
    at most 1/m of the prefix's postings remain to be verified, each at the cost of a full set comparison. Return the
    m that minimizes the sum of the filtering and verification costs.
    """
    prefix_lengths = np.arange(len(counts) - min_overlap, len(counts)) + 1
    n_postings = np.cumsum(counts - 1.0)[prefix_lengths - 1]
    n_to_verify = np.minimum(n_postings[0], n_postings / np.arange(1, min_overlap + 1))
    return 1 + int(
        np.argmin(n_postings[0] * prefix_lengths + n_to_verify * len(counts))
    )


@dataclass(frozen=True)
class _Shingler:
    words: int
    percent: int
    n_cells: int

    def count(self, texts: pa.Table, side_input: pa.Table) -> pa.Table:
        """Return a chunk's distinct keys and their document frequencies within the chunk, one row per cell."""
        keys, counts = np.unique(
            self._keys(self._sets(texts, side_input)[1]), return_counts=True
        )
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
        offsets = np.append(starts, len(keys))
        chunk = np.repeat(texts["chunk"][:1], len(starts))
        blocks = [to_binary(values.astype("<u4"), offsets) for values in (keys, counts)]
        return pa.table([chunk, keys[starts] >> 32, *blocks], schema=_COUNTS_SCHEMA)

    def order(self, texts: pa.Table, side_input: pa.Table) -> pa.Table:
        """Build a chunk's ``SHINGLE_SET_SCHEMA`` rows. Totals in ``side_input`` align with the keys from ``count``."""
        ids, shingles = self._sets(texts, side_input)
        totals, _ = from_binary(side_input.sort_by("cell")["totals"], "<u4")
        counts = totals[np.unique(self._keys(shingles), return_inverse=True)[1]]
        rows = [
            {"doc_id": doc_id, "size": stop - start}
            | self._prefixed(shingles.values[start:stop], counts[start:stop])
            for doc_id, (start, stop) in zip(
                ids.tolist(), pairwise(lengths_to_offsets(shingles.counts).tolist())
            )
        ]
        return pa.Table.from_pylist(rows, SHINGLE_SET_SCHEMA)

    def _prefixed(self, shingles: np.ndarray, counts: np.ndarray) -> dict:
        min_overlap = -(-len(shingles) * self.percent // 100)
        n_shared = np.count_nonzero(counts > 1)
        if n_shared < max(min_overlap, 1):
            return {}
        # The shingles are already sorted, so a stable sort breaks ties the same way in every document.
        order = np.argsort(counts, kind="stable")[-n_shared:]
        min_matches = choose_min_prefix_matches(counts[order], min_overlap)
        return {
            "shared": shingles[order].view(np.int64),
            "prefix": n_shared - min_overlap + min_matches,
            "matches": min_matches,
            "typicality": np.log(counts).mean(),
        }

    def _keys(self, shingles: Hashes) -> np.ndarray:
        """Pack a cell id and 32 hash bits into each key. Rare collisions inflate counts but never lose a match."""
        cells = ((shingles.values >> 32) * self.n_cells) >> 32
        return ((cells << 32) | (shingles.values & 0xFFFFFFFF)).view(np.int64)

    def _sets(self, texts: pa.Table, side_input: pa.Table) -> tuple[np.ndarray, Hashes]:
        """Return the ids of a chunk's non-duplicate documents and the sorted, distinct shingles of each."""
        texts = _deduplicate_by_id(
            texts.filter(pc.invert(pc.is_in(texts["doc_id"], side_input["copy"])))
        )
        shingles = hash_ngrams(
            hash_words(pc.ascii_lower(texts["text"]), SPLIT_ON_WHITESPACE), self.words
        )
        for start, stop in pairwise(lengths_to_offsets(shingles.counts).tolist()):
            shingles.values[start:stop].sort()
        doc_indices = shingles.owners
        is_first = np.diff(doc_indices, prepend=-1) != 0
        is_first[1:] |= shingles.values[1:] != shingles.values[:-1]
        sizes = np.bincount(doc_indices[is_first], minlength=len(texts))
        return texts["doc_id"].to_numpy(), Hashes(shingles.values[is_first], sizes)


def _deduplicate_by_id(texts: pa.Table) -> pa.Table:
    """Deduplicate by ``doc_id``, keeping the row whose text has the smallest SHA-256."""
    if pc.count_distinct(texts["doc_id"]).as_py() == len(texts):
        return texts
    texts = texts.take(
        np.argsort([sha256(text.as_buffer()).hexdigest() for text in texts["text"]])
    )
    return texts.take(np.unique(texts["doc_id"].to_numpy(), return_index=True)[1])


def _sum_global_counts(cell: pa.Table) -> pa.Table:
    """Sum a cell's partial counts and return, for each chunk, the corpus-wide counts of its keys."""
    keys, offsets = from_binary(cell["keys"], "<u4")
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = (
        np.bincount(key_indices, from_binary(cell["counts"], "<u4")[0])
        .clip(max=2**32 - 1)
        .astype("<u4")
    )
    return pa.table(
        [cell["chunk"], cell["cell"], to_binary(totals[key_indices], offsets)],
        schema=_TOTALS_SCHEMA,
    )
