"""Mix data sources according to target weights.

The mix is a sequence of slots, each holding one block from one source. A proportionate-fair (Pfair) schedule fills
them, so after any number of slots every source is less than one block away from its target share.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from zoneflow.llm.frames import hash_partition_id, row_as_struct
from zoneflow.llm.pfair import Schedule
from zoneflow.operators.joins import lookup_join
from zoneflow.operators.running import running_total
from zoneflow.scratch import store
from zoneflow.session import create_small_dataframe

_OUTPUT_COLUMNS = (
    "target_share",
    "block",
    "release",
    "deadline",
    "slot",
    "block_offset",
    "selected",
)
# A source's documents are numbered per hash range, to avoid sorting a large source in a single task.
_RANGE_ROWS = 8192
_MIN_RANGE_BITS = 10
# Sources with at most this combined fraction of the weight can be exhausted without ending a temperature-scaled mix.
_UNLISTED_SOURCE_WEIGHT = 0.01


class WeightTable(Mapping):
    """Integer weights for any number of sources, backed by ``rows``, with one ``(source, weight)`` row per source.

    The rows stay distributed during mixing. They are collected to the driver only when accessed as a mapping.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows.selectExpr(
            "string(source) AS source", "bigint(weight) AS weight"
        )

    def __getitem__(self, source: str | None) -> int:
        return dict(self.rows.filter(col("source").eqNullSafe(source)).collect())[
            source
        ]

    def __iter__(self) -> Iterator[str | None]:
        return (source for source, _ in self.items())

    def __len__(self) -> int:
        return self.rows.count()

    def items(self):
        return dict(self.rows.collect()).items()

    def values(self):
        return dict(self.rows.collect()).values()


class MixTargets(NamedTuple):
    """Target weights by source name, which may be None. ``others`` is the combined weight of all unlisted sources.

    ``length`` is the requested number of slots. The mix ends at that length, if set, or when a source is exhausted,
    whichever comes first.
    """

    weights: Mapping[str | None, float]
    others: float = 0
    length: int | None = None


class BlockConfig(NamedTuple):
    """How sources are split into blocks: ``size`` documents each, or ``size`` units of the ``measure`` column.

    A document belongs to the block in which it starts. A measure that is null or less than 1 counts as 1.
    """

    size: int = 4
    measure: str | None = None

    def amount(self) -> Column:
        return (
            greatest(col(self.measure).cast("long"), lit(1))
            if self.measure
            else lit(1).cast("long")
        )

    def count(self, total: Column) -> Column:
        return call_function("div", total + (self.size - 1), lit(self.size))


def range_bits(n_rows: int) -> int:
    """Return the number of leading hash bits needed to split ``n_rows`` into ranges that a single task can sort."""
    return max(_MIN_RANGE_BITS, (n_rows // _RANGE_ROWS).bit_length())


def mix(
    documents: DataFrame,
    targets: MixTargets,
    block_config: BlockConfig = BlockConfig(),
    seed: int = 0,
) -> DataFrame:
    """Assign each ``(doc_id, source)`` row a position in the mix, adding or replacing the output columns.

    Each source is shuffled by id hash and split into blocks. ``block`` and ``block_offset`` locate a document in its
    source, and ``release``, ``deadline`` and ``slot`` locate its block in the mix, given the ``target_share``.
    The mix consists of the ``selected`` rows, ordered by ``slot`` and ``block_offset``. Sampling is without
    replacement, and documents beyond a source's share are not selected. Only a source's last block can be partial.

    Null is treated as a regular source. An empty source's share is redistributed to the rest, and a source with no
    weight is not selected. Unselected rows have a null ``release``, ``deadline`` and ``slot``. Shares are never
    rounded. Deadline ties are broken by source name or, with a ``WeightTable``, by weight and then by name hash.
    All rows and their other columns are preserved, and empty input yields empty output. Rows with duplicate or null
    ids are adjacent, in arbitrary order. Texts are not read.
    """
    spark = documents.sparkSession
    source_streams, target_weights = _assign_streams(spark, targets)
    # Stream 0 has a single member, which combines all unlisted sources.
    sources = (
        _compute_source_sizes(documents, block_config)
        .join(source_streams, "name", "left")
        .withColumn("stream", zeroifnull("stream"))
    )
    sources = store(
        _with_index_in_group(sources, "stream").withColumn(
            "member", expr("if(stream = 0, 0, number)")
        ),
        "sources",
    )
    members = sources.groupBy("stream", "member").agg(
        block_config.count(F.sum("amount")).alias("supply"),
        F.sum("n_rows").alias("n_rows"),
    )

    stream_stats = (
        members.groupBy("stream")
        .agg(F.count("*"), F.min("supply"), F.max("n_rows"))
        .collect()
    )
    member_counts = {stream: n_members for stream, n_members, _, _ in stream_stats}
    weights = _to_integer_weights(
        [
            weight if stream in member_counts else 0
            for stream, weight in enumerate(target_weights)
        ]
    )
    schedule = Schedule(
        weights, [member_counts.get(stream, 0) for stream in range(len(weights))]
    )
    stream_rows = (
        (
            stream,
            min_blocks,
            weights[stream] / (schedule.total or 1),
            range_bits(n_rows),
        )
        for stream, _, min_blocks, n_rows in stream_stats
    )
    streams = broadcast(
        create_small_dataframe(
            spark, stream_rows, "stream int, least long, target_share double, bits int"
        )
    )

    # The mix ends at the first slot assigned to a block that its member lacks, which is before that block's deadline.
    n_slots = min(
        (
            schedule.block(stream, min_blocks).deadline
            for stream, _, min_blocks, _ in stream_stats
            if weights[stream]
        ),
        default=0,
    )
    slots = store(
        schedule.turns(
            spark, n_slots if targets.length is None else min(n_slots, targets.length)
        ),
        "turns",
    )
    tail_slots = (
        slots.join(streams, "stream")
        .filter("block >= least")
        .join(members, ["stream", "member"])
    )
    mix_length = tail_slots.filter("block >= supply").agg(F.min("slot")).first()[0]
    slots = slots if mix_length is None else slots.filter(col("slot") < mix_length)

    sort_key = xxhash64("doc_id", lit(seed)).alias("lot")
    df = documents.select(
        row_as_struct(documents, _OUTPUT_COLUMNS),
        _source_join_key(),
        block_config.amount().alias("amount"),
        sort_key,
    )
    df = lookup_join(df, sources.select("name", "stream", "member"), "name")
    df = df.join(streams, "stream").withColumn(
        "range", expr("shiftright(lot, 64 - bits)")
    )
    return (
        running_total(df, "end", col("amount"), ["stream", "member"], ["range"], "lot")
        .withColumn("block", expr(f"(end - amount) div {block_config.size}"))
        .withColumn("block_offset", expr(f"(end - amount) % {block_config.size}"))
        .join(slots, ["stream", "member", "block"], "left")
        .withColumn("selected", isnotnull("slot"))
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def interleave(
    documents: DataFrame,
    targets: MixTargets,
    block_config: BlockConfig = BlockConfig(),
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``mix`` selects, unchanged and in mix order.

    Positions are computed from ids and sources alone, then joined back to the full rows. Rows with the same id and
    source, null or not, each count towards their source's share but stay adjacent. Empty input yields empty output.
    """
    keys = documents.groupBy("doc_id", "source").agg(
        F.sum(block_config.amount()).alias("amount")
    )
    selected = mix(
        keys, targets, BlockConfig(block_config.size, "amount"), seed
    ).filter("selected")
    positions = store(
        selected.selectExpr("struct(doc_id, source) AS key", "slot", "block_offset"),
        "places",
    )
    keyed_rows = documents.select(
        struct("doc_id", "source").alias("key"), row_as_struct(documents)
    )
    return (
        keyed_rows.join(positions, "key")
        .orderBy("slot", "block_offset")
        .select("row.*")
    )


def compute_temperature_targets(
    documents: DataFrame,
    exponent: float = 0.5,
    keep_fraction: float | None = None,
    block_config: BlockConfig = BlockConfig(),
) -> MixTargets:
    """Compute targets for the longest mix that weights each source by its size raised to ``exponent``.

    An exponent of 1 preserves the corpus proportions, and 0 makes them uniform. Documents are dropped only where the
    weights require it, so a corpus that already matches its targets is kept in full. The mix ends when the first
    source is exhausted. Long-tail sources with at most 1% of the weight combined are used in full and do not shorten it.

    ``keep_fraction`` requests that fraction of the corpus instead, and takes precedence over the weights: a source too
    small for its weight is used in full, and the others cover the shortfall. Every source gets its own quota of at
    least one block.

    Only distinct source sizes are collected to the driver, and a corpus of n blocks has fewer than sqrt(2n) of them.
    """
    sizes = store(
        _compute_source_sizes(documents, block_config).select(
            "name", block_config.count(col("amount")).alias("size")
        ),
        "sizes",
    )
    size_counts = sorted(
        sizes.groupBy("size").count().collect(),
        key=lambda row: (row.size ** (1 - exponent), row.size),
    )

    shares = []
    remaining_slots = (
        _max_mix_length(size_counts, exponent)
        if keep_fraction is None
        else round(keep_fraction * sum(n * size for size, n in size_counts))
    )
    remaining_weight = sum(n * size**exponent for size, n in size_counts)
    for size, n in size_counts:
        share = min(
            n * size, round(remaining_slots * n * size**exponent / remaining_weight)
        )
        shares.append((size, n, max(n, share)))
        remaining_slots = remaining_slots - share
        remaining_weight = remaining_weight - n * size**exponent

    # Sources of the same size split their share as evenly as whole blocks allow.
    shares_by_size = broadcast(
        create_small_dataframe(
            documents.sparkSession, shares, "size long, n long, share long"
        )
    )
    quotas = _with_index_in_group(sizes, "size").join(shares_by_size, "size")
    quotas = quotas.selectExpr(
        "name.source", "share div n + int(number < share % n) AS weight"
    )
    return MixTargets(
        WeightTable(store(quotas, "quotas")), 0, sum(share for _, _, share in shares)
    )


def _max_mix_length(size_counts: Sequence[tuple[int, int]], exponent: float) -> int:
    """Return the number of slots that can be filled, given ``(size, source count)`` pairs in order of exhaustion."""
    total_weight, cumulative_weight, scale = (
        sum(n * size**exponent for size, n in size_counts),
        0,
        0,
    )
    for size, n in size_counts:
        cumulative_weight, scale = cumulative_weight + n * size**exponent, size ** (
            1 - exponent
        )
        if cumulative_weight > _UNLISTED_SOURCE_WEIGHT * total_weight:
            break
    return round(
        math.fsum(n * min(size, scale * size**exponent) for size, n in size_counts)
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("name")


def _compute_source_sizes(documents: DataFrame, block_config: BlockConfig) -> DataFrame:
    amounts = documents.select(
        _source_join_key(), block_config.amount().alias("amount")
    )
    return amounts.groupBy("name").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n_rows")
    )


def _with_index_in_group(sources: DataFrame, group_column: str) -> DataFrame:
    """Add ``number``, each source's zero-based index in its group, without sorting a large group in a single task."""
    partitioned = sources.withColumn(
        "part", hash_partition_id(1 << _MIN_RANGE_BITS, "name")
    )
    numbered = running_total(
        partitioned, "number", lit(1), [group_column], ["part"], "name"
    )
    return numbered.withColumn("number", col("number") - 1).drop("part")


def _assign_streams(
    spark: SparkSession, targets: MixTargets
) -> tuple[DataFrame, list[float]]:
    """Return ``(name, stream)`` rows for the listed sources, and each stream's weight.

    A ``WeightTable`` gets one stream per distinct weight.
    """
    if isinstance(targets.weights, WeightTable):
        weights = sorted(
            row.weight
            for row in targets.weights.rows.select("weight").distinct().collect()
        )
        streams = create_small_dataframe(
            spark, enumerate(weights, 1), "stream int, weight long"
        )
        source_streams = targets.weights.rows.join(broadcast(streams), "weight")
    else:
        names = sorted(targets.weights, key=lambda name: (name is None, name))
        weights = [targets.weights[name] for name in names]
        source_streams = create_small_dataframe(
            spark, enumerate(names, 1), "stream int, source string"
        )
    target_weights = [targets.others, *weights]
    if not all(0 <= weight < math.inf for weight in target_weights):
        raise ValueError("The weights of a mix must be finite and not negative.")
    return source_streams.select(_source_join_key(), "stream"), target_weights


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to integers, preserving their exact proportions."""
    exact_weights = [_to_fraction(weight) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    return [int(weight * scale) for weight in exact_weights]


def _to_fraction(weight: float) -> Fraction:
    """Convert a weight to a simple fraction such as 1/3 if that rounds to the same float, else to its decimal value."""
    simple_fraction = Fraction(weight).limit_denominator(100)
    return (
        simple_fraction if float(simple_fraction) == weight else Fraction(str(weight))
    )
