"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with DataFrame operations.

Each key maps to one block of eight 64-bit words and sets one bit per word. A probe is therefore a single equi-join on
the block index, and the filter is a distributed table that never has to be assembled by a single task.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from zoneflow.scratch import store

WORDS = [f"bloom_word_{i}" for i in range(8)]
BLOCK_BYTES = 64
# Filters up to this size are broadcast. At 16 bits per key, that is 16 million keys.
BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class BlockedBloom:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, bits_per_key: float = 16
    ) -> "BlockedBloom":
        """Build a filter from a single-column DataFrame. At 16 bits per key, the false positive rate is about 0.1%."""
        n_blocks = int(n_keys * bits_per_key) // (8 * BLOCK_BYTES) + 1
        key = col("key")
        word_aggs = [
            bit_or(mask).alias(word) for word, mask in zip(WORDS, _bit_masks(key))
        ]
        blocks_df = (
            keys.toDF("key")
            .groupBy(_block_index(key, n_blocks).alias("bloom_block"))
            .agg(*word_aggs)
        )
        return cls(store(blocks_df, "bloom"), n_blocks)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter. There are no false negatives."""
        should_broadcast = self.n_blocks * BLOCK_BYTES <= BROADCAST_BYTES
        blocks_df = self.blocks.hint(
            "broadcast" if should_broadcast else "shuffle_hash"
        )
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in zip(WORDS, _bit_masks(key))
            ),
        )
        probe_df = df.withColumn("bloom_block", _block_index(key, self.n_blocks))
        return (
            probe_df.join(blocks_df, "bloom_block")
            .filter(all_bits_set)
            .drop("bloom_block", *WORDS)
        )


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key, lit(1)), lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask for each word, with the bit position taken from six bits of the key's hash."""
    bit_positions = (
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(WORDS))
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
