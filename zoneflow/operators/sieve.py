"""Bloom filter pre-filtering for joins and aggregations, so that only candidate rows are shuffled.

The filter is built from 64-bit key hashes, such as ``xxhash64``, and stored as a DataFrame of 64-bit words. Its size is
bounded, so it can always be broadcast. The false positive rate grows beyond roughly ten million keys, but there are
never false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

WORDS = 1 << 20


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the key hashes of ``df``."""
    word_index, mask = _word_index_and_mask(key_hash)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and candidate matches. Candidates still need an exact check."""
    word_index, mask = _word_index_and_mask(col("_fingerprint"))
    probed = df.withColumn("_fingerprint", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Derive a word index from the low bits of a hash, and a mask of four bit positions from its high bits."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(WORDS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
