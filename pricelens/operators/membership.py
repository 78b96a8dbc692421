"""A split block Bloom filter stored as a table, so that it can grow beyond the memory of a single machine.

A key hashes to one block, which is one row, and sets one bit in each of the block's eight words.
Building is a ``bit_or`` aggregation and probing is a join on the block index.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.sources.tables import broadcast_if_small

WORDS = tuple(f"word_{index}" for index in range(8))
BITS_PER_POSITION = 6

# Four bytes per key, giving a false positive rate of about 3 in 100,000.
KEYS_PER_BLOCK = 16


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys``, with ``n_blocks``, ``block`` and word columns. Key values are not stored."""
    n_blocks = df.count() // KEYS_PER_BLOCK + 1
    return (
        df.select(_block_index(keys, n_blocks).alias("block"), *_bit_masks(keys))
        .groupBy("block")
        .agg(*[F.bit_or(word).alias(word) for word in WORDS])
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def filter_definitely_absent(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is definitely not in a stored Bloom filter. An inserted key is never returned."""
    first_block = bloom_filter.select("n_blocks").first()
    if first_block is None:
        return df
    bits_set = [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in zip(WORDS, _bit_masks(keys))
    ]
    return (
        df.withColumn("block", _block_index(keys, first_block.n_blocks))
        .join(broadcast_if_small(bloom_filter), "block", "left")
        .filter(~F.coalesce(reduce(and_, bits_set), F.lit(False)))
        .select(*df.columns)
    )


def _block_index(keys: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *keys), F.lit(n_blocks))


def _bit_masks(keys: Sequence[str]) -> list[Column]:
    key_hash = F.xxhash64(F.lit("bits"), *keys)
    one = F.lit(1).cast("bigint")
    return [
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(key_hash, index * BITS_PER_POSITION)
            .bitwiseAND(63)
            .cast("int"),
        ).alias(word)
        for index, word in enumerate(WORDS)
    ]
