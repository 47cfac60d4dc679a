"""Bloom filter pre-filtering to separate out rows that cannot match in a join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits set per key within one 64-bit block. Each bit position comes from six bits of the key's hash.
_NUM_HASHES = 3


def split_by_bloom_filter(
    df: DataFrame, members: DataFrame, keys: Sequence[str], num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches against ``members``.

    Key types must be the same on both sides. The member keys go into a broadcast Bloom filter of
    ``num_blocks`` rows. With up to six members per block, the false positive rate is about 2%.
    A higher load raises that rate, but there are never false negatives.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    block_index = F.pmod(F.shiftright(key_hash, 6 * _NUM_HASHES), num_blocks)
    bloom = F.broadcast(
        members.groupBy(block_index.alias("_cell")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (block_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )
