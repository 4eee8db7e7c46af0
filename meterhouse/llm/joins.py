"""Bloom filter pre-filtering to avoid shuffling most of a large table in a selective join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum number of 64-bit words in the filter, regardless of key count. This caps the broadcast
# size. With far more keys than its 67 million bits, the filter stays correct but stops pruning rows.
BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    The join keys ``on`` must have the same types in both DataFrames. Matching is null-safe.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 6), {BLOOM_FILTER_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap_df, is_bit_set, "semi"), df.join(
        bitmap_df, is_bit_set, "anti"
    )
