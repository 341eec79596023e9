"""A Bloom filter implemented as a broadcast join, to pre-filter a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter is capped at 2 ** 21 64-bit words regardless of key count. The false positive rate is
# within 10% up to about 25 million keys and rises beyond that. There are no false negatives.
_WORD_BITS = 21
_BITS_PER_KEY = 3


def apply_bloom_filter(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are in ``build_side``, plus some false positives."""
    return (
        with_bloom_filter_flag(df, build_side, keys, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def with_bloom_filter_flag(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a flag that is false only if a row's ``keys`` are definitely not in ``build_side``.

    ``df`` is not shuffled. The keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn(flag_column, might_contain).drop("_word", "_bits")
