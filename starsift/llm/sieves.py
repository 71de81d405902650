"""Bloom filter prefiltering, to avoid shuffling rows whose join key cannot match.

The keys on the other side of the join are added to a blocked Bloom filter, where each key sets three
bits of one word. The filter is a table of at most 2 ** 19 words regardless of the number of keys, so
it is always safe to broadcast. The false positive rate is about 1% at three million keys and nearly
100% at a hundred million, which affects performance but never results. Only DataFrame operations are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_WORD_BITS = 19
_BITS_PER_KEY = 3


def _bloom_word_index(key: str) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - _WORD_BITS)


def _bloom_bit_mask(key: str) -> Column:
    bit_positions = (
        shiftright(xxhash64(key), 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, keep_matches: bool
) -> DataFrame:
    bloom_df = keys_df.groupBy(_bloom_word_index(key).alias("sieve_word")).agg(
        bit_or(_bloom_bit_mask(key)).alias("sieve_bits")
    )
    may_match = (_bloom_word_index(key) == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(_bloom_bit_mask(key)) == _bloom_bit_mask(key)
    )
    return df.join(
        broadcast(bloom_df), may_match, "left_semi" if keep_matches else "left_anti"
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``."""
    return _apply_bloom_filter(df, keys_df, key, True)


def bloom_left_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a smaller table, shuffling only the rows that may match. ``left_df`` is read twice."""
    joined_df = bloom_prefilter(left_df, right_df, on[0]).join(
        right_df, list(on), "left"
    )
    return joined_df.unionByName(
        _apply_bloom_filter(left_df, right_df, on[0], False), allowMissingColumns=True
    )
