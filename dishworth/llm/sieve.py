"""Bloom filter joins that shuffle only the rows that may have a match.

Few documents have findings and few shingles appear in a benchmark, but on a large corpus the
findings and benchmark indexes are too big to broadcast. Their keys still fit in a bounded-size
Bloom filter, which is broadcast instead. This is a blocked Bloom filter: a table of 64-bit words
with all of a key's bits in one word (Putze, Sanders and Singler, 2007), so probing it takes a
single broadcast join and no Python UDF.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from dishworth.operators.evaluation import make_unique_column_name
from dishworth.operators.skew import skew_join, can_broadcast, key_hash
from dishworth.storage.workspace import materialize

# A word and its index take 16 bytes, so this caps the filter at 32 MB.
MAX_WORDS = 1 << 21
BITS_PER_KEY = 3
# The false positive rate is about 1% at the usual load and about 50% at the maximum.
USUAL_KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def bloom_filtered_join(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same result as `skew_join`, shuffling as few `probe_df` rows as possible.

    No rows are shuffled if the materialized `build_df` can be broadcast, and all are if it has too
    many keys for the Bloom filter. Otherwise, a `left` or `anti` join scans `probe_df` twice, so it
    should be cheap to read.
    """
    on = list(on)
    if can_broadcast(build_df):
        return probe_df.join(broadcast(build_df), on, how)
    num_keys = build_df.count()
    if num_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return skew_join(probe_df, build_df, on, how, left_is_bulky=True)
    candidates, unmatched = split_by_bloom_filter(probe_df, build_df, on, num_keys)
    joined = skew_join(candidates, build_df, on, how, left_is_bulky=True)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df` into rows that may match `build_df` and rows that definitely do not.

    `num_keys` is the approximate number of keys in `build_df`, used to size the filter.
    """
    num_words = min(math.ceil((num_keys + 1) / USUAL_KEYS_PER_WORD), MAX_WORDS)
    hashed_key = key_hash(probe_df, build_df, on)
    word_idx = shiftrightunsigned(hashed_key, 6 * BITS_PER_KEY) % num_words
    mask = reduce(
        Column.bitwiseOR, (_bloom_bit_mask(hashed_key, i) for i in range(BITS_PER_KEY))
    )

    word_col = make_unique_column_name(probe_df, "_word")
    bits_col = make_unique_column_name(probe_df, "_bits")
    bloom_filter = materialize(
        build_df.groupBy(word_idx.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    probed = probe_df.withColumn(word_col, word_idx).join(
        broadcast(bloom_filter), word_col, "left"
    )
    may_match = zeroifnull(bits_col).bitwiseAND(mask) == mask
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)


def _bloom_bit_mask(hashed_key: Column, group_idx: int) -> Column:
    """Return the single-bit mask selected by the hash's 6-bit group at `group_idx`."""
    position = shiftright(hashed_key, 6 * group_idx).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
