"""Salted joins that stay parallel when join keys are skewed.

Adaptive query execution detects skew by compressed size, so it misses a row with millions of
duplicates, and it can't split a join that is fed by an aggregate. This module uses row counts
instead: keys are hashed into a fixed number of buckets, the rows of a skewed bucket are distributed
across several salts, and the other side's rows in that bucket are replicated for each salt.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from dishworth.functions.numbers import constant_vector
from dishworth.operators.evaluation import (
    estimated_bytes,
    may_contain_shuffle,
    make_unique_column_name,
    with_deterministic_salt,
)
from dishworth.storage.workspace import materialize

NUM_BUCKETS = 4096
# The skew threshold, as a multiple of the mean bucket size, and the fewest rows that justify a salt.
SKEW_FACTOR = 8
MIN_ROWS_PER_SALT = 10_000
MAX_BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 8


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    check_right_skew: bool = False,
    left_is_bulky: bool = False,
) -> DataFrame:
    """Perform an `inner`, `left`, `semi` or `anti` join, spreading hot keys across many tasks.

    Left keys may be skewed; set `check_right_skew` if right keys may be too. A small right side
    is broadcast, which skips skew detection and salting. To qualify, it must fit the session's
    broadcast threshold on disk and MAX_BROADCAST_BYTES in memory. To avoid shuffling a large
    left side, set `left_is_bulky` to apply only the MAX_BROADCAST_BYTES limit.
    """
    on = list(on)
    check_right_skew = check_right_skew and how in ("inner", "left")
    if (
        check_right_skew
        and not _is_within_auto_broadcast_threshold(right)
        and may_contain_shuffle(right)
    ):
        # The right side is about to be read twice, and its actual size may allow a broadcast.
        right = materialize(right)
    if left_is_bulky or _is_within_auto_broadcast_threshold(right):
        if can_broadcast(right):
            return left.join(broadcast(right), on, how)
        right = right.hint("merge")

    bucket = pmod(key_hash(left, right, on), lit(NUM_BUCKETS)).cast("int")
    left_salt_counts = _compute_salt_counts(left, bucket)
    right_salt_counts = _compute_salt_counts(right, bucket) if check_right_skew else {}
    if right_salt_counts and how == "left":
        # A replicated left row may match under only some salts, so find unmatched rows separately.
        matched_df = _salted_join(
            left, right, on, "inner", bucket, left_salt_counts, right_salt_counts
        )
        unmatched_df = _salted_join(
            left, right.select(*on).distinct(), on, "anti", bucket, left_salt_counts, {}
        )
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return _salted_join(
        left, right, on, how, bucket, left_salt_counts, right_salt_counts
    )


def key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join keys, cast to a common type so that equal keys hash the same on both sides."""
    common_schema = left.select(*on).union(right.select(*on)).schema
    return xxhash64(
        *[col(name).cast(field.dataType) for name, field in zip(on, common_schema)]
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    bucket: Column,
    left_salt_counts: dict[int, int],
    right_salt_counts: dict[int, int],
) -> DataFrame:
    sides, join_keys = [left, right], list(on)
    for side_index, salt_counts in enumerate((left_salt_counts, right_salt_counts)):
        if salt_counts:
            salt_col = make_unique_column_name(
                left, make_unique_column_name(right, f"_salt{side_index}")
            )
            salts_per_bucket = constant_vector(
                [salt_counts.get(bucket_id, 1) for bucket_id in range(NUM_BUCKETS)]
            )
            num_salts = salts_per_bucket[bucket].cast("bigint")
            row_salt = pmod(xxhash64(salt_col), num_salts)
            all_salts = explode(sequence(lit(0), num_salts - 1))
            sides[side_index] = with_deterministic_salt(
                sides[side_index], salt_col
            ).withColumn(salt_col, row_salt)
            sides[1 - side_index] = sides[1 - side_index].withColumn(
                salt_col, all_salts
            )
            join_keys.append(salt_col)
    if join_keys == on:
        return left.join(right, on, how)
    # Force a sort-merge join: duplicates compress so well that a skewed side can look broadcastable.
    return (
        sides[0]
        .join(sides[1].hint("merge"), join_keys, how)
        .drop(*join_keys[len(on) :])
    )


def _is_within_auto_broadcast_threshold(rows: DataFrame) -> bool:
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether stored rows fit within MAX_BROADCAST_BYTES both on disk and in memory."""
    return all(
        size_fn(rows) <= MAX_BROADCAST_BYTES
        for size_fn in (estimated_bytes, _measure_in_memory_bytes)
    )


def _measure_in_memory_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of the rows. On disk, duplicates compress to almost nothing."""
    row_size = _value_bytes(struct("*"), rows.schema)
    return rows.select(row_size.alias("size")).agg(zeroifnull(F.sum("size"))).first()[0]


def _value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(FIELD_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if not isinstance(kind, ArrayType):
        return slot_bytes
    if isinstance(kind.elementType, StringType | BinaryType | StructType | ArrayType):
        array_bytes = aggregate(
            value, slot_bytes, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return slot_bytes + zeroifnull(array_bytes)
    return slot_bytes + slot_bytes * zeroifnull(array_size(value))


def _compute_salt_counts(rows: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the number of salts for each skewed bucket. The total is at most NUM_BUCKETS."""
    row_counts = dict(rows.groupBy(bucket).count().collect())
    mean_rows = sum(row_counts.values()) / NUM_BUCKETS
    rows_per_salt = max(mean_rows, MIN_ROWS_PER_SALT)
    skew_threshold = max(SKEW_FACTOR * mean_rows, 2 * MIN_ROWS_PER_SALT)
    return {
        bucket_id: math.floor(n / rows_per_salt)
        for bucket_id, n in row_counts.items()
        if n >= skew_threshold
    }
