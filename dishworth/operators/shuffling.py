"""Seeded pseudo-random orderings that depend on row content rather than physical layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from dishworth.operators.ordering import with_position
from dishworth.storage.workspace import materialize

ROW_ID_COLUMNS = ("_hash_a", "_hash_b", "_copy")
DUPLICATES_PER_SLICE = 1 << 16


def with_row_id(
    df: DataFrame,
    clustered_by: Sequence[str] = (),
    copies_per_slice: int = DUPLICATES_PER_SLICE,
) -> DataFrame:
    """Add ROW_ID_COLUMNS: a 128-bit hash of the row and its index among its duplicates.

    Duplicates are counted rather than sorted, so they are aggregated before the shuffle, and a
    heavily duplicated row is exploded again across many tasks. Input already partitioned by its
    join keys needs no shuffle: keep those columns and list them in `clustered_by` to drop them.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_inputs = [*df.columns, *[isnull(name) for name in df.columns]]
    counts_df = materialize(
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumns(
            {name: xxhash64(lit(name), *hash_inputs) for name in ROW_ID_COLUMNS[:2]}
        )
        .drop(*clustered_by)
    )
    num_copies = col("_copies")
    start = col("_start")
    slices_df = counts_df.withColumn("_start", lit(0).cast("bigint"))
    skewed_df = counts_df.filter(num_copies > copies_per_slice)
    if not skewed_df.isEmpty():
        step = lit(copies_per_slice)
        extra_slices_df = skewed_df.withColumn(
            "_start", explode(sequence(step, num_copies - 1, step))
        )
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        slices_df = slices_df.union(extra_slices_df.repartition(num_partitions))
    copy_indices = sequence(start, least(start + copies_per_slice, num_copies) - 1)
    return slices_df.withColumn("_copy", explode(copy_indices)).drop(
        "_copies", "_start"
    )


def random_sort_key(seed: int, *salt_cols: Column | str) -> Column:
    """Return a sort key as a struct of two pseudo-random numbers, `high` and `low`.

    Requires ROW_ID_COLUMNS. Each combination of seed and `salt_cols` gives an independent ordering.
    """
    seed_cols = [lit(seed).cast("bigint"), *salt_cols]
    return struct(
        xxhash64(*seed_cols, "_hash_a", "_copy").alias("high"),
        xxhash64(*seed_cols, "_hash_b", "_copy").alias("low"),
    )


def assign_shuffled_batches(
    df: DataFrame, epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Return each row once per `epoch`, with its shuffled `position` and `batch` in that epoch."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be at least 1")
    epoch = explode(sequence(lit(0), lit(epochs - 1)))
    exploded_df = with_row_id(df).withColumn("epoch", epoch)
    exploded_df = exploded_df.withColumn("_lot", random_sort_key(seed, "epoch")).drop(
        *ROW_ID_COLUMNS
    )
    indexed_df = with_position(
        exploded_df, [col("_lot.high"), col("_lot.low")], within=["epoch"]
    )
    batch = expr(f"position div {int(batch_size)}").alias("batch")
    return indexed_df.select("epoch", "position", batch, *df.columns)
