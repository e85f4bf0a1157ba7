"""Partition a corpus into shards of similar byte size with a k-d tree, using the DataFrame API.

The tree is built one level at a time. Each cell is split at the weighted median of its widest
metadata dimension, so a shard holds similar documents and readers can prune whole shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from dishworth.llm.tables import row_key
from dishworth.operators.evaluation import make_unique_column_name
from dishworth.operators.ordering import with_position
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, scratch

DIMENSIONS = ("lang", "source", "n_chars")
# Duplicate texts are co-located up to this fraction of a shard and this many rows.
MAX_GROUP_SHARE = 0.05
MAX_GROUP_ROWS = 10_000
# Each level's statistics have at most one row of a few numbers per shard and per partition.
MAX_BROADCAST_SHARDS = 200_000


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Return only `doc_id`, `text_hash`, `text_crc32`, `size`, `shard` and `slot` for each row.

    Cells are split until each holds about `target_bytes`, or until there are `shards` cells. Row
    size is the text's UTF-8 byte length plus 1; null text counts as empty. `slot` is the zero-based
    position within a shard, ordered by ID. Dimensions can be any orderable type; nulls sort first.

    Duplicate texts use their group's minimum in each dimension and share a shard, unless the group
    is large enough to require splitting. Ties are broken by hash, so any cell can be split.
    Shards are empty only if there are too few documents or some are larger than a shard.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    text_bytes = coalesce("text", lit("")).cast("binary")
    axes = [col(name).alias(f"axis{i}") for i, name in enumerate(dimensions)]
    with scratch(docs.sparkSession) as materialize:
        metadata = docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            crc32(text_bytes).alias("text_crc32"),
            (length(text_bytes).cast("bigint") + 1).alias("size"),
            monotonically_increasing_id().alias("serial"),
            *axes,
        )
        metadata, axes = materialize(metadata), metadata.schema.fields[-len(axes) :]
        size_aggs = zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
        total_bytes, max_row_bytes, *extents = metadata.agg(
            *size_aggs, *map(_extent, axes)
        ).first()
        shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
        max_group_bytes = max(max_row_bytes, MAX_GROUP_SHARE * total_bytes / shards)

        root_cell = {"shard": lit(0), "leaves": lit(shards)}
        points = materialize(
            _build_group_points(
                metadata, axes, max_group_bytes, materialize
            ).withColumns(root_cell)
        )
        for _ in range((shards - 1).bit_length()):
            points = _bisect_cells(
                points, axes, extents, shards <= MAX_BROADCAST_SHARDS, materialize
            )
        assignments = points.select(
            "doc_id", "text_hash", "text_crc32", "size", "shard"
        )
        return with_position(
            assignments, ["doc_id", "text_hash"], within=["shard"], name="slot"
        )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the planned documents to a new directory, one Parquet file per shard, in slot order."""
    join_key = make_unique_column_name(docs, "_row")
    deduplicated = (
        docs.drop("shard", "slot")
        .withColumn(join_key, row_key())
        .dropDuplicates([join_key])
    )
    assignments = plan.select(
        struct("doc_id", "text_hash").alias(join_key), "shard", "slot"
    )
    sharded = (
        skew_join(assignments, deduplicated, [join_key])
        .drop(join_key)
        .repartition("shard")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _extent(axis: StructField) -> Column:
    """Return max - min for a numeric axis, otherwise the approximate distinct count minus 1."""
    if isinstance(axis.dataType, NumericType):
        return F.max(axis.name).cast("double") - F.min(axis.name).cast("double")
    return greatest(approx_count_distinct(axis.name) - 1.0, lit(0.0))


def _build_group_points(
    metadata: DataFrame,
    axes: list[StructField],
    max_group_bytes: float,
    materialize: Materializer,
) -> DataFrame:
    """Give rows their group's coordinates. Rows sharing `text_hash` and `part` are never split."""
    axis_names = [axis.name for axis in axes]
    is_small = (F.sum("size") <= max_group_bytes) & (count("*") <= MAX_GROUP_ROWS)
    groups = metadata.groupBy("text_hash").agg(
        when(is_small, F.sum("size")).alias("weight"),
        *[F.min(c).alias(c) for c in axis_names],
    )
    points = skew_join(metadata.drop(*axis_names), materialize(groups), ["text_hash"])
    part = when(col("weight").isNull(), struct("doc_id", "serial"))
    return points.withColumns(
        {"part": part, "weight": coalesce("weight", "size")}
    ).drop("serial")


def _bisect_cells(
    points: DataFrame,
    axes: list[StructField],
    extents: Row,
    use_broadcast: bool,
    materialize: Materializer,
) -> DataFrame:
    """Split every cell in two. A cell covers `leaves` consecutive shards starting at `shard`.

    Points are range-partitioned into runs, whose sizes identify the run containing a cell's median.
    Only that run is sorted, giving an exact median without sending the whole cell through one task.
    """
    maybe_broadcast = broadcast if use_broadcast else lambda df: df
    widths = [
        zeroifnull(
            nanvl(try_divide(_extent(axis), lit(global_extent or 0.0)), lit(0.0))
        )
        for axis, global_extent in zip(axes, extents)
    ]
    widest_axis = array_position(array(*widths), array_max(array(*widths))) - 1
    cells = points.groupBy("shard").agg(widest_axis.alias("widest"))
    sort_cols = [
        when(col("widest") == i, col(axis.name)).alias(axis.name)
        for i, axis in enumerate(axes)
    ]
    keyed = points.join(maybe_broadcast(cells), "shard")
    keyed = keyed.withColumn("place", struct(*sort_cols, "text_hash", "part"))

    with scratch(points.sparkSession) as materialize_temp:
        runs = keyed.repartitionByRange("shard", "place")
        runs = materialize_temp(runs.withColumn("run", spark_partition_id()))
        leaves = col("leaves")
        lower_leaves = shiftright("leaves", 1)
        cell_window = Window.partitionBy("shard")
        run_bytes = col("run_bytes")
        median_offset = F.sum(run_bytes).over(cell_window) * (lower_leaves / leaves)
        bytes_to_median = median_offset - (
            F.sum(run_bytes).over(cell_window.orderBy("run")) - run_bytes
        )
        run_sizes = runs.groupBy("shard", "leaves", "run").agg(
            F.sum("size").alias("run_bytes")
        )
        run_sizes = materialize_temp(
            run_sizes.select("shard", "run", run_bytes, bytes_to_median.alias("room"))
        )
        runs = runs.join(maybe_broadcast(run_sizes), ["shard", "run"])

        has_median = (col("room") > 0) & (col("room") < run_bytes)
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("shard", "run").orderBy("place")
        )
        median_runs = runs.filter(has_median).withColumn(
            "lower", cumulative_bytes - col("weight") / 2 < runs.room
        )
        labeled = (
            runs.filter(~has_median)
            .withColumn("lower", runs.room > 0)
            .unionByName(median_runs)
        )
        child_cell = {
            "shard": col("shard") + when(labeled.lower, 0).otherwise(lower_leaves),
            "leaves": when(labeled.lower, lower_leaves).otherwise(
                leaves - lower_leaves
            ),
        }
        return materialize(labeled.withColumns(child_cell).select(*points.columns))
