"""Compute connected components from an edge list or from matching pairs within groups.

Groups and components are never collected in one place, and pairs are never materialized. Each task
compares members within a tile of bounded size and emits only one connected representative per
member.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, scratch

# Takes a batch with payload columns and returns a pairwise predicate over two row index arrays.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

HUBS_PER_GROUP = 8
_TILE_MEMBER_FIELDS = (
    "group bigint, blocks bigint, node bigint, is_hub boolean, root bigint"
)


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Label each `node` in a two-column numeric edge list with its component's minimum id, `root`.

    In each iteration, a node takes its smallest neighbor as its parent. Its edge to the parent is
    redirected to the grandparent, and its other edges to the parents of both endpoints. This
    preserves connectivity and halves long paths until every component is a star.
    """
    with scratch(edges.sparkSession) as checkpoint_temp:
        edges = checkpoint_temp(
            _canonicalize_edges(edges, *map(col, edges.columns), moved=lit(True))
        )
        while not edges.filter("moved").isEmpty():
            parents = checkpoint_temp(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            joined = skew_join(edges, parents, ["high"])
            joined = skew_join(
                joined, parents.toDF("low", "low_parent"), ["low"], "left"
            )
            src = when(col("low") == col("parent"), col("high")).otherwise(
                col("parent")
            )
            dst = coalesce("low_parent", "low")
            moved = (src != col("high")) | (dst != col("low"))
            edges = checkpoint_temp(_canonicalize_edges(joined, src, dst, moved))
        roots = edges.select("low", "low").distinct()
        return checkpoint(edges.select("high", "low").union(roots).toDF("node", "root"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved"))


def components_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, checkpoint: Materializer
) -> DataFrame:
    """Return the connected components formed by all matching pairs within each group.

    `members` has `group`, `node` and `blocks`, the number of blocks to split the group into.
    `payloads` has `node` and the columns that the matcher reads.

    Components are first computed within each block, with a few hub nodes replicated to all blocks
    of the group. This resolves a group of mutual matches of any size in linear time. Only members
    outside their group's largest component are then compared with the other blocks.
    """
    intra_block = checkpoint(
        _connect_tiles(_assign_intra_block_tiles(members), payloads, matcher)
    )
    edges = intra_block.select("node", "root")
    multi_block = intra_block.filter("blocks > 1 AND NOT is_hub")
    if not multi_block.isEmpty():
        cross_block = _connect_tiles(
            _assign_cross_block_tiles(multi_block, checkpoint), payloads, matcher
        )
        edges = edges.union(cross_block.select("node", "root"))
    return connected_components(edges, checkpoint)


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    hub_index = pmod(xxhash64("node", "group"), lit(HUBS_PER_GROUP))
    multi_block = members.filter("blocks > 1")
    hubs = multi_block.groupBy("group", "blocks", hub_index).agg(
        F.min("node").alias("node")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    block = pmod(xxhash64("node"), col("blocks"))
    assignments = members.select("group", "blocks", "node", block, lit(False)).union(
        hubs.select("group", "blocks", "node", all_blocks, lit(True))
    )
    assignments = assignments.toDF("group", "blocks", "node", "block", "is_hub")
    return _build_tile_members(
        assignments, xxhash64("group", "block"), side=lit(0), label=col("node")
    )


def _assign_cross_block_tiles(
    members: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Assign members to tiles for comparison across blocks.

    Members inside (`settled`) and outside (`loose`) a group's largest component are hashed into
    separate blocks, and each `loose` block is paired with every block in the group.
    """
    sizes = members.groupBy("group", "blocks", "root").count()
    main_fraction = F.max("count") / F.sum("count")
    groups = sizes.groupBy("group", "blocks").agg(
        F.max(struct("count", "root"))["root"].alias("main"),
        ceil(col("blocks") * (1 - main_fraction)).alias("loose"),
        ceil(col("blocks") * main_fraction).alias("settled"),
    )
    assignments = skew_join(
        members, checkpoint(groups.filter("loose > 0").drop("blocks")), ["group"]
    )

    is_residual = col("root") != col("main")
    residual_blocks = col("loose")
    main_blocks = col("settled")
    node_hash = xxhash64("node")
    block = when(is_residual, pmod(node_hash, residual_blocks)).otherwise(
        residual_blocks + pmod(node_hash, main_blocks)
    )
    last_partner = (
        when(is_residual, residual_blocks + main_blocks).otherwise(residual_blocks) - 1
    )
    assignments = assignments.withColumn(
        "partner", explode(sequence(lit(0), last_partner))
    )
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    return _build_tile_members(
        assignments, tile, side=signum(block - col("partner")), label=col("root")
    )


def _build_tile_members(
    df: DataFrame, tile: Column, side: Column, label: Column
) -> DataFrame:
    """Build tile rows. Two rows in a tile are compared if sides sum to 0 and labels differ."""
    tile_cols = (
        tile.alias("tile"),
        side.cast("tinyint").alias("side"),
        label.alias("label"),
    )
    return df.select("group", "blocks", "node", "is_hub", *tile_cols)


def _connect_tiles(
    tile_members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Set each member's `root` to the label of the first row in its component within the tile."""

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            roots = batch["label"].take(_find_tile_roots(batch, matcher))
            yield batch.select(["group", "blocks", "node", "is_hub"]).append_column(
                "root", roots
            )

    with_payloads = skew_join(tile_members, payloads, ["node"]).repartition("tile")
    sorted_members = with_payloads.sortWithinPartitions("tile", desc("is_hub"), "label")
    return sorted_members.mapInArrow(assign_roots, _TILE_MEMBER_FIELDS)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()[0]
        )
        tile_ids = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _find_tile_roots(batch: pa.RecordBatch, matcher: Matcher) -> np.ndarray:
    """Return each row's root index, using union-find on all tiles at once.

    Rows are compared at offsets 1, 2, 3, ..., skipping pairs that are already connected.
    """
    tile, side, label = (batch[name].to_numpy() for name in ("tile", "side", "label"))
    rows = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, "right")
    is_label_start = np.concatenate(
        [[True], (tile[1:] != tile[:-1]) | (label[1:] != label[:-1])]
    )
    roots = np.maximum.accumulate(rows * is_label_start)
    match_pairs = matcher(batch)
    for offset in count(1):
        rows = rows[rows + offset < tile_end[rows]]
        if not len(rows):
            return roots
        left = rows[
            (roots[rows] != roots[rows + offset])
            & (side[rows] + side[rows + offset] == 0)
        ]
        if len(left):
            left = left[match_pairs(left, left + offset)]
            roots = _union_components(roots, left, left + offset)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left_root := roots[left], right_root := roots[right]):
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
