"""Distributed regression tree training over cached blocks of binned rows (Panda et al., 2009).

Each pass groups by active node. For a large node, tasks emit partial histograms, and the reducer
sums them and picks one split. For a small node, tasks emit its rows, and a single task builds the
whole subtree, which avoids shuffling many histograms for deep trees. Only splits are collected to
the driver.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

MAX_SUBTREE_BYTES = 16 << 20

# A node's children are at indices `child` and `child + 1`. For a leaf, `child` is its own index
# and `limit` is infinite.
NODE = np.dtype([("feature", "i4"), ("limit", "f8"), ("child", "i4"), ("value", "f8")])


class Block(NamedTuple):
    """Binned features, shaped (features, rows), and residuals for rows of one dataset split."""

    key: tuple[int, ...]
    is_train: bool
    bins: np.ndarray
    residuals: np.ndarray


class Branch(NamedTuple):
    """A node's row count and mean residual. If it is split, bins <= `limit` go left."""

    rows: int
    value: float
    feature: int = 0
    limit: float = np.inf
    sides: tuple["Branch", ...] = ()


@dataclass(frozen=True)
class GrowthParams:
    """Parameters for one tree. `features` must be sorted; `seed` controls row subsampling."""

    features: np.ndarray
    bins: int
    subsample: float
    max_depth: int
    min_leaf_rows: int
    seed: int


def grow_tree(blocks: RDD, train_rows: int, growth: GrowthParams) -> np.ndarray:
    """Fit a tree to the train residuals and return its NODE array, with bin-index thresholds."""
    nodes, active_counts = [(0, np.inf, 0, 0.0)], {0: train_rows}
    max_rows = MAX_SUBTREE_BYTES // (len(growth.features) + 8)
    for remaining_depth in range(growth.max_depth, 0, -1):
        is_small = {
            node: count <= max_rows and remaining_depth > 1
            for node, count in active_counts.items()
        }
        branches = _split_nodes(
            blocks, np.array(nodes, NODE), is_small, remaining_depth, growth
        )
        active_counts = {}
        for node, branch in branches:
            child_ids = _attach_branch(nodes, node, branch)
            if not is_small[node]:
                active_counts |= {
                    child_id: child.rows
                    for child_id, child in zip(child_ids, branch.sides)
                }
        if not active_counts:
            break
    return np.array(nodes, NODE)


def find_leaves(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row. `columns` has shape (features, rows)."""
    rows = np.arange(columns.shape[1])
    offsets = tree["feature"] * np.int64(len(rows))
    thresholds = tree["limit"].copy()
    children = tree["child"].astype(np.int64)
    values = columns.ravel()
    node_ids = np.zeros_like(rows)
    while not np.array_equal(left_ids := children.take(node_ids), node_ids):
        node_ids = left_ids + (
            values.take(offsets.take(node_ids) + rows) > thresholds.take(node_ids)
        )
    return node_ids


def sum_tree_predictions(
    trees: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    columns = np.ascontiguousarray(columns)
    return sum(tree["value"].take(find_leaves(tree, columns)) for tree in trees)


def _split_nodes(
    blocks: RDD,
    tree: np.ndarray,
    is_small: dict[int, bool],
    remaining_depth: int,
    growth: GrowthParams,
) -> list[tuple[int, Branch]]:
    num_partitions = min(len(is_small), blocks.getNumPartitions())
    node_to_index = {node: index for index, node in enumerate(is_small)}

    def split_node(group: tuple[int, Iterable[tuple]]) -> tuple[int, Branch]:
        node, keyed_partials = group
        # Sum in a fixed order so that reruns choose the same split among near ties.
        partials = [
            stats for _, stats in sorted(keyed_partials, key=lambda pair: pair[0])
        ]
        if not is_small[node]:
            return node, _find_best_split(sum(partials), growth)
        bins, residuals = (np.concatenate(arrays, axis=-1) for arrays in zip(*partials))
        histogram = _build_histogram(bins, residuals, growth.bins)
        return node, _grow_subtree(bins, residuals, histogram, remaining_depth, growth)

    node_stats = blocks.mapPartitionsWithIndex(
        partial(_partial_node_stats, tree, is_small, growth)
    )
    branches = node_stats.groupByKey(num_partitions, node_to_index.get).map(split_node)
    try:
        return sorted(branches.collect())
    finally:
        branches.cleanShuffleDependencies()


def _partial_node_stats(
    tree: np.ndarray,
    is_small: dict[int, bool],
    growth: GrowthParams,
    task: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, tuple]]:
    """Yield each block's sampled rows per small node, and one partial histogram per large node."""
    large_nodes = [node for node, small in is_small.items() if not small]
    histogram_indices = np.full(len(tree) + 1, -1)
    histogram_indices[large_nodes] = range(len(large_nodes))
    histograms = np.zeros(
        (len(growth.features), len(large_nodes), growth.bins), complex
    )
    for block in blocks:
        if not block.is_train:
            continue
        leaf_ids = find_leaves(tree, block.bins)
        if growth.subsample < 1:
            draws = np.random.default_rng([growth.seed, *block.key]).random(
                len(leaf_ids), np.float32
            )
            leaf_ids[draws >= growth.subsample] = len(tree)
        if large_nodes:
            _accumulate_histograms(
                histograms, block, histogram_indices.take(leaf_ids), growth
            )
        if len(large_nodes) < len(is_small):
            feature_bins = block.bins[growth.features]
            for node in filter(is_small.get, is_small):
                if len(rows := np.flatnonzero(leaf_ids == node)):
                    yield node, (
                        block.key,
                        (feature_bins.take(rows, axis=1), block.residuals.take(rows)),
                    )
    for node, histogram in zip(large_nodes, histograms.swapaxes(0, 1)):
        if histogram[0].real.any():
            yield node, (task, np.stack([histogram.real, histogram.imag]))


def _accumulate_histograms(
    histograms: np.ndarray, block: Block, places: np.ndarray, growth: GrowthParams
) -> None:
    """Add a block's rows to `histograms`, shaped (features, nodes, bins), in place.

    `places` holds each row's index on the node axis; rows with a negative index are skipped.
    Counts are stored in the real part and residual sums in the imaginary part, so a single pass
    over a feature updates both for all nodes.
    """
    rows = np.flatnonzero(places >= 0)
    offsets = places.take(rows) * growth.bins
    increments = 1 + 1j * block.residuals.take(rows)
    for histogram, feature in zip(histograms, growth.features):
        np.add.at(
            histogram.reshape(-1), offsets + block.bins[feature].take(rows), increments
        )


def _build_histogram(bins: np.ndarray, residuals: np.ndarray, size: int) -> np.ndarray:
    """Return row counts and residual sums, each indexed by feature and bin."""
    histogram = np.empty((2, len(bins), size))
    for feature, column in enumerate(bins):
        column = column.astype(np.intp)
        histogram[0, feature] = np.bincount(column, minlength=size)
        histogram[1, feature] = np.bincount(column, residuals, size)
    return histogram


def _find_best_split(histogram: np.ndarray, growth: GrowthParams) -> Branch:
    """Return the split that most reduces squared error, or a leaf if no valid split reduces it."""
    counts, sums = histogram.cumsum(axis=2)
    num_rows, total = counts[0, -1], sums[0, -1]
    is_valid = np.minimum(counts, num_rows - counts) >= growth.min_leaf_rows
    gains = (
        is_valid
        * (sums - counts * (total / num_rows)) ** 2
        / (counts * (num_rows - counts)).clip(1)
    )
    feature, threshold = best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] <= 0:
        return Branch(int(num_rows), total / num_rows)
    child_stats = (counts[best], sums[best]), (
        num_rows - counts[best],
        total - sums[best],
    )
    children = tuple(
        Branch(int(count), float(residual_sum / count))
        for count, residual_sum in child_stats
    )
    return Branch(
        int(num_rows),
        float(total / num_rows),
        int(growth.features[feature]),
        int(threshold),
        children,
    )


def _grow_subtree(
    bins: np.ndarray,
    residuals: np.ndarray,
    histogram: np.ndarray,
    remaining_depth: int,
    growth: GrowthParams,
) -> Branch:
    branch = _find_best_split(histogram, growth)
    if remaining_depth == 1 or not branch.sides:
        return branch
    is_right = bins[growth.features.searchsorted(branch.feature)] > branch.limit
    subsets = [
        (bins.compress(mask, axis=1), residuals[mask]) for mask in (~is_right, is_right)
    ]
    # Build only the smaller child's histogram; derive its sibling's by histogram subtraction.
    smaller = int(branch.sides[1].rows < branch.sides[0].rows)
    smaller_hist = _build_histogram(*subsets[smaller], growth.bins)
    children = [
        _grow_subtree(
            *subset,
            smaller_hist if i == smaller else histogram - smaller_hist,
            remaining_depth - 1,
            growth,
        )
        for i, subset in enumerate(subsets)
    ]
    return branch._replace(sides=tuple(children))


def _attach_branch(nodes: list[tuple], node: int, branch: Branch) -> range:
    """Replace the leaf at `node` with `branch` and return the indices of its children."""
    child_ids = range(len(nodes), len(nodes) + len(branch.sides))
    nodes[node] = (
        branch.feature,
        branch.limit,
        child_ids[0] if child_ids else node,
        branch.value,
    )
    nodes.extend([None] * len(child_ids))
    for child_id, child in zip(child_ids, branch.sides):
        _attach_branch(nodes, child_id, child)
    return child_ids
