"""Tests that boosted trees match an exhaustive split search regardless of partitioning."""

import numpy as np
import pytest

from dishworth.models import tree_growth, trees
from dishworth.operators.batches import create_local_dataframe


def generate_regression_data(num_rows: int = 600) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x = rng.integers(0, 30, (num_rows, 4)).astype(float)
    return x, x[:, 0] * x[:, 1] + rng.normal(0, 20, num_rows)


def create_examples_df(spark, x: np.ndarray, y: np.ndarray):
    rows = [("train", label, row) for label, row in zip(y.tolist(), x.tolist())]
    return create_local_dataframe(
        spark, rows, "split string, label double, features array<float>"
    )


def predict_with_reference_tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree with at least 10 rows per leaf and return each row's leaf mean."""
    split_masks = [
        column <= threshold for column in x.T for threshold in np.unique(column)
    ]
    split_masks = [mask for mask in split_masks if 10 <= mask.sum() <= len(y) - 10]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        best_mask = min(
            split_masks,
            key=lambda mask: sum(y[m].var() * m.sum() for m in (mask, ~mask)),
        )
        for mask in (best_mask, ~best_mask):
            predictions[mask] = predict_with_reference_tree(x[mask], y[mask], depth - 1)
    return predictions


@pytest.mark.parametrize("subtree_bytes", [0, 2400, 1 << 20])
def test_histogram_and_subtree_growth_find_best_splits(
    spark, monkeypatch, subtree_bytes
):
    monkeypatch.setattr(tree_growth, "MAX_SUBTREE_BYTES", subtree_bytes)
    monkeypatch.setattr(trees, "LINEAGE_ROUNDS", 2)
    x, y = generate_regression_data()
    expected = np.full(len(y), y.mean())
    for _ in range(3):
        expected += 0.3 * predict_with_reference_tree(x, y - expected, 4)
    examples_df = create_examples_df(spark, x, y)
    with trees.tree_data(examples_df) as data:
        fitted = trees.fit_trees(
            data, trees.BoostingSettings(1, 0.3, 4, 1, max_rounds=3)
        )
    predictions_by_label = dict(
        fitted.predict(examples_df).select("label", "pred_price").collect()
    )
    assert [predictions_by_label[label] for label in y] == pytest.approx(expected)
    assert fitted.train_rmse == pytest.approx(np.sqrt(np.mean((y - expected) ** 2)))


def test_tree_grown_across_partitions_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(tree_growth, "MAX_SUBTREE_BYTES", 2400)
    x, y = generate_regression_data()
    blocks = [
        tree_growth.Block((n,), True, np.uint8(x[n::7].T), y[n::7]) for n in range(7)
    ]
    params = tree_growth.GrowthParams(
        np.arange(4), 32, 1, max_depth=5, min_leaf_rows=10, seed=0
    )
    tree = tree_growth.grow_tree(
        spark.sparkContext.parallelize(blocks, 3), len(y), params
    )
    assert tree_growth.sum_tree_predictions([tree], x.T) == pytest.approx(
        predict_with_reference_tree(x, y, 5)
    )


def test_rows_are_binned_once_across_rounds_and_fits(spark, monkeypatch):
    calls, original_blocks = [], trees._blocks
    monkeypatch.setattr(
        trees, "_blocks", lambda *args: calls.append(1) or original_blocks(*args)
    )
    with trees.tree_data(
        create_examples_df(spark, *generate_regression_data())
    ) as data:
        first_fit, second_fit = (
            trees.fit_trees(data, trees.BoostingSettings(max_rounds=3)) for _ in "ab"
        )
    assert calls == [1] and first_fit.figures == second_fit.figures
