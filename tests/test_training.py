"""Tests for price models: closed-form fits against NumPy, the rest by held-out error."""

import csv
import json
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from dishworth.models import features, linear, trees
from dishworth.models.checkpoints import best_checkpoint
from dishworth.models.grid import ParameterGrid
from dishworth.models.settings import load_settings
from dishworth.operators.batches import create_local_dataframe
from dishworth.plans import drills
from dishworth.plans.shared_sql import VALID_ENCODINGS_CTE
from tests.support import (
    collect_rows,
    run_sql,
    list_stored_files,
)

USABLE_ROWS_SQL = f"""
WITH {VALID_ENCODINGS_CTE}
SELECT item_id, split, price_fractional AS true_price, txt_vec || img_vec AS features, lat, lon
FROM dataset_rows JOIN sound USING (item_id) WHERE isfinite(price_fractional)
"""


def load_usable_split(
    data_dir: str, split: str
) -> tuple[list[dict], np.ndarray, np.ndarray]:
    rows = run_sql(data_dir, f"FROM ({USABLE_ROWS_SQL}) WHERE split = '{split}'")
    return rows, *(
        np.array([row[name] for row in rows]) for name in ("features", "true_price")
    )


def compute_relative_rmse(predictions) -> float:
    """Return the RMSE divided by the RMSE of always predicting the mean price."""
    y_true, y_pred = np.array(
        [(r["true_price"], r["pred_price"]) for r in collect_rows(predictions)]
    ).T
    return np.sqrt(np.mean((y_true - y_pred) ** 2)) / y_true.std()


def fit_ridge(x: np.ndarray, y: np.ndarray):
    """Fit a ridge regression with NumPy and return its prediction function."""
    penalty = np.sqrt(0.1 * len(y)) * np.eye(x.shape[1], x.shape[1] + 1)
    design_matrix = np.vstack([np.c_[x, np.ones(len(x))], penalty])
    coefficients = np.linalg.lstsq(design_matrix, np.r_[y, np.zeros(len(penalty))])[0]
    return lambda rows: rows @ coefficients[:-1] + coefficients[-1]


def read_submission_rows(
    spark, output: str, model: str, run_id: str = "run"
) -> list[dict]:
    part_files = list_stored_files(spark, f"{output}/submissions/{run_id}/{model}.csv")
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    return [
        {
            name: value if name == "item_id" else float(value) if value else None
            for name, value in row.items()
        }
        for row in rows
    ]


@pytest.fixture
def quick_settings(tmp_path) -> str:
    path = tmp_path / "quick.toml"
    path.write_text(
        "[network]\nmax_epochs = 2\nhidden = [8, 4]\n[trees]\nmax_rounds = 2\n"
    )
    return str(path)


def test_model_failure_does_not_abort_other_models(
    spark, odd_dir, output, quick_settings
):
    results = drills.train_all_models(spark, odd_dir, output, quick_settings).collect()
    assert [(row.position, row.status) for row in results] == [
        (position, "failed" if position == 2 else "ok") for position in range(5)
    ]
    failed = results.pop(2)
    assert (failed.test_rows, failed.test_mse) == (
        0,
        None,
    ) and "unknown_model" in failed.error

    (run_dir,) = Path(output, "submissions").iterdir()
    assert re.fullmatch(r"\d{8}T\d{6}Z", run_dir.name)
    assert {file.stem for file in run_dir.iterdir()} == {row.model for row in results}
    for row in results:
        residuals = [
            r["true_price"] - r["pred_price"]
            for r in read_submission_rows(spark, output, row.model, run_dir.name)
        ]
        assert (row.test_rows, row.error) == (2, None)
        assert row.test_mse == pytest.approx(np.mean(np.square(residuals)))


def test_all_trained_models_outperform_baseline(spark, sample_dir):
    results = (
        drills.train_all_models(spark, sample_dir).filter("status = 'ok'").collect()
    )
    baseline_mse, *model_mses = (row.test_mse for row in results)
    assert len(model_mses) == 3 and max(model_mses) <= 0.6 * baseline_mse


@pytest.mark.parametrize(
    "text", ["[forest]\nx = 1", "[trees]\ndepth = 1", "[linear]\nx = 1"]
)
def test_load_settings_rejects_unknown_keys(spark, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError):
        load_settings(spark, f"{tmp_path}/settings.toml")


def test_best_checkpoint_compares_filename_scores_numerically(spark, tmp_path):
    for name in ("b-loss=9.5", "a-loss=9.50", "loss=10", "loss=nan", "other=1"):
        (tmp_path / f"{name}.ckpt").touch()
    assert best_checkpoint(spark, str(tmp_path), "loss", ".ckpt")[0].endswith(
        "a-loss=9.50.ckpt"
    )
    assert best_checkpoint(spark, str(tmp_path), "loss", ".ckpt", lowest=False)[1] == 10


@pytest.mark.parametrize(
    "errors, expected",
    [([3], (1, False)), ([3, 2, 2, 2, 1], (2, True)), ([3, 4, 2, 4], (3, False))],
)
def test_early_stopping_patience_resets_on_improvement(errors, expected):
    assert trees.find_early_stop(errors, patience=2) == expected


def test_boosting_runs_to_max_rounds_while_dev_error_decreases(spark):
    points = np.random.default_rng(0).normal(size=(16, 8)).tolist()
    rows = [
        (split, sum(point), point) for point in points for split in ("train", "dev")
    ]
    examples_df = create_local_dataframe(
        spark, rows, "split string, label double, features array<float>"
    )
    settings = trees.BoostingSettings(
        colsample=1,
        eta=1,
        max_depth=1,
        subsample=1,
        max_rounds=10,
        patience=1,
        min_leaf_rows=1,
    )
    with trees.tree_data(examples_df) as data:
        fitted = trees.fit_trees(data, settings)
    assert fitted.rounds == fitted.model.getNumTrees == 10
    assert fitted.dev_rmse == pytest.approx(fitted.train_rmse)


def test_boosting_starts_from_mean_applies_shrinkage_and_stops_early(spark):
    rows = [("train", 100.0, [0.0]), ("train", 300.0, [1.0]), ("dev", 275.0, [1.0])]
    examples_df = create_local_dataframe(
        spark, rows, "split string, label double, features array<float>"
    )
    settings = trees.BoostingSettings(1, 0.5, 1, 1, patience=2, min_leaf_rows=1)
    dev_errors = []
    with trees.tree_data(examples_df) as data:
        fitted = trees.fit_trees(
            data, settings, lambda round_num, error: dev_errors.append(error)
        )
    assert dev_errors == [25, 0, 12.5, 18.75]
    assert [row.pred_price for row in fitted.predict(examples_df).collect()] == [
        125,
        275,
        275,
    ]


def test_ridge_matches_reference_when_features_exceed_max_width(spark, monkeypatch):
    x = np.random.default_rng(0).normal(size=(60, 4))
    y = x @ [3, -2, 0, 1] + 50
    rows = [("train", label, row) for label, row in zip(y.tolist(), x.tolist())]
    examples_df = create_local_dataframe(
        spark, rows, "split string, label double, features array<double>"
    )
    monkeypatch.setattr(linear, "MAX_WIDTH", 3)
    model, mse_by_split = linear.ridge_regression(examples_df, 4, penalty=0.1)
    assert x @ model.weights + model.intercept == pytest.approx(
        fit_ridge(x, y)(x), abs=0.02
    )
    assert mse_by_split["train"] == pytest.approx(
        np.mean((fit_ridge(x, y)(x) - y) ** 2), rel=0.05
    )


def test_parameter_grid_columns_match_combination_order(spark):
    grid = ParameterGrid({"a": [1, 2, 3], "fixed": "x", "b": (0.5, 1)}, max_iter=5)
    assert grid.combinations()[:2] == [{"a": 1, "fixed": "x", "b": b} for b in (0.5, 1)]
    assert (
        collect_rows(spark.range(grid.size).select(*grid.columns(col("id"))))
        == grid.combinations()
    )
    with pytest.raises(ValueError):
        ParameterGrid({"a": []})
