"""Tests for report jobs on small inputs with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from dishworth.plans import evaluation, inventory, monitoring, quality, texts
from tests.odd_crawl import item, make_listing_row, make_training_log_row
from tests.support import EPOCH, assert_same_rows, write_inputs

# (model, item_id, true_price, pred_price)
PREDICTIONS = [
    ("mean_baseline", "alba_1", 100, 130),
    ("mean_baseline", "alba_2", 200, 130),
    ("net", "alba_1", 100, 130),
    ("net", "alba_2", 200, 190),
    ("net", "alba_2", 210, 190),
    ("net", "bari_9", 50, math.nan),
]
RMSE_OF_BASELINE = math.sqrt(2900)
RMSE_OF_NET = math.sqrt(1400 / 3)
DAY_1 = EPOCH + timedelta(1)
DAY_2 = EPOCH + timedelta(2)

EXPECTED = {
    evaluation.model_scores: [
        ("r", "mean_baseline", 2, 2, 2900.0, RMSE_OF_BASELINE, 2),
        ("r", "net", 4, 3, 1400 / 3, RMSE_OF_NET, 1),
    ],
    evaluation.audit_submissions: [
        ("r", "mean_baseline", 2, 1, 0, 0, 0, 0, False),
        ("r", "net", 4, 1, 1, 1, 1, 1, False),
    ],
    evaluation.model_errors_by_city: [
        (
            "r",
            "mean_baseline",
            "alba",
            2,
            -20.0,
            RMSE_OF_BASELINE,
            RMSE_OF_BASELINE,
            1.0,
        ),
        (
            "r",
            "net",
            "alba",
            3,
            0.0,
            RMSE_OF_NET,
            RMSE_OF_BASELINE,
            RMSE_OF_NET / RMSE_OF_BASELINE,
        ),
    ],
    evaluation.compare_model_pairs: [
        ("r", "mean_baseline", "net", 2, 2900.0, 650.0, 0, 1, 1)
    ],
    monitoring.epoch_losses: [
        ("r", "net", 0, "train_loss", 3, 2, 5.0, 6.8),
        *[
            ("r", "net", 2 * n, "val_loss", 1, 1, 4.0 if n < 12 else 1.0, None)
            for n in range(13)
        ],
    ],
    monitoring.early_stop_epochs: [("r", "net", 13, 20, 0, 4.0)],
    monitoring.boosting_best_rounds: [("r", "trees", 0, 5, 11, 1, 2.0, 2)],
    inventory.best_checkpoints: [("m", 3, "m/a-avg_val_loss=9.50.ckpt", 9.5)],
    inventory.plan_document_conversions: [
        (
            "b/data/content/s.jsonlines",
            kind,
            f"b/data-interim/processed/s-{kind}.csv",
            f"b/data/processed/s-{kind}.csv",
            kind == "menu",
        )
        for kind in ("menu", "store")
    ],
    quality.duplicate_item_keys: [
        ("alba", "porto", "gino", 0, 3, 2, 1, 2, DAY_1, DAY_2)
    ],
    texts.chunk_long_descriptions: [
        (item("gino", 1)["file_path"], 1, 0, "🍝" * 4096),
        (item("gino", 1)["file_path"], 1, 1, "x"),
        (item("gino", 0)["file_path"], 0, 0, ""),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    columns = ("run_id", "model", "item_id", "true_price", "pred_price")
    checkpoint_names = (
        "a-avg_val_loss=9.50",
        "b-avg_val_loss=9.5",
        "avg_val_loss=10",
        "avg_val_loss=nan",
    )
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        submissions=[dict(zip(columns, ("r", *row))) for row in PREDICTIONS],
        dataset_rows=[
            {"item_id": f"alba_{n}", "price_fractional": 100 * n, "split": "test"}
            for n in (1, 2, 3)
        ],
        training_log=[
            *[make_training_log_row("net", "train_loss", 0, 8, batch_rows=32)] * 2,
            make_training_log_row("net", "train_loss", 0, 2, batch=1, batch_rows=8),
            make_training_log_row(
                "net", "train_loss", 0, math.nan, batch=2, batch_rows=8
            ),
            *[
                make_training_log_row("net", "val_loss", 2 * n, 4 if n < 12 else 1)
                for n in range(13)
            ],
            *[
                make_training_log_row("trees", "dev_rmse", *point)
                for point in enumerate([3, 2])
            ],
            *[
                make_training_log_row("trees", "dev_rmse", *point)
                for point in enumerate([2, 2, 1], start=10)
            ],
        ],
        bucket_objects=[
            *[make_listing_row(f"m/{name}.ckpt") for name in checkpoint_names * 2],
            make_listing_row("b/data/content/s.jsonlines"),
            make_listing_row("b/data/processed/s-menu.csv"),
            make_listing_row("b/data-interim/processed/s-store.csv", size=0),
        ],
        menu_items=[
            *[item("gino", 0, description="")] * 2,
            item("gino", 0, day=2, price_fractional=150.0),
            item("gino", 1, description="🍝" * 4096 + "x"),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, small_dir, job):
    result_df = job(spark, small_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[job]],
    )
