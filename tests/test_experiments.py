"""Test run evaluation from saved artifacts, encoder comparison and batch inference."""

import json
import math
import threading
from pathlib import Path

import numpy as np

from dishworth.imaging import pixels
from dishworth.models import catalog
from dishworth.models.runs import Run
from dishworth.operators.batches import create_local_dataframe
from dishworth.plans import evaluation, experiments, monitoring, pricing
from dishworth.plans.steps import matrix_table
from dishworth.sources.inputs import read_input
from dishworth.streaming.models import stream_training_monitor
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    is_finite,
    only,
    collect_rows,
    write_inputs,
)

FAST_TRAINING_PARAMS = {
    "network": {"max_epochs": 2, "hidden": 4},
    "trees": {"max_rounds": 1},
}


def copy_inputs(data_dir: str, target_dir, *tables: str) -> str:
    return write_inputs(
        target_dir, **{table: read_input_rows(data_dir, table) for table in tables}
    )


def index_by_model(rows) -> dict[str, dict]:
    return {row["model"]: row for row in collect_rows(rows)}


def test_run_is_evaluated_and_monitored_from_saved_artifacts(spark, sample_dir, output):
    summary = index_by_model(
        experiments.train_and_evaluate_run(spark, sample_dir, output)
    )
    baseline, head, trees = (
        summary[m] for m in ("mean_baseline", "concat_head", "boosted_trees")
    )
    assert (baseline["epochs"], baseline["best_loss"], baseline["run_rank"]) == (
        None,
        None,
        3,
    )
    assert head["epochs"] == min(40, head["best_epoch"] + 11)
    assert trees["epochs"] == min(100, trees["best_epoch"] + 6)
    assert max(head["rmse"], trees["rmse"]) <= 0.75 * baseline["rmse"]

    copy_inputs(sample_dir, output, "dataset_rows")
    for job, fields in (
        (evaluation.model_scores, ("model", "row_count", "rmse", "run_rank")),
        (evaluation.audit_submissions, ("model", "missing_items", "wrong_labels")),
    ):
        assert_same_rows(
            only(job(spark, output), *fields), only(summary.values(), *fields)
        )
    assert head["wrong_labels"] == 0
    fields = ("model", "epochs", "best_epoch", "best_loss")
    for job in (monitoring.early_stop_epochs, stream_training_monitor):
        assert_same_rows(only(job(spark, output), *fields), only([head], *fields))
    boosting = monitoring.boosting_best_rounds(spark, output).first()
    assert (boosting.best_round, boosting.best_score) == (
        trees["best_epoch"],
        trees["best_loss"],
    )


def test_run_trains_models_concurrently(spark, odd_dir, monkeypatch):
    start_barrier = threading.Barrier(2, timeout=30)

    def fit_baseline_after_barrier(*args):
        start_barrier.wait()
        return catalog.mean_baseline(*args)

    monkeypatch.setattr(
        catalog, "MODELS", dict.fromkeys("ab", fit_baseline_after_barrier)
    )
    summary = index_by_model(
        experiments.train_and_evaluate_run(spark, odd_dir, models=["a", "b"])
    )
    assert summary["a"]["row_count"] == summary["b"]["row_count"] > 0


def test_predictions_round_trip_through_csv_without_duplicates(spark, output):
    ids = ["", " a ", 'b,"c"', "d\r\ne\rf\ng", "\\", "#", "null", "🍝"]
    prices = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300, -0.0, 850.0]
    rows = [(*row, 0.5) for row in zip(ids, prices, reversed(prices))]
    schema = "item_id string, true_price double, pred_price double, txt_weight double"
    run = Run.start(spark, output, "2023-01-20T08:14:05+00:00 100%")
    run.submit("m", create_local_dataframe(spark, rows[:2], schema))
    stored = collect_rows(
        run.submit("m", create_local_dataframe(spark, rows, schema)).drop("txt_weight")
    )
    submission_key = {"run_id": "2023-01-20T08:14:05+00:00 100%", "model": "m"}
    assert_same_rows(
        read_input(spark, output, "submissions"),
        [submission_key | row for row in stored],
    )


def test_compares_encoder_sets_and_reuses_feature_matrices(
    spark, odd_dir, tmp_path, output
):
    encoder_sets = {"usual": ["text", "picture"], "plain": ["text", "plain"]}
    options = {
        "encoder_sets": encoder_sets,
        "projection": 5,
        "config": FAST_TRAINING_PARAMS,
        "load_matrices": True,
    }
    first_run = collect_rows(
        experiments.compare_encoder_sets(spark, odd_dir, output, "one", **options)
    )
    assert len(first_run) == 6 and all(is_finite(row["test_rmse"]) for row in first_run)
    expected = {
        "feature_count": 6,
        "train_rows": 3,
        "test_rows": 2,
        "baseline_rmse": 350,
    }
    assert only(first_run, *expected, "dev_rmse") == [expected | {"dev_rmse": None}] * 6
    assert len(list(Path(output, "submissions/one").iterdir())) == 6
    metadata = json.loads(
        Path(output, "models/plain-gated_head/one/encoders.json").read_text()
    )
    assert metadata["encoders"] == encoder_sets["plain"]

    encoders_only_dir = copy_inputs(odd_dir, tmp_path / "encoders", "encoder_files")
    second_run = experiments.compare_encoder_sets(
        spark, encoders_only_dir, output, "two", **options
    )
    assert_same_rows(second_run, first_run, 1e-5)


def test_encoder_sets_share_image_decoding_but_not_embeddings(
    spark, odd_dir, tmp_path, monkeypatch
):
    decode_counter = spark.sparkContext.accumulator(0)
    decode = pixels.open_picture
    monkeypatch.setitem(
        pixels.DECODERS, "builtin", lambda data: decode_counter.add(1) or decode(data)
    )

    def encode(**encoder_sets: list[str]) -> tuple[int, list[dict]]:
        output = str(tmp_path / "-".join(encoder_sets))
        initial_count = decode_counter.value
        experiments.compare_encoder_sets(
            spark, odd_dir, output, encoder_sets=encoder_sets, models=()
        )
        matrix_df = matrix_table(spark, output, "feature_matrices-plain").read()
        return decode_counter.value - initial_count, collect_rows(matrix_df)

    single_set_decodes, single_set_rows = encode(plain=["text", "plain"])
    multi_set_decodes, multi_set_rows = encode(
        usual=["text", "picture"], plain=["text", "plain"]
    )
    assert multi_set_decodes == single_set_decodes > 0
    assert_same_rows(multi_set_rows, single_set_rows)


def test_saved_model_predicts_prices_for_new_dishes(
    spark, large_sample_dir, tmp_path, output
):
    predictions = collect_rows(pricing.price_new_crawl(spark, large_sample_dir, output))
    dishes = {
        (r["file_path"], r["menu_row"]): r
        for r in brute_force.read_csv_records(large_sample_dir)
    }
    for row in predictions:
        prefix = (
            row["file_path"].replace("/processed/", "/images/").removesuffix("menu.csv")
        )
        assert (
            int(row["img_path"].removeprefix(prefix).partition(".")[0])
            == row["menu_row"]
        )
        assert (
            row["listed_price"]
            == dishes[row["file_path"], row["menu_row"]]["price_fractional"]
        )
    report = json.loads(Path(output, "reports/priced_dishes.json").read_text())
    dishes_with_images = {(row["file_path"], row["menu_row"]) for row in predictions}
    assert report["dishes_without_picture"] == len(dishes) - len(dishes_with_images)

    pairs = [(row["listed_price"], row["pred_price"]) for row in predictions]
    listed, predicted = np.array([pair for pair in pairs if is_finite(pair[0])]).T
    assert np.median(abs(listed - predicted)) <= 0.6 * np.median(
        abs(listed - np.median(listed))
    )

    required_tables = ("csv_files", "image_files", "encoder_files")
    inference_dir = copy_inputs(large_sample_dir, tmp_path / "crawl", *required_tables)
    rescored_df = pricing.price_new_crawl(
        spark, inference_dir, model_dir=report["model_dir"]
    )
    assert_same_rows(rescored_df, predictions, 1e-4)
