"""Scoring of submissions: rows of `run_id`, `model`, `item_id`, `true_price` and `pred_price`."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    row_number,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from dishworth.functions.numbers import is_finite, squared_error
from dishworth.operators.splitting import TEST, in_split

SUBMISSION_KEY = ("run_id", "model")
BASELINE_MODEL = "mean_baseline"

_PAIRWISE_STATS_SCHEMA = """
    run_id string, model_a string, model_b string, shared_items bigint,
    errors_a double, errors_b double, wins_a bigint, wins_b bigint
"""


def is_scored() -> Column:
    return is_finite("true_price") & is_finite("pred_price")


def mean_squared_error() -> Column:
    """Return the MSE aggregate over rows where both the true and predicted prices are finite."""
    return avg(when(is_scored(), squared_error()))


def rank_models(submissions: DataFrame) -> DataFrame:
    """Score submissions and rank them within each run by RMSE to three decimals, then by model."""
    scores = submissions.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("row_count"),
        count_if(is_scored()).alias("scored_rows"),
        mean_squared_error().alias("mse"),
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.round("rmse", 3).asc_nulls_last(), "model"
    )
    rank = when(col("rmse").isNotNull(), row_number().over(rank_window))
    return scores.withColumn("rmse", sqrt("mse")).withColumn("run_rank", rank)


def compute_errors_by_city(
    submissions: DataFrame, baseline: str = BASELINE_MODEL
) -> DataFrame:
    """Compute each submission's bias, RMSE and RMSE ratio to its run's baseline, per city."""
    city = substring_index("item_id", "_", 1).alias("city")
    errors = (
        submissions.where(is_scored())
        .groupBy(*SUBMISSION_KEY, city)
        .agg(
            count("*").alias("scored_rows"),
            avg(col("pred_price") - col("true_price")).alias("bias"),
            sqrt(avg(squared_error())).alias("rmse"),
        )
    )
    baseline_rmse = F.max(when(col("model") == baseline, col("rmse")))
    city_window = Window.partitionBy("run_id", "city")
    errors = errors.withColumn("baseline_rmse", baseline_rmse.over(city_window))
    return errors.withColumn("rmse_ratio", try_divide("rmse", "baseline_rmse"))


def count_test_items(dataset: DataFrame) -> Column:
    return dataset.where(in_split(TEST)).select(count_distinct("item_id")).scalar()


def audit(submissions: DataFrame, dataset: DataFrame) -> DataFrame:
    """Validate each submission against the dataset's test split and count the discrepancies.

    Both sides are aggregated before joining, so duplicate rows cannot cause join fan-out.
    """
    test_df = dataset.where(in_split(TEST))
    # Wrap the price in a struct for a null-safe join: null equals null and NaN equals NaN.
    label = struct(col("price_fractional").alias("price")).alias("label")
    label_counts = test_df.groupBy("item_id", label).agg(count("*").alias("label_rows"))
    item_counts = label_counts.groupBy("item_id").agg(
        F.sum("label_rows").alias("test_rows")
    )

    submitted_label = struct(col("true_price").alias("price")).alias("label")
    per_label = submissions.groupBy(*SUBMISSION_KEY, "item_id", submitted_label).agg(
        count("*").alias("rows"), count_if(~is_finite("pred_price")).alias("bad")
    )
    submitted_rows = col("rows")
    test_rows = col("test_rows")
    per_item = (
        per_label.join(label_counts, ["item_id", "label"], "left")
        .groupBy(*SUBMISSION_KEY, "item_id")
        .agg(
            F.sum(submitted_rows).alias("rows"),
            F.sum("bad").alias("bad"),
            _sum_where(col("label_rows").isNull(), submitted_rows).alias("mislabelled"),
        )
        .join(item_counts, "item_id", "left")
    )
    is_test = test_rows.isNotNull()
    per_submission = per_item.groupBy(*SUBMISSION_KEY).agg(
        F.sum(submitted_rows).alias("row_count"),
        count_if(is_test).alias("found_items"),
        _sum_where(~is_test, submitted_rows).alias("foreign_rows"),
        _sum_where(submitted_rows > test_rows, submitted_rows - test_rows).alias(
            "surplus_rows"
        ),
        _sum_where(is_test, col("mislabelled")).alias("wrong_labels"),
        F.sum("bad").alias("bad_predictions"),
    )
    num_test_items = count_test_items(dataset)
    checks = [
        "missing_items",
        "foreign_rows",
        "surplus_rows",
        "wrong_labels",
        "bad_predictions",
    ]
    return per_submission.withColumn(
        "missing_items", num_test_items - col("found_items")
    ).select(
        *SUBMISSION_KEY, "row_count", *checks, (greatest(*checks) == 0).alias("passed")
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def head_to_head(submissions: DataFrame) -> DataFrame:
    """Compare each pair of models in a run on the items that both predicted.

    Errors are collected per item, one per model, and each task aggregates an item-by-model matrix
    into partial pairwise statistics. This avoids generating a row per item and model pair.
    """
    errors = (
        submissions.where(is_scored())
        .groupBy("run_id", "item_id", "model")
        .agg(F.max(squared_error()).alias("error"))
        .groupBy("run_id", "item_id")
        .agg(collect_list(struct("model", "error")).alias("errors"))
    )
    partial_stats = (
        errors.select("run_id", "errors")
        .sortWithinPartitions("run_id")
        .mapInArrow(_aggregate_pairwise_batches, _PAIRWISE_STATS_SCHEMA)
    )
    shared_count = F.sum("shared_items")
    return partial_stats.groupBy("run_id", "model_a", "model_b").agg(
        shared_count.alias("shared_items"),
        (F.sum("errors_a") / shared_count).alias("mse_a"),
        (F.sum("errors_b") / shared_count).alias("mse_b"),
        F.sum("wins_a").alias("wins_a"),
        F.sum("wins_b").alias("wins_b"),
        (shared_count - F.sum("wins_a") - F.sum("wins_b")).alias("ties"),
    )


def _aggregate_pairwise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["errors"].flatten()
        item_indices = batch["errors"].value_parent_indices()
        errors_pdf = pd.DataFrame(
            {
                "run_id": batch["run_id"].take(item_indices).to_pandas(),
                "item": item_indices.to_numpy(),
                "model": entries.field("model").to_pandas(),
                "error": entries.field("error").to_numpy(),
            }
        )
        for run_id, run_pdf in errors_pdf.groupby("run_id", sort=False):
            yield _aggregate_pairwise_run(run_id, run_pdf)


def _aggregate_pairwise_run(run_id: str, errors_pdf: pd.DataFrame) -> pa.RecordBatch:
    item_indices, items = pd.factorize(errors_pdf["item"])
    model_indices, models = pd.factorize(errors_pdf["model"], sort=True)
    errors = np.full((len(items), len(models)), np.nan)
    errors[item_indices, model_indices] = errors_pdf["error"]
    has_prediction = ~np.isnan(errors)
    shared_counts = has_prediction.T.astype(np.int64) @ has_prediction
    # error_sums[b, a] sums a's errors on b's items; loss_counts[b, a] counts items where a beats b.
    error_sums = np.array(
        [np.nansum(errors[has_item], axis=0) for has_item in has_prediction.T]
    )
    loss_counts = np.array(
        [(errors < model_errors[:, None]).sum(axis=0) for model_errors in errors.T]
    )
    a, b = np.nonzero(np.triu(shared_counts, 1))
    return pa.record_batch(
        {
            "run_id": pa.array([run_id] * len(a), pa.string()),
            "model_a": pa.array(models[a], pa.string()),
            "model_b": pa.array(models[b], pa.string()),
            "shared_items": shared_counts[a, b],
            "errors_a": error_sums[b, a],
            "errors_b": error_sums[a, b],
            "wins_a": loss_counts[b, a],
            "wins_b": loss_counts[a, b],
        }
    )
