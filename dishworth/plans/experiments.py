"""End-to-end experiments: train several models under one run ID and evaluate the stored outputs."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, sqrt, zeroifnull

from dishworth.models import catalog, features
from dishworth.models.baseline import evaluate_baseline
from dishworth.models.runs import Run
from dishworth.models.settings import Configuration, load_settings
from dishworth.models.vector_cache import (
    ENCODER_SETS,
    EncoderPair,
    encode_rows_with_images,
    get_encoder_metadata,
)
from dishworth.operators import losses, scoring
from dishworth.operators.batches import create_local_dataframe
from dishworth.operators.splitting import TEST, TRAIN
from dishworth.plans.steps import matrix_table
from dishworth.plans.training import train_models
from dishworth.session import run_concurrently
from dishworth.sources.inputs import read_input
from dishworth.storage.exports import read_report, write_report

MAX_CONCURRENT_FITS = 6

_COMPARISON_SCHEMA = """
    encoder_set string, model string, feature_count int, train_rows bigint, test_rows bigint,
    baseline_rmse double, dev_rmse double, test_rmse double
"""


def train_and_evaluate_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    models: Sequence[str] = ("mean_baseline", "concat_head", "boosted_trees"),
    config: Configuration = None,
) -> DataFrame:
    """Train a run's models, then score, audit and summarize them from the run's stored outputs.

    A model with no stored predictions has a zero row count, a null rank and all test items missing.
    """
    run = Run.start(spark, output_dir, run_id)
    # Train concurrently so network epochs use the cores left idle between short boosting jobs.
    training_results = train_models(
        spark,
        data_dir,
        run.output,
        unquote(run.run_id),
        models,
        config,
        at_once=MAX_CONCURRENT_FITS,
    )
    submissions = run.submissions()
    dataset = read_input(spark, data_dir, "dataset_rows")
    audit = scoring.audit(submissions, dataset).select(
        "model", "missing_items", "wrong_labels"
    )
    return (
        training_results.select("model")
        .join(scoring.rank_models(submissions), "model", "left")
        .join(audit, "model", "left")
        .join(losses.find_best_epochs(run.losses()), "model", "left")
        .select(
            "model",
            zeroifnull("row_count").alias("row_count"),
            coalesce("missing_items", scoring.count_test_items(dataset)).alias(
                "missing_items"
            ),
            zeroifnull("wrong_labels").alias("wrong_labels"),
            *("rmse", "run_rank", "epochs", "best_epoch", "best_loss"),
        )
    )


def compare_encoder_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    encoder_sets: Mapping[str, Sequence[str]] = ENCODER_SETS,
    models: Sequence[str] = ("concat_head", "gated_head", "boosted_trees"),
    projection: int | None = 512,
    load_matrices: bool = False,
    config: Configuration = None,
) -> DataFrame:
    """Encode raw text and images with each frozen encoder set, then fit and compare the models.

    Only rows with a price and a readable image are used. Each set's feature matrices are stored
    and shared by all models; `load_matrices` reuses those from an earlier run. The heads first
    project each vector to `projection` dimensions. Each model is saved as `SET-MODEL`.
    """
    if unknown_models := [model for model in models if model not in catalog.MODELS]:
        raise ValueError(
            f"there are no models {unknown_models}; use {list(catalog.MODELS)}"
        )
    run = Run.start(spark, output_dir, run_id)
    settings = replace(load_settings(spark, config), projection=projection)
    encoder_files = read_input(spark, data_dir, "encoder_files")
    encoder_pairs = {
        set_name: EncoderPair.load(encoder_files, names)
        for set_name, names in encoder_sets.items()
    }
    matrices = _load_or_build_matrices(
        spark, data_dir, run.output, encoder_pairs, load_matrices
    )

    def build_fit_tasks(set_name: str) -> list[Callable[[], tuple]]:
        pair = encoder_pairs[set_name]
        matrix = matrices[set_name]
        split_stats = {
            row.split: row for row in evaluate_baseline(matrix, "label").collect()
        }
        row_counts = [
            split_stats[split].row_count if split in split_stats else 0
            for split in (TRAIN, TEST)
        ]
        set_stats = (
            pair.widths.total,
            *row_counts,
            split_stats[TEST].rmse if TEST in split_stats else None,
        )

        def fit(model: str) -> tuple:
            if TRAIN not in split_stats:
                return set_name, model, *set_stats, None, None
            name = f"{set_name}-{model}"
            examples = features.with_vectors(matrix, pair.widths)
            run.save_encoders(name, get_encoder_metadata(*pair))
            model_settings = replace(settings, widths=pair.widths)
            predictions = catalog.MODELS[model](examples, run, name, model_settings)
            test_rmse = run.submit(name, predictions).agg(
                sqrt(scoring.mean_squared_error())
            )
            return (
                set_name,
                model,
                *set_stats,
                _get_dev_rmse(run.reported(name)),
                test_rmse.first()[0],
            )

        return [partial(fit, model) for model in models]

    fit_tasks = [
        task for set_name in encoder_pairs for task in build_fit_tasks(set_name)
    ]
    return create_local_dataframe(
        spark,
        run_concurrently(spark, fit_tasks, MAX_CONCURRENT_FITS),
        _COMPARISON_SCHEMA,
    )


def _load_or_build_matrices(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encoder_pairs: Mapping[str, EncoderPair],
    reuse: bool,
) -> dict[str, DataFrame]:
    """Return each set's feature matrices. Stored ones are reused only if their encoders match."""
    pairs_by_table = {
        f"feature_matrices-{set_name}": pair for set_name, pair in encoder_pairs.items()
    }
    get_table = partial(matrix_table, spark, output)

    def is_reusable(name: str) -> bool:
        metadata = get_encoder_metadata(*pairs_by_table[name])
        return get_table(name).exists() and read_report(spark, output, name) == metadata

    pending_pairs = {
        name: pair
        for name, pair in pairs_by_table.items()
        if not (reuse and is_reusable(name))
    }
    # Encode the sets sequentially because they may share an encoder and its cache. An image
    # decoded for one set is also encoded for the remaining sets.
    image_encoders = [pair.picture for pair in pending_pairs.values()]
    for next_index, (name, pair) in enumerate(pending_pairs.items(), 1):
        priced_df = features.priced_rows(read_input(spark, data_dir, "dataset_rows"))
        image_files = read_input(spark, data_dir, "image_files")
        encoded_df = encode_rows_with_images(
            priced_df, image_files, pair, output, also_for=image_encoders[next_index:]
        )
        get_table(name).write(
            features.to_examples(encoded_df, features.concat_picture_text_vectors()),
            rebalance=False,
        )
        write_report(spark, output, name, get_encoder_metadata(*pair))
    return {
        set_name: get_table(name).read()
        for set_name, name in zip(encoder_pairs, pairs_by_table)
    }


def _get_dev_rmse(report: dict) -> float | None:
    mse = report.get("dev_mse")
    return report.get("dev_rmse") if mse is None else math.sqrt(mse)
