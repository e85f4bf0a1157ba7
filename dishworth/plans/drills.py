"""Recovery drills that inject faults into real jobs running on real inputs.

Run them on a new cluster or storage backend to verify recovery from an interrupted build, an
interrupted training run and a failing model.
"""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from dishworth.models import features
from dishworth.models.network import Architecture, Network
from dishworth.models.settings import Configuration
from dishworth.models.trainer import TrainingSettings, train_network
from dishworth.operators.batches import create_local_dataframe
from dishworth.plans.steps import (
    encoding_widths,
    run_stages,
    define_stages,
    load_model_inputs,
)
from dishworth.plans.training import train_models
from dishworth.session import run_concurrently
from dishworth.sources import csv_files
from dishworth.sources.inputs import read_input
from dishworth.storage.tables import publish_version
from dishworth.storage.workspace import resolve_output_folder


class SimulatedCrash(Exception):
    """Raised by a drill to abort an attempt at the fault injection point."""


def resume_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interrupt a dataset build during the items write, restart it, and report each stage's action."""
    output_path = resolve_output_folder(spark, output_dir, "build-drill")
    stages = define_stages(spark, data_dir, output_path)
    items_table = stages["items"].table

    def write_first_partition_and_crash(path: str) -> None:
        files_df = read_input(spark, data_dir, "csv_files")
        valid_df = csv_files.filter_valid_records(
            csv_files.parse_records(files_df, csv_files.MENU_CSV_SPEC)
        )
        first_partition_df = valid_df.filter(spark_partition_id() == 0).drop(
            "modified_at"
        )
        first_partition_df.write.partitionBy(*items_table.partition_by).parquet(path)
        raise SimulatedCrash

    failing_stage = replace(
        stages["items"],
        build=lambda: publish_version(
            spark, items_table.path, write_first_partition_and_crash
        ),
    )
    with suppress(SimulatedCrash):
        run_stages(spark, stages | {"items": failing_stage})

    stages = define_stages(spark, data_dir, output_path)
    actions = run_stages(spark, stages)
    row_counts = run_concurrently(
        spark, [stages[name].table.read().count for name in actions]
    )
    stage_results = list(zip(actions, actions.values(), row_counts))
    return create_local_dataframe(
        spark, stage_results, "stage string, action string, row_count bigint"
    )


def resume_head_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 10,
    stop_after: int = 7,
) -> DataFrame:
    """Interrupt network training, resume from the last checkpoint, and return per-epoch metrics."""
    model_dir = (
        f"{resolve_output_folder(spark, output_dir, 'training-drill')}/concat_head"
    )
    settings = TrainingSettings(max_epochs=epochs, patience=epochs, backup_every=5)
    examples_df = features.to_examples(
        load_model_inputs(spark, data_dir), features.concat_text_picture_vectors()
    )
    initial_network = Network.initial(
        Architecture(*encoding_widths(spark, data_dir)), settings.seed
    )

    train_network(
        examples_df,
        initial_network,
        model_dir,
        settings,
        lambda state: state.epoch == stop_after,
    )
    history = train_network(examples_df, initial_network, model_dir, settings).history
    epoch_metrics = [
        (e["epoch"], e["attempt"], e["train_mse"], e["dev_mse"]) for e in history
    ]
    return create_local_dataframe(
        spark, epoch_metrics, "epoch int, attempt int, train_mse double, dev_mse double"
    )


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Configuration = None,
) -> DataFrame:
    """Train the standard models plus an unknown one, whose failure must not affect the others."""
    models = (
        "mean_baseline",
        "concat_head",
        "unknown_model",
        "gated_head",
        "boosted_trees",
    )
    return train_models(spark, data_dir, output_dir, models=models, config=config)
