"""Main entry point: a staged pipeline from menu files to the dataset, corpus and thumbnails."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dishworth.operators.splitting import SEED, SplitRatios
from dishworth.plans.steps import (
    run_stages,
    store_corpus,
    store_thumbnails,
    define_stages,
)
from dishworth.session import run_concurrently
from dishworth.sources.inputs import read_input
from dishworth.storage import filesystem
from dishworth.storage.workspace import resolve_output_folder


def make_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
    corpus: bool = True,
    thumbnails: bool = True,
) -> DataFrame:
    """Build the dataset, training corpus and thumbnails, reusing completed interim tables.

    An existing dataset is replaced only with `overwrite`. `config.json` records the build settings.
    """
    output_path = resolve_output_folder(spark, output_dir, "build")
    stages = define_stages(spark, data_dir, output_path, ratios, seed)
    if stages["dataset"].table.exists() and not overwrite:
        raise FileExistsError(
            f"{output_path} already has a dataset; pass overwrite to replace it"
        )
    run_stages(spark, stages, rebuild=["dataset"])

    dataset_df = stages["dataset"].table.read()
    export_jobs = []
    if corpus:
        export_jobs.append(
            partial(store_corpus, dataset_df, output_path, "train.txt", strict=False)
        )
    if thumbnails:
        image_files_df = read_input(spark, data_dir, "image_files")
        export_jobs.append(
            partial(store_thumbnails, dataset_df, image_files_df, output_path)
        )
    run_concurrently(spark, export_jobs)
    build_config = {
        "corpus": corpus,
        "thumbnails": thumbnails,
        "ratios": asdict(ratios),
        "seed": seed,
    }
    filesystem.write_json(spark, f"{output_path}/config.json", build_config)
    return dataset_df
