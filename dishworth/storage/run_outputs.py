"""Read and write the submissions and loss logs in a training run's output folder."""

import io
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    element_at,
    lit,
    regexp_replace,
    split,
    url_decode,
)

from dishworth.operators.batches import create_arrow_table
from dishworth.storage import filesystem
from dishworth.storage.exports import CSV_OPTIONS, export_csv
from dishworth.storage.tables import read_latest_commit

_PREDICTION_SCHEMA = "item_id string, true_price double, pred_price double"


def write_submission(
    predictions_df: DataFrame, output_dir: str, run_folder: str, model: str
) -> None:
    export_csv(predictions_df, f"{output_dir}/submissions/{run_folder}/{model}.csv")


def read_submissions(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Read all runs' committed CSV submissions with `run_id` and `model`, or None if none exist."""
    root, folders = f"{output_dir}/submissions", []
    for run in filesystem.list_entries(spark, root):
        for name in filesystem.list_entries(spark, f"{root}/{run}"):
            commit = read_latest_commit(spark, f"{root}/{run}/{name}") or {
                "folders": []
            }
            folders += [
                f"{root}/{run}/{name}/{version}" for version in commit["folders"]
            ]
    if not folders:
        return None
    reader = spark.read.options(
        header="true", multiLine="true", lineSep="\n", **CSV_OPTIONS
    )
    segments = split(url_decode("_metadata.file_path"), "/")
    return reader.csv(folders, _PREDICTION_SCHEMA).select(
        url_decode(element_at(segments, -4)).alias("run_id"),
        regexp_replace(element_at(segments, -3), r"\.csv\z", "").alias("model"),
        coalesce("item_id", lit("")).alias("item_id"),
        "true_price",
        "pred_price",
    )


def get_training_log_folder(output_dir: str) -> str:
    return f"{output_dir}/training_log"


def read_losses(spark: SparkSession, output_dir: str, schema: str) -> DataFrame | None:
    folder = get_training_log_folder(output_dir)
    return (
        spark.read.schema(schema).parquet(folder)
        if filesystem.exists(spark, folder)
        else None
    )


def write_losses(
    spark: SparkSession, output_dir: str, name: str, rows: Sequence[tuple], schema: str
) -> None:
    """Append a few rows to the log as a separate Parquet file, immediately visible to streams."""
    buffer = io.BytesIO()
    pq.write_table(create_arrow_table(rows, schema), buffer)
    filesystem.write_bytes(
        spark,
        f"{get_training_log_folder(output_dir)}/run-{name}.parquet",
        buffer.getvalue(),
    )
