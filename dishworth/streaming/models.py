"""Streaming jobs that monitor training runs and predict prices for newly encoded items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from dishworth.models import serving
from dishworth.operators import losses
from dishworth.operators.losses import TRAINING_KEY, TRIAL_KEY
from dishworth.operators.skew import skew_join
from dishworth.plans.steps import load_price_network
from dishworth.sources.inputs import stream_input
from dishworth.storage.tables import KeyedTable, StoredTable, quarantine
from dishworth.storage.workspace import resolve_output_folder, scratch
from dishworth.streaming.runner import process_available_batches, deduplicate_stream

RUN_BUCKETS = 256


def stream_training_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    patience: int = 10,
) -> DataFrame:
    """Track each training run's latest and best validation loss as its batch losses arrive.

    Late data can change the best epoch, so per-epoch losses are also persisted and used to
    recompute the status of each run affected by a micro-batch. They are hash-partitioned by run ID
    into RUN_BUCKETS partitions, and only the partitions of runs that are still logging are read.
    """
    output_path = resolve_output_folder(spark, output_dir, "training-monitor")
    epoch_key = ("bucket", *TRAINING_KEY, "epoch")
    epochs_table = KeyedTable(
        spark, f"{output_path}/validation_curves", ["bucket"], key=epoch_key
    )
    status_table = KeyedTable(spark, f"{output_path}/training_status", key=TRAINING_KEY)
    bucket = pmod(xxhash64("run_id"), lit(RUN_BUCKETS)).cast("string")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            batch_df = materialize(batch_df.withColumn("bucket", bucket))
            buckets = [
                row.bucket for row in batch_df.select("bucket").distinct().collect()
            ]
            stored_epochs = (
                epochs_table.upsert(batch_df, batch_id)
                .read()
                .filter(col("bucket").isin(buckets))
            )
            updated_keys = batch_df.select(*TRAINING_KEY).distinct()
            curves = skew_join(stored_epochs, updated_keys, TRAINING_KEY, "semi")
            status_table.upsert(losses.training_status(curves, patience), batch_id)

    log_stream = stream_input(spark, data_dir, "training_log", files_per_batch)
    finite_losses = losses.filter_finite_losses(log_stream, losses.VALIDATION_LOSS)
    epoch_losses = losses.average_loss_per_epoch(
        deduplicate_stream(finite_losses, [*TRIAL_KEY, "epoch", "batch"])
    )
    process_available_batches(
        epoch_losses,
        f"{output_path}/checkpoints/training_status",
        write_batch,
        "update",
    )
    return status_table.read()


def stream_price_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict prices for newly encoded items.

    Uses the saved network, or trains one and saves it to `model_dir`.
    """
    output_path = resolve_output_folder(spark, output_dir, "price-scoring")
    network = load_price_network(spark, data_dir, model_dir)
    prices_table = StoredTable(spark, f"{output_path}/streamed_prices")
    quarantine_table = quarantine(spark, output_path, "streamed_encodings")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_df.filter(~serving.has_compatible_encoding(network)), batch_id
        )
        predictions = serving.predict_prices(batch_df, network)
        prices_table.append(
            predictions.select("item_id", "encoded_at", "pred_price"), batch_id
        )

    encodings = stream_input(spark, data_dir, "item_encodings", files_per_batch)
    process_available_batches(
        encodings, f"{output_path}/checkpoints/streamed_prices", write_batch
    )
    return prices_table.read()
