"""Training log analysis: epoch losses, running best losses and early stopping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, least, struct, when

from dishworth.functions.numbers import finite_or_null, is_finite
from dishworth.operators import series

TRAINING_KEY = ("run_id", "model")
TRIAL_KEY = (*TRAINING_KEY, "trial")
MEASUREMENT_KEY = (*TRIAL_KEY, "epoch", "batch", "metric")

TRAIN_LOSS = "train_loss"
VALIDATION_LOSS = "val_loss"
DEV_RMSE = "dev_rmse"


def filter_finite_losses(log: DataFrame, metric: str) -> DataFrame:
    """Return the finite measurements of `metric`, without removing duplicates."""
    measurements = log.filter((col("metric") == metric) & is_finite("loss"))
    return measurements.select(*TRIAL_KEY, "epoch", "batch", "loss")


def compute_epoch_losses(log: DataFrame) -> DataFrame:
    """Compute train and validation loss per epoch, as a batch mean and a row-weighted mean."""
    batches = log.filter(col("metric").isin(TRAIN_LOSS, VALIDATION_LOSS))
    batches = batches.select(*MEASUREMENT_KEY, "loss", "batch_rows").distinct()
    loss = finite_or_null("loss")
    weight = when(loss.isNotNull() & (col("batch_rows") > 0), col("batch_rows"))
    return batches.groupBy(*TRAINING_KEY, "epoch", "metric").agg(
        count("*").alias("batches"),
        count(loss).alias("finite_batches"),
        avg(loss).alias("batch_mean"),
        (F.sum(loss * weight) / F.sum(weight)).alias("row_mean"),
    )


def compute_validation_curve(log: DataFrame) -> DataFrame:
    """Compute the mean `val_loss` per training run and epoch from finite measurements only."""
    return average_loss_per_epoch(filter_finite_losses(log, VALIDATION_LOSS).distinct())


def average_loss_per_epoch(losses: DataFrame) -> DataFrame:
    return losses.groupBy(*TRAINING_KEY, "epoch").agg(avg("loss").alias("val_loss"))


def find_best_epochs(log: DataFrame) -> DataFrame:
    """Return each training run's logged epoch or round count and earliest best epoch by dev loss.

    For a hyperparameter search, the trial with the lowest loss is used.
    """
    losses = (
        filter_finite_losses(log, VALIDATION_LOSS)
        .union(filter_finite_losses(log, DEV_RMSE))
        .distinct()
    )
    curves = losses.groupBy(*TRIAL_KEY, "epoch").agg(avg("loss").alias("loss"))
    trials = curves.groupBy(*TRIAL_KEY).agg(
        F.min(struct("loss", "trial", "epoch")).alias("best"),
        count("*").alias("epochs"),
    )
    best_trial = F.min(struct("best", "epochs"))
    return trials.groupBy(*TRAINING_KEY).agg(
        best_trial["epochs"].alias("epochs"),
        best_trial["best"]["epoch"].alias("best_epoch"),
        best_trial["best"]["loss"].alias("best_loss"),
    )


def with_running_best(curve: DataFrame) -> DataFrame:
    """Compare each epoch's loss with the previous best. A tie does not count as an improvement."""
    loss = col("val_loss")
    best = col("previous_best")
    curve = series.with_running_aggregates(
        curve, TRAINING_KEY, "epoch", {"previous_best": series.running_min(loss)}
    )
    return curve.withColumns(
        {
            "improved": best.isNull() | (loss < best),
            "improvement": when(loss < best, best - loss),
            "best_loss": least(loss, best),
        }
    )


def find_early_stops(curve: DataFrame, patience: int) -> DataFrame:
    """Find each training run's early-stopping and best epochs; `patience` counts logged epochs."""
    stops = _find_stopping_epochs(
        _with_epoch_index(curve), TRAINING_KEY, col("val_loss"), patience
    )
    return stops.toDF(*TRAINING_KEY, "epochs", "stop_epoch", "best_epoch", "best_loss")


def find_boosting_stops(log: DataFrame, patience: int) -> DataFrame:
    """Find each boosting trial's early-stopping round, best round and number of trees to keep."""
    scores = (
        filter_finite_losses(log, DEV_RMSE)
        .filter(col("batch") == 0)
        .drop("batch")
        .distinct()
    )
    stops = _find_stopping_epochs(
        scores.withColumn("clock", col("epoch")), TRIAL_KEY, col("loss"), patience
    )
    stops = stops.toDF(*TRIAL_KEY, "rounds", "stop_round", "best_round", "best_score")
    return stops.withColumn("trees_kept", col("best_round") + 1)


def _find_stopping_epochs(
    curve: DataFrame, key: Sequence[str], loss: Column, patience: int
) -> DataFrame:
    """Return each series' length, stopping epoch, and best epoch and loss up to that point.

    `patience` is measured in units of the `clock` column.
    """
    if patience < 1:
        raise ValueError(f"patience must be at least 1, not {patience}")
    point = struct(
        loss.alias("loss"), "epoch", col("clock").cast("bigint").alias("clock")
    )
    curve = series.with_running_aggregates(
        curve, key, "epoch", {"best": series.running_min(point)}
    )
    should_stop = (loss >= col("best.loss")) & (
        col("clock") - col("best.clock") >= patience
    )
    summary = curve.groupBy(*key).agg(
        count("*").alias("length"),
        F.min(when(should_stop, struct("epoch", "best"))).alias("stop"),
        F.min(point).alias("overall"),
    )
    best = coalesce("stop.best", "overall")
    return summary.select(*key, "length", "stop.epoch", best["epoch"], best["loss"])


def training_status(curve: DataFrame, patience: int) -> DataFrame:
    """Return each training run's last and best epochs, and whether it has stalled."""
    curve = _with_epoch_index(curve)
    summary = curve.groupBy(*TRAINING_KEY).agg(
        count("*").alias("epochs"),
        F.max(struct("epoch", "val_loss")).alias("last"),
        F.min(struct("val_loss", "epoch", "clock")).alias("best"),
    )
    epochs_since_best = col("epochs") - 1 - col("best.clock")
    return summary.select(
        *TRAINING_KEY,
        "epochs",
        col("last.epoch").alias("last_epoch"),
        col("last.val_loss").alias("last_loss"),
        col("best.epoch").alias("best_epoch"),
        col("best.val_loss").alias("best_loss"),
        epochs_since_best.alias("epochs_since_best"),
        (epochs_since_best >= patience).alias("stalled"),
    )


def _with_epoch_index(curve: DataFrame) -> DataFrame:
    """Add `clock`, a consecutive index of each training run's logged epochs that ignores gaps."""
    return series.with_running_aggregates(
        curve, TRAINING_KEY, "epoch", {"clock": series.row_count()}
    )
