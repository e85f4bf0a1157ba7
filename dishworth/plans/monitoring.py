"""Analyze logs from network training and boosted tree grid searches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from dishworth.models.grid import ParameterGrid
from dishworth.operators import losses
from dishworth.operators.losses import TRAINING_KEY, TRIAL_KEY
from dishworth.sources.inputs import read_input
from dishworth.storage.workspace import materialize

EARLY_STOPPING_PATIENCE = 10
# Trial numbers in the grid search logs index into these 450 hyperparameter combinations.
FULL_PARAM_GRID = {
    "colsample": [0.5, 0.6, 0.7, 0.8, 0.9, 1.0],
    "eta": [0.01, 0.05, 0.1, 0.2, 0.3],
    "max_depth": [4, 5, 6, 7, 8],
    "subsample": [0.8, 0.9, 1.0],
}


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch losses per epoch into an unweighted mean and a row-weighted mean."""
    return losses.compute_epoch_losses(read_input(spark, data_dir, "training_log"))


def running_best_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training run's running best validation loss and its improvement per epoch."""
    return losses.with_running_best(
        losses.compute_validation_curve(read_input(spark, data_dir, "training_log"))
    )


def early_stop_epochs(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find the early stopping epoch and the best epoch up to it for each network training run."""
    curve = losses.compute_validation_curve(read_input(spark, data_dir, "training_log"))
    return losses.find_early_stops(materialize(curve), patience)


def boosting_best_rounds(
    spark: SparkSession, data_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find the early stopping round and the number of trees kept for each logged boosting trial."""
    return losses.find_boosting_stops(
        read_input(spark, data_dir, "training_log"), patience
    )


def grid_search_results(
    spark: SparkSession,
    data_dir: str,
    grid: Mapping[str, object] = FULL_PARAM_GRID,
    max_iter: int = 1000,
) -> DataFrame:
    """List the full grid for each logged search with any available scores, flagging the best trial."""
    param_grid = ParameterGrid(grid, max_iter)
    trial = col("trial")
    scores = losses.filter_finite_losses(
        read_input(spark, data_dir, "training_log"), losses.DEV_RMSE
    )
    scores = scores.filter(trial.between(0, param_grid.size - 1))
    scores = scores.groupBy(*TRIAL_KEY).agg(F.min("loss").alias("best_score"))
    # Each search has at most one score per combination, so the grid size bounds `collect_list`.
    searches = scores.groupBy(*TRAINING_KEY).agg(
        collect_list(struct("trial", "best_score")).alias("tried"),
        F.min(struct("best_score", "trial"))["trial"].alias("winner"),
    )
    unscored_trials = transform(
        array_except(sequence(lit(0), lit(param_grid.size - 1)), "tried.trial"),
        lambda trial_id: struct(trial_id.alias("trial"), lit(None).alias("best_score")),
    )
    trials = searches.select(
        *TRAINING_KEY, "winner", inline(concat("tried", unscored_trials))
    )
    is_best = (trial == col("winner")).alias("is_best")
    return trials.select(*TRIAL_KEY, *param_grid.columns(trial), "best_score", is_best)
