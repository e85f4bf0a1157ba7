"""Registry of the price models that a run can select by name.

Each takes the valid rows, fits on the train split, saves itself in the run's folder, and returns
its test predictions as `item_id`, `true_price` and `pred_price`. Test rows are never used for
fitting.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from dishworth.models import features, linear, serving, trainer, trees, word_vectors
from dishworth.models.baseline import evaluate_baseline
from dishworth.models.grid import ParameterGrid
from dishworth.models.network import Architecture, Network
from dishworth.models.runs import Run
from dishworth.models.settings import ModelSettings
from dishworth.operators.losses import DEV_RMSE, TRAIN_LOSS, VALIDATION_LOSS
from dishworth.operators.splitting import DEV, SPLITS, TEST, TRAIN, in_split
from dishworth.storage.tables import StoredTable

PriceModel = Callable[[DataFrame, Run, str, ModelSettings], DataFrame]

PREDICTION_DECIMALS = 7
REGRESSION_FILE = "regression.json"


def format_test_predictions(df: DataFrame, *prediction_cols: Column) -> DataFrame:
    """Return the test rows in submission format."""
    true_price = col("label").alias("true_price")
    return df.filter(in_split(TEST)).select("item_id", true_price, *prediction_cols)


def mean_baseline(
    rows: DataFrame, run: Run, name: str, settings: ModelSettings
) -> DataFrame:
    known_splits_df = rows.filter(col("split").isin(*SPLITS))
    scores = {
        row.split: row for row in evaluate_baseline(known_splits_df, "label").collect()
    }
    mean = scores[TRAIN].baseline if TRAIN in scores else None
    run.report(
        name,
        {"mean": mean} | {f"{split}_mse": row.mse for split, row in scores.items()},
    )
    return format_test_predictions(rows, lit(mean).cast("double").alias("pred_price"))


def linear_head(
    rows: DataFrame, run: Run, name: str, settings: ModelSettings
) -> DataFrame:
    examples_df = features.to_examples(rows, features.concat_text_picture_vectors())
    return fit_predict_ridge(
        examples_df, settings.widths.total, run, name, settings.ridge_penalty
    )


def fit_predict_ridge(
    examples_df: DataFrame,
    width: int,
    run: Run,
    name: str,
    penalty: float | None = None,
) -> DataFrame:
    """Fit a ridge regression on `width`-dimensional `features` and return its test predictions.

    By default, the penalty is tuned on the dev split.
    """
    model, metrics = linear.ridge_regression(examples_df, width, penalty)
    if model is None:
        return format_test_predictions(
            examples_df, lit(None).cast("double").alias("pred_price")
        )
    metrics = {f"{split}_mse": mse for split, mse in metrics.items()}
    model.save(run.spark, f"{run.model_folder(name)}/{REGRESSION_FILE}", **metrics)
    run.report(name, metrics)
    return format_test_predictions(examples_df, model.predict().alias("pred_price"))


def word_vector_model(
    rows: DataFrame,
    run: Run,
    name: str,
    settings: ModelSettings,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Fit a ridge regression on sentence and picture vectors and return its test predictions.

    Word vectors are trained on `corpus`, which defaults to `rows`.
    """
    embedding_dim = settings.word_vectors.width
    vectors = word_vectors.fit_and_save_word_vectors(
        rows if corpus is None else corpus,
        f"{run.model_folder(name)}/word_vectors",
        settings.word_vectors,
    )
    embedded_df = word_vectors.with_sentence_vectors(rows, vectors, embedding_dim)
    examples_df = features.to_examples(embedded_df, concat("vector", "img_vec"))
    return fit_predict_ridge(
        examples_df, embedding_dim + settings.widths.img, run, name
    )


def fusion_head(
    rows: DataFrame, run: Run, name: str, settings: ModelSettings, gated: bool
) -> DataFrame:
    architecture = Architecture(
        *settings.widths, settings.projection, gated, settings.hidden
    )
    examples_df = features.to_examples(rows, features.concat_text_picture_vectors())
    initial_network = Network.initial(architecture, settings.training.seed)
    return fit_predict_network(
        examples_df, initial_network, run, name, settings.training
    )


def fit_predict_network(
    examples_df: DataFrame,
    start: Network,
    run: Run,
    name: str,
    settings: trainer.TrainingSettings,
) -> DataFrame:
    """Train from `start`, and predict with the best checkpoint, which is also saved as a table."""

    def log_epoch(entry: dict) -> None:
        splits = {TRAIN_LOSS: TRAIN, VALIDATION_LOSS: DEV}
        losses = {
            metric: (entry[f"{s}_mse"], entry[f"{s}_rows"])
            for metric, s in splits.items()
        }
        run.log(name, 0, entry["epoch"], losses)

    folder = run.model_folder(name)
    state = trainer.train_network(
        examples_df, start, folder, settings, on_epoch=log_epoch
    )
    metrics = {key: state.best[key] for key in ("train_mse", "dev_mse")}
    run.report(
        name, {"epochs": state.epoch, "kept_epoch": state.best["epoch"], **metrics}
    )
    network = trainer.load_best_network(run.spark, folder)
    StoredTable(run.spark, f"{folder}/weights").write(
        serving.network_to_table(run.spark, network)
    )
    prediction_col = serving.prediction(network, "features", PREDICTION_DECIMALS).alias(
        "predicted"
    )
    return format_test_predictions(examples_df, prediction_col).select(
        "item_id", "true_price", "predicted.*"
    )


def boosted_trees(
    rows: DataFrame, run: Run, name: str, settings: ModelSettings
) -> DataFrame:
    examples_df = features.to_examples(rows, features.concat_picture_text_vectors())
    return grid_search_trees(examples_df, settings.tree_grid, run, name)[1]


def grid_search_trees(
    examples_df: DataFrame, grid: ParameterGrid, run: Run, name: str
) -> tuple[list[trees.TrialResult], DataFrame]:
    """Run a grid search, then save and report the best model.

    Return all trial results and the best model's test predictions.
    """

    def log_round(trial: int, round_number: int, dev_rmse: float) -> None:
        run.log(name, trial, round_number, {DEV_RMSE: (dev_rmse, None)})

    trials, best = trees.grid_search(examples_df, grid, log_round)
    best.save(run.spark, run.model_folder(name))
    run.report(name, {"best_round": best.rounds - 1, **best.figures})
    return trials, format_test_predictions(best.predict(examples_df), col("pred_price"))


MODELS: dict[str, PriceModel] = {
    "mean_baseline": mean_baseline,
    "linear_head": linear_head,
    "word_vector_model": word_vector_model,
    "concat_head": partial(fusion_head, gated=False),
    "gated_head": partial(fusion_head, gated=True),
    "boosted_trees": boosted_trees,
}


def fit_and_submit(
    name: str, rows: DataFrame, run: Run, settings: ModelSettings
) -> DataFrame:
    if name not in MODELS:
        raise ValueError(f"there is no model {name!r}; use {list(MODELS)}")
    return run.submit(name, MODELS[name](rows, run, name, settings))
