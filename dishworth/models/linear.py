"""Linear price models, fitted and scored from the moments of the vector [features..., label]."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, stddev

from dishworth.functions.numbers import constant_vector, dot
from dishworth.models.moments import Moments, moments_by_split
from dishworth.models.optimizers import adamw, clip_gradient
from dishworth.operators.splitting import DEV, TRAIN, in_split
from dishworth.storage import filesystem
from dishworth.storage.workspace import cached

# Penalties to try on the dev split, as multiples of the features' mean variance.
RELATIVE_PENALTIES = (10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01, 3e-3, 1e-3, 3e-4, 1e-4)
# Dimension limit for moments: each task holds a square matrix of up to this size per split.
MAX_WIDTH = 2048
# MLlib settings that stop a fit only when the loss has converged.
ITERATIVE_SOLVER_PARAMS = {
    "solver": "l-bfgs",
    "standardization": False,
    "maxIter": 2**31 - 1,
}


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def predict(self, features: Column | str = "features") -> Column:
        return dot(features, constant_vector(self.weights)) + self.intercept

    def mse(self, moments: Moments | None) -> float | None:
        """Compute the mean squared error from `moments`, or return None if there are no rows."""
        if moments is None:
            return None
        residual = np.append(self.weights, -1.0)
        variance = max(residual @ moments.covariance @ residual, 0.0)
        return float(variance + (residual @ moments.mean + self.intercept) ** 2)

    def gradient(self, moments: Moments) -> np.ndarray:
        """Return the gradient of `mse` with respect to the weights, followed by the intercept."""
        residual = np.append(self.weights, -1.0)
        bias = residual @ moments.mean + self.intercept
        return 2 * np.append(
            moments.covariance[:-1] @ residual + bias * moments.mean[:-1], bias
        )

    def save(self, spark: SparkSession, path: str, **facts: object) -> None:
        model = {**facts, "intercept": self.intercept, "weights": self.weights.tolist()}
        filesystem.write_json(spark, path, model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        model = filesystem.read_json(spark, path)
        return cls(np.array(model["weights"]), model["intercept"])


def labelled_moments(examples_df: DataFrame, width: int) -> dict[str, Moments]:
    """Compute per-split moments of the `width` features with the label appended."""
    vector = concat(col("features").cast("array<double>"), array("label"))
    return moments_by_split(examples_df, vector, width + 1)


def fit_ridge(
    train: Moments, penalty: float, features: Sequence[int] | None = None
) -> LinearModel:
    """Minimise the mean squared error plus `penalty` times the sum of squared weights.

    The intercept isn't penalised. If `features` is given, weights at all other indices stay 0.
    """
    weights = np.zeros(len(train.mean) - 1)
    indices = np.arange(len(weights)) if features is None else np.asarray(features)
    system = train.covariance[np.ix_(indices, indices)] + penalty * np.eye(len(indices))
    weights[indices] = np.linalg.solve(system, train.covariance[indices, -1])
    return LinearModel(weights, float(train.mean[-1] - weights @ train.mean[:-1]))


def ridge_regression(
    examples_df: DataFrame, width: int, penalty: float | None = None
) -> tuple[LinearModel | None, dict[str, float]]:
    """Fit a ridge model and return it with its train and dev MSE.

    The model is None if there are no train rows. If `penalty` is omitted, it is tuned on the dev
    split. Falls back to L-BFGS when there are too many features to compute their moments.
    """
    examples_df = examples_df.filter(in_split(TRAIN) | in_split(DEV))
    if width >= MAX_WIDTH:
        vectors_df = examples_df.withColumn("vector", array_to_vector("features"))
        with cached(
            vectors_df.select("split", "label", "features", "vector")
        ) as cached_df:
            return _fit_ridge_iteratively(cached_df, penalty)
    moments = labelled_moments(examples_df, width)
    if TRAIN not in moments:
        return None, {}
    variance = np.diag(moments[TRAIN].covariance)[:-1].mean()
    models = (
        fit_ridge(moments[TRAIN], p)
        for p in _candidate_penalties(penalty, variance, DEV in moments)
    )
    return _best_on_dev(
        (model, {s: model.mse(moments[s]) for s in moments}) for model in models
    )


def _fit_ridge_iteratively(
    df: DataFrame, penalty: float | None
) -> tuple[LinearModel | None, dict]:
    train_df = df.filter(in_split(TRAIN))
    if train_df.isEmpty():
        return None, {}
    label_std, variances = train_df.agg(
        stddev("label"), Summarizer.variance(train_df.vector)
    ).first()

    def fit_and_score(l2_penalty: float) -> tuple[LinearModel, dict]:
        # MLlib divides the penalty by the label's standard deviation.
        regression = LinearRegression(
            featuresCol="vector", regParam=l2_penalty * (label_std or 0)
        )
        mllib_model = regression.setParams(**ITERATIVE_SOLVER_PARAMS).fit(train_df)
        model = LinearModel(mllib_model.coefficients.toArray(), mllib_model.intercept)
        mse = avg(F.pow(model.predict() - col("label"), 2))
        return model, dict(df.groupBy("split").agg(mse).collect())

    has_dev = not df.filter(in_split(DEV)).isEmpty()
    return _best_on_dev(
        map(
            fit_and_score,
            _candidate_penalties(penalty, variances.toArray().mean(), has_dev),
        )
    )


def _candidate_penalties(
    penalty: float | None, variance: float, has_dev: bool
) -> list[float]:
    if penalty is not None:
        return [penalty]
    return [
        factor * (variance or 1.0)
        for factor in (RELATIVE_PENALTIES if has_dev else [0.1])
    ]


def _best_on_dev(
    candidates: Iterable[tuple[LinearModel, dict]],
) -> tuple[LinearModel, dict]:
    return min(candidates, key=lambda candidate: candidate[1].get(DEV, 0.0))


def iter_adamw_steps(
    train: Moments | None,
    width: int,
    learning_rate: float,
    weight_decay: float,
    clip_norm: float,
) -> Iterator[LinearModel]:
    """Yield the model after each full-batch AdamW step indefinitely, starting from zero weights.

    The exact full-batch gradient is computed from the train moments, so no step reads data.
    """
    parameters, momentum, variance = np.zeros((3, width + 1))
    step = 0
    while True:
        step += 1
        if train is not None:
            gradient = LinearModel(parameters[:-1], parameters[-1]).gradient(train)
            gradient = clip_gradient(gradient, clip_norm)
            adamw(
                parameters,
                gradient,
                momentum,
                variance,
                step,
                learning_rate,
                weight_decay,
            )
        yield LinearModel(parameters[:-1].copy(), float(parameters[-1]))
