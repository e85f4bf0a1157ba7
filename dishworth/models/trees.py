"""Gradient-boosted regression trees, with patience-based early stopping.

Rows are binned once and cached in blocks along with their residuals: the label minus the train mean
and the predictions so far. Each round fits one tree to the residuals and updates them
incrementally, so later rounds cost no more than earlier ones.
"""

import io
import logging
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, posexplode, struct

from dishworth.models.checkpoints import best_checkpoint
from dishworth.models.grid import ParameterGrid
from dishworth.models.tree_growth import (
    Block,
    GrowthParams,
    grow_tree,
    sum_tree_predictions,
)
from dishworth.operators.batches import map_vectors, to_matrix
from dishworth.operators.splitting import DEV, SEED, TRAIN, in_split
from dishworth.session import run_concurrently
from dishworth.storage import filesystem
from dishworth.storage.tables import (
    get_current_folders,
    read_latest_commit,
    publish_version,
)
from dishworth.storage.workspace import scratch

log = logging.getLogger(__name__)

SCORE_NAME = "dev_rmse"
TREES_FILE = "trees.npz"
BLOCK_VALUES = 1 << 22
MAX_TASK_VALUES = 1 << 27
# Minimum number of train rows sampled to compute quantile bin edges, as in MLlib.
MIN_EDGE_ROWS = 10_000
# Residuals are updated incrementally, but recomputed from the labels at this interval to keep
# the RDD lineage short.
LINEAGE_ROUNDS = 20


@dataclass(frozen=True)
class BoostingSettings:
    """`eta` is the learning rate; `colsample` and `subsample` are feature and row sample rates."""

    colsample: float = 0.5
    eta: float = 0.3
    max_depth: int = 6
    subsample: float = 0.8
    max_rounds: int = 100
    # Stop after this many rounds without a lower dev error; None disables early stopping.
    patience: int | None = 5
    # Leaf values aren't regularised, so very small leaves would overfit.
    min_leaf_rows: int = 10
    max_bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.colsample > 0 and 0 < self.subsample <= 1):
            raise ValueError(f"colsample and subsample must be shares above 0: {self}")
        if (
            self.max_rounds < 1
            or self.max_depth < 0
            or self.min_leaf_rows < 1
            or self.max_bins < 2
        ):
            raise ValueError(f"no trees can be grown with {self}")


@dataclass(frozen=True)
class TreeData:
    """Materialized train and dev rows, with row `counts` per split and the `mean` train label."""

    rows: DataFrame
    counts: dict[str, int]
    mean: float
    width: int
    cleanup: ExitStack
    _binned: dict = field(default_factory=dict)
    _lock: threading.Lock = field(default_factory=threading.Lock)

    def binned(self, num_bins: int) -> tuple[np.ndarray, RDD]:
        """Return the upper bin edges per feature and the cached blocks, shared across fits."""
        with self._lock:
            if num_bins not in self._binned:
                edges = _compute_bin_edges(self, num_bins)
                blocks = _blocks(self, edges).persist(StorageLevel.MEMORY_AND_DISK)
                self.cleanup.callback(blocks.unpersist)
                blocks.count()
                self._binned[num_bins] = edges, blocks
            return self._binned[num_bins]


@dataclass(frozen=True)
class Ensemble:
    """Learning-rate-scaled trees over `width` features, with an API like MLlib's GBT model."""

    trees: Sequence[np.ndarray]
    width: int

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, the sum of all tree predictions for each row's `features`."""

        def predict_batch(matrix: np.ndarray) -> list[np.ndarray]:
            return [sum_tree_predictions(self.trees, matrix.T)]

        prediction = map_vectors("features", self.width, predict_batch, "total double")
        return df.withColumn("prediction", prediction["total"])

    def save(self, spark: SparkSession, path: str) -> None:
        archive = io.BytesIO()
        sizes = [len(tree) for tree in self.trees]
        np.savez(
            archive, nodes=np.concatenate(self.trees), sizes=sizes, width=self.width
        )
        filesystem.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        archive = np.load(io.BytesIO(filesystem.read_bytes(spark, path)))
        trees = np.split(archive["nodes"], archive["sizes"].cumsum()[:-1])
        return cls(trees, int(archive["width"]))


@dataclass(frozen=True)
class TrialResult:
    """Hyperparameters and metrics for one training run."""

    settings: BoostingSettings
    rounds: int
    train_rmse: float
    dev_rmse: float | None

    @property
    def score(self) -> float:
        """The dev RMSE, or the train RMSE if there are no dev rows."""
        return self.train_rmse if self.dev_rmse is None else self.dev_rmse

    @property
    def figures(self) -> dict:
        return {
            "rounds": self.rounds,
            "train_rmse": self.train_rmse,
            "dev_rmse": self.dev_rmse,
        }


@dataclass(frozen=True)
class BoostedTrees(TrialResult):
    mean: float
    model: Ensemble | GBTRegressionModel

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted price as `pred_price`."""
        scored_df = self.model.transform(
            examples.withColumn("vector", array_to_vector("features"))
        )
        result_df = scored_df.withColumn("pred_price", scored_df.prediction + self.mean)
        return result_df.drop("vector", "prediction")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its parameters to a directory whose name ends with the score."""

        def write_model(version_dir: str) -> dict:
            self.model.save(spark, f"{version_dir}/{TREES_FILE}")
            return {
                "settings": asdict(self.settings),
                "mean": self.mean,
                **self.figures,
            }

        publish_version(
            spark,
            f"{folder}/rounds={self.rounds:04d}-{SCORE_NAME}={self.score:.3f}",
            write_model,
        )


@contextmanager
def tree_data(examples: DataFrame) -> Iterator[TreeData]:
    """Yield the train and dev rows, materialized and cached once for all fits in the context."""
    df = examples.filter(in_split(TRAIN) | in_split(DEV)).select(
        "split", "label", "features"
    )
    with scratch(examples.sparkSession) as materialize, ExitStack() as cleanup:
        # Sampling depends on row order. Files preserve that order after executor loss,
        # whereas a recomputed shuffle does not.
        df = materialize(df.hint("rebalance"))
        aggregates = struct(F.count("*"), avg("label"), F.max(F.size("features")))
        split_stats = dict(df.groupBy("split").agg(aggregates).collect())
        if TRAIN not in split_stats:
            raise ValueError("there are no usable train rows to fit trees on")
        _, mean, width = split_stats[TRAIN]
        counts = {split: stats[0] for split, stats in split_stats.items()}
        yield TreeData(df, counts, mean, width, cleanup)


def fit_trees(
    data: TreeData,
    settings: BoostingSettings = BoostingSettings(),
    on_round: Callable[[int, float], None] = lambda round_index, dev_rmse: None,
) -> BoostedTrees:
    """Fit boosted trees. With early stopping, keep only the trees up to the best dev RMSE."""
    trees, train_errors, dev_errors = [], [], []
    with closing(_iter_boosting_rounds(data, settings)) as boosting_rounds:
        for round_index, (tree, rmse) in enumerate(boosting_rounds):
            trees.append(tree)
            train_errors.append(rmse[TRAIN])
            num_rounds, should_stop = len(trees), False
            if DEV in rmse:
                dev_errors.append(rmse[DEV])
                on_round(round_index, dev_errors[-1])
                if settings.patience is not None:
                    num_rounds, should_stop = find_early_stop(
                        dev_errors, settings.patience
                    )
            if should_stop:
                break

    model = Ensemble(trees[:num_rounds], data.width)
    dev_rmse = dev_errors[num_rounds - 1] if dev_errors else None
    fitted = BoostedTrees(
        settings, num_rounds, train_errors[num_rounds - 1], dev_rmse, data.mean, model
    )
    log.info("fitted %s: %s", settings, fitted.figures)
    return fitted


def find_early_stop(errors: Sequence[float], patience: int) -> tuple[int, bool]:
    """Return the best number of rounds before early stopping, and whether it was triggered."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index + 1, True
    return best_index + 1, False


def grid_search(
    examples: DataFrame,
    grid: ParameterGrid,
    on_round: Callable[
        [int, int, float], None
    ] = lambda trial, round_index, dev_rmse: None,
    at_once: int = 4,
) -> tuple[list[TrialResult], BoostedTrees]:
    """Fit each parameter combination on the same data and return all results and the best model.

    Only the best model is kept in memory. Ties go to the lowest trial index.
    """
    best, lock = [], threading.Lock()

    def run_trial(data: TreeData, trial: int, params: dict) -> TrialResult:
        fitted = fit_trees(
            data, replace(BoostingSettings(), **params), partial(on_round, trial)
        )
        with lock:
            best[:] = [min([*best, (fitted.score, trial, fitted)])]
        return TrialResult(fitted.settings, **fitted.figures)

    with tree_data(examples) as data:
        trial_fns = [
            partial(run_trial, data, *trial) for trial in enumerate(grid.combinations())
        ]
        results = run_concurrently(examples.sparkSession, trial_fns, at_once)
    return results, best[0][-1]


def load_best_model(spark: SparkSession, folder: str) -> tuple[BoostedTrees, float]:
    """Return the committed model with the lowest score in its directory name, and that score."""
    path, score = best_checkpoint(
        spark,
        folder,
        SCORE_NAME,
        is_whole=lambda path: read_latest_commit(spark, path) is not None,
    )
    metadata = read_latest_commit(spark, path)
    version_dir = get_current_folders(spark, path)[0]
    if filesystem.exists(spark, f"{version_dir}/{TREES_FILE}"):
        model = Ensemble.load(spark, f"{version_dir}/{TREES_FILE}")
    else:
        # Backward compatibility: earlier releases saved an MLlib model.
        model = GBTRegressionModel.load(f"{version_dir}/model")
    stats = [metadata[name] for name in ("rounds", "train_rmse", "dev_rmse", "mean")]
    return BoostedTrees(BoostingSettings(**metadata["settings"]), *stats, model), score


def _iter_boosting_rounds(
    data: TreeData, settings: BoostingSettings
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield each round's tree, scaled by the learning rate, and the resulting RMSE per split."""
    edges, base_blocks = data.binned(settings.max_bins)
    blocks, trees, cached_rdds = base_blocks, [], []
    try:
        for round_index in range(settings.max_rounds):
            tree = grow_tree(
                blocks,
                data.counts[TRAIN],
                _sample_growth_params(data.width, settings, round_index),
            )
            tree["value"] *= settings.eta
            trees.append(tree)
            source, pending_trees = (
                (blocks, [tree])
                if len(trees) % LINEAGE_ROUNDS
                else (base_blocks, trees[:])
            )
            blocks = source.map(partial(_update_residuals, pending_trees)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(blocks)
            rmse = _compute_rmse(blocks, data.counts)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            yield _bins_to_thresholds(tree, edges), rmse
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _sample_growth_params(
    width: int, settings: BoostingSettings, round_index: int
) -> GrowthParams:
    """Draw the feature subset and the row-sampling seed for one boosting round."""
    rng = np.random.default_rng([settings.seed, round_index])
    features = np.flatnonzero(
        rng.permutation(width) < math.ceil(settings.colsample * width)
    )
    params = (
        settings.max_bins,
        settings.subsample,
        settings.max_depth,
        settings.min_leaf_rows,
    )
    return GrowthParams(features, *params, seed=int(rng.integers(1 << 62)))


def _compute_bin_edges(data: TreeData, num_bins: int) -> np.ndarray:
    """Compute each feature's bin edges as midpoints of adjacent values, padded with infinity."""

    def compute_feature_edges(group: pa.Table) -> pa.Table:
        values, counts = np.unique(
            group["col"].to_numpy().astype(np.float64), return_counts=True
        )
        lower_indices = np.arange(len(values) - 1)
        if len(values) > num_bins:
            ranks = np.arange(1, num_bins) * len(group) / num_bins
            lower_indices = np.intersect1d(
                lower_indices, counts.cumsum().searchsorted(ranks)
            )
        midpoints = (values[lower_indices] + values[lower_indices + 1]) / 2
        return pa.table({"pos": group["pos"][:1], "cuts": [midpoints]})

    fraction = min(max(num_bins**2, MIN_EDGE_ROWS) / data.counts[TRAIN], 1.0)
    values_df = (
        data.rows.filter(in_split(TRAIN))
        .sample(fraction, SEED)
        .select(posexplode("features"))
    )
    edges_df = values_df.groupBy("pos").applyInArrow(
        compute_feature_edges, "pos int, cuts array<double>"
    )
    edges = np.full((data.width, num_bins), np.inf)
    for feature, feature_edges in edges_df.collect():
        edges[feature, : len(feature_edges)] = feature_edges
    return edges


def _blocks(data: TreeData, edges: np.ndarray) -> RDD:
    """Bin all rows into Blocks of bounded size, subtracting the train mean from their labels."""
    width = data.width
    mean = data.mean
    bin_dtype = np.min_scalar_type(edges.shape[1] - 1)

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = to_matrix(batch["features"], width).T
            bins = np.stack(
                [
                    feature_edges[:-1].searchsorted(x)
                    for feature_edges, x in zip(edges, columns)
                ],
                axis=1,
            )
            arrays = {name: np.asarray(batch[name]) for name in ("is_train", "label")}
            arrays["bins"] = bins.astype(bin_dtype)
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def build_blocks(partition_id: int, batches: Iterable[Row]) -> Iterator[Block]:
        for block_index, group in enumerate(_group_into_blocks(batches)):
            buffers = map(b"".join, zip(*group))
            is_train, labels, bins = map(
                np.frombuffer, buffers, (bool, np.float64, bin_dtype)
            )
            for split in np.unique(is_train).tolist():
                mask = is_train == split
                columns = np.ascontiguousarray(bins.reshape(-1, width)[mask].T)
                yield Block(
                    (partition_id, block_index), split, columns, labels[mask] - mean
                )

    # Each tree runs several Spark jobs, so keep the partition count low to limit task overhead.
    num_values = width * sum(data.counts.values())
    parallelism = data.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(min(num_values / BLOCK_VALUES, parallelism), num_values / MAX_TASK_VALUES)
    )
    label = col("label").cast("double")
    df = data.rows.select(
        in_split(TRAIN).alias("is_train"), label, "features"
    ).coalesce(num_partitions)
    binned_df = df.mapInArrow(bin_rows, "is_train binary, label binary, bins binary")
    return binned_df.rdd.mapPartitionsWithIndex(build_blocks)


def _group_into_blocks(batches: Iterable[Row]) -> Iterator[list[Row]]:
    """Group consecutive serialized batches into block-sized chunks."""
    group, size = [], 0
    for batch in batches:
        group.append(batch)
        size += len(batch.bins)
        if size >= BLOCK_VALUES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _update_residuals(trees: Sequence[np.ndarray], block: Block) -> Block:
    residuals = block.residuals
    for tree in trees:
        residuals = residuals - sum_tree_predictions([tree], block.bins)
    return block._replace(residuals=residuals)


def _compute_rmse(blocks: RDD, counts: dict[str, int]) -> dict[str, float]:
    def sum_squared_errors(partition: Iterable[Block]) -> Iterator[dict[str, float]]:
        sums = {TRAIN: 0.0, DEV: 0.0}
        for block in partition:
            sums[TRAIN if block.is_train else DEV] += float(
                np.square(block.residuals).sum()
            )
        yield sums

    partials = blocks.mapPartitions(sum_squared_errors).collect()
    return {
        s: math.sqrt(sum(sums[s] for sums in partials) / count)
        for s, count in counts.items()
    }


def _bins_to_thresholds(tree: np.ndarray, edges: np.ndarray) -> np.ndarray:
    tree, is_split = tree.copy(), np.isfinite(tree["limit"])
    tree["limit"][is_split] = edges[
        tree["feature"][is_split], tree["limit"][is_split].astype(int)
    ]
    return tree
