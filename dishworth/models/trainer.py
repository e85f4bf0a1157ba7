"""Distributed training of a fusion network using local SGD with parameter averaging.

Rows are randomly assigned to shards of bounded size. In each epoch, every shard runs mini-batch
gradient descent from the same state, and the results are averaged, weighted by row count
(Stich, 2019). An epoch is therefore a single pass with no shuffle, and only parameters leave the
executors. Sharding and random numbers depend only on the data and the seed, so training is
reproducible after executor loss, on another cluster, or when resumed from a backup.
"""

import io
import json
import logging
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, lit, pmod, stddev_pop, when

from dishworth.models.checkpoints import best_checkpoint
from dishworth.models.network import Architecture, Network
from dishworth.models.optimizers import OPTIMIZERS, clip_gradient
from dishworth.operators.batches import reduce_summaries, to_matrix
from dishworth.operators.shuffling import random_sort_key, with_row_id
from dishworth.operators.splitting import DEV, TRAIN, in_split
from dishworth.storage import filesystem

log = logging.getLogger(__name__)

CHECKPOINT_METRIC = "avg_val_loss"
CHECKPOINT_EXTENSION = ".ckpt"
MIN_SHARD_ROWS = 512
MAX_SHARD_BYTES = 32 << 20
MAX_TASK_BYTES = 128 << 20
EVALUATION_ROWS = 256

# Maps a name to (row count, mean).
WeightedMeans = dict[str, tuple[int, np.ndarray]]


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    The learning rate is reduced after more than `plateau_patience` epochs without an improvement
    in dev loss. Training stops early after `patience` such epochs.

    Encoders stay frozen until `unfreeze_epoch`. Training then restarts from the best checkpoint
    with the learning rate and patience reset, and the encoders are fine-tuned at
    `encoder_rate_share` times the learning rate.
    """

    max_epochs: int = 40
    batch_size: int = 128
    dropout: float = 0.4
    optimizer: str = "adamw"
    learning_rate: float = 3e-3
    weight_decay: float = 0.1
    clip_norm: float = 5.0
    patience: int = 10
    plateau_patience: int = 2
    plateau_factor: float = 0.2
    min_learning_rate: float = 1e-7
    backup_every: int = 5
    unfreeze_epoch: int = 0
    encoder_rate_share: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"unknown optimizer {self.optimizer!r}; use {list(OPTIMIZERS)}"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )


@dataclass(frozen=True)
class TrainingState:
    """All state needed to resume training. The network is trained on standardised labels."""

    architecture: Architecture
    # Three rows: the parameters and the optimizer's first and second moment estimates.
    vectors: np.ndarray
    label_mean: float
    label_scale: float
    learning_rate: float
    # Optimizer step counts for the head and the encoders.
    steps: tuple[float, float] = (0.0, 0.0)
    history: list[dict] = field(default_factory=list)

    @property
    def epoch(self) -> int:
        """The index of the next epoch."""
        return len(self.history)

    @property
    def best(self) -> dict:
        """The earliest history entry with the lowest monitored loss."""
        return min(self.history, key=monitored_loss)

    def network(self) -> Network:
        """Return a float64 copy of the network that predicts on the original label scale."""
        network = Network(self.architecture, self.vectors[0].astype(np.float64))
        network.weights["output"] *= self.label_scale
        network.biases["output"] *= self.label_scale
        network.biases["output"] += self.label_mean
        return network

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = asdict(replace(self, vectors=None))
        archive = io.BytesIO()
        np.savez(archive, vectors=self.vectors, facts=json.dumps(metadata))
        filesystem.write_bytes(spark, path, archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainingState":
        archive = np.load(io.BytesIO(filesystem.read_bytes(spark, path)))
        metadata = json.loads(str(archive["facts"]))
        architecture = Architecture.from_json(metadata["architecture"])
        return cls(
            **metadata | {"architecture": architecture, "vectors": archive["vectors"]}
        )


def monitored_loss(entry: dict) -> float:
    """Return an epoch's dev loss, falling back to its train loss if there are no dev rows."""
    return (
        entry["dev_mse"] if entry["dev_mse"] is not None else entry["train_mse"] or 0.0
    )


def train_network(
    examples: DataFrame,
    network: Network,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
    should_pause: Callable[[TrainingState], bool] = lambda state: False,
    on_epoch: Callable[[dict], None] = lambda entry: None,
) -> TrainingState:
    """Fit on the train split and validate on dev, resuming from the folder's latest backup if any.

    Each improvement is checkpointed for `load_best_network`. After every epoch, `on_epoch` is
    called with its losses and `should_pause` is checked, so runs can stay within a time budget.
    """
    spark = examples.sparkSession
    df = examples.filter(col("split").isin(TRAIN, DEV)).select(
        "split", "label", "features"
    )
    df = with_row_id(df)
    label = when(in_split(TRAIN), col("label"))
    num_rows, mean, std = df.agg(count("*"), avg(label), stddev_pop(label)).first()

    state = _load_latest_backup(spark, folder)
    if state is None:
        vectors = np.zeros((3, len(network.parameters)), np.float32)
        vectors[0] = network.parameters
        state = TrainingState(
            network.architecture,
            vectors,
            mean or 0.0,
            std or 1.0,
            settings.learning_rate,
        )
    elif state.architecture != network.architecture:
        raise ValueError(
            f"the backups in {folder} are of another network: {state.architecture}"
        )
    attempt = state.history[-1]["attempt"] + 1 if state.history else 1

    packed, tasks = _pack_shards(
        df, num_rows, network.architecture.input_width, settings.seed
    )
    with _cache_shards(packed) as shards:
        run_pass, next_state = partial(_run_pass, shards, tasks, settings), None
        while not _is_finished(state, settings):
            if state.epoch == settings.unfreeze_epoch > 0:
                overrides = {
                    "history": state.history,
                    "learning_rate": settings.learning_rate,
                }
                state = replace(_load_best_state(spark, folder), **overrides)
            state = next_state or run_pass(state, train=True, measure=False)[1]
            entry = {
                "epoch": state.epoch,
                "attempt": attempt,
                "learning_rate": state.learning_rate,
            }
            state = replace(state, history=[*state.history, entry])
            # Evaluate this epoch and train the next in the same pass, unless the next epoch
            # depends on the evaluation result.
            train_next = _can_defer_evaluation(state, settings)
            losses, trained_state = run_pass(state, train=train_next)
            history = [*state.history[:-1], entry | losses]
            next_state = replace(trained_state, history=history) if train_next else None
            state = replace(state, history=history)
            state = replace(state, learning_rate=_next_learning_rate(state, settings))
            _save_progress(spark, folder, state, settings)
            on_epoch(history[-1])
            if should_pause(state):
                break
    return state


def load_best_network(spark: SparkSession, folder: str) -> Network:
    """Load the network from the checkpoint with the lowest loss in its filename."""
    return _load_best_state(spark, folder).network()


def _load_best_state(spark: SparkSession, folder: str) -> TrainingState:
    path, _ = best_checkpoint(spark, folder, CHECKPOINT_METRIC, CHECKPOINT_EXTENSION)
    return TrainingState.load(spark, path)


def _epochs_without_improvement(
    state: TrainingState, settings: TrainingSettings
) -> int:
    """Count epochs since the best epoch or since the encoders were unfrozen, whichever is later."""
    restart_epoch = (
        settings.unfreeze_epoch if state.epoch >= settings.unfreeze_epoch else 0
    )
    return state.epoch - max(state.best["epoch"] + 1, restart_epoch)


def _is_finished(state: TrainingState, settings: TrainingSettings) -> bool:
    if state.epoch >= settings.max_epochs:
        return True
    can_stop_early = state.epoch > settings.unfreeze_epoch
    return (
        can_stop_early
        and _epochs_without_improvement(state, settings) >= settings.patience
    )


def _next_learning_rate(state: TrainingState, settings: TrainingSettings) -> float:
    plateau_epochs = _epochs_without_improvement(state, settings)
    if not plateau_epochs or plateau_epochs % (settings.plateau_patience + 1):
        return state.learning_rate
    return max(
        state.learning_rate * settings.plateau_factor, settings.min_learning_rate
    )


def _can_defer_evaluation(state: TrainingState, settings: TrainingSettings) -> bool:
    """Check whether the next epoch uses this state and learning rate even without improvement."""
    *earlier, last = state.history
    worst_case = replace(state, history=[*earlier, last | {"dev_mse": math.inf}])
    if _is_finished(worst_case, settings) or state.epoch == settings.unfreeze_epoch:
        return False
    return _next_learning_rate(worst_case, settings) == state.learning_rate


def _save_progress(
    spark: SparkSession, folder: str, state: TrainingState, settings: TrainingSettings
) -> None:
    entry = state.history[-1]
    log.info("%s: %s", folder, entry)
    epoch_tag = f"epoch={entry['epoch']:04d}"
    if entry is state.best:
        metric_tag = f"{CHECKPOINT_METRIC}={monitored_loss(entry):.6f}"
        state.save(spark, f"{folder}/{epoch_tag}-{metric_tag}{CHECKPOINT_EXTENSION}")
    if state.epoch % settings.backup_every == 0:
        state.save(spark, f"{folder}/backups/{epoch_tag}{CHECKPOINT_EXTENSION}")
    if state.epoch % settings.backup_every == 0 or _is_finished(state, settings):
        report = {"settings": asdict(settings), "epochs": state.history}
        filesystem.write_json(spark, f"{folder}/history.json", report)


def _load_latest_backup(spark: SparkSession, folder: str) -> TrainingState | None:
    for name in reversed(filesystem.list_entries(spark, f"{folder}/backups")):
        if name.endswith(CHECKPOINT_EXTENSION):
            try:
                return TrainingState.load(spark, f"{folder}/backups/{name}")
            except (zipfile.BadZipFile, EOFError, ValueError, Py4JJavaError) as error:
                log.warning("skipping the unreadable backup %s: %s", name, error)
    return None


def _pack_shards(
    df: DataFrame, num_rows: int, dim: int, seed: int
) -> tuple[DataFrame, int]:
    """Return one row of serialized features and labels per shard and split, and the task count."""
    # Shard size scales with sqrt(num_rows), so more data adds both tasks and steps per epoch.
    shard_rows = max(16 * math.isqrt(num_rows), MIN_SHARD_ROWS)
    total_bytes = 4 * dim * num_rows
    num_shards = math.ceil(max(num_rows / shard_rows, total_bytes / MAX_SHARD_BYTES, 1))
    cores = df.sparkSession.sparkContext.defaultParallelism
    # An epoch blocks on its last task, so use a multiple of the core count to avoid a partial wave.
    num_tasks = min(
        num_shards, cores * max(math.ceil(total_bytes / (cores * MAX_TASK_BYTES)), 1)
    )

    def serialize_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        features = to_matrix(group["features"].combine_chunks(), dim, np.float32)
        packed = {
            "features": [features.tobytes()],
            "labels": [group["label"].to_numpy().tobytes()],
        }
        return pa.table({"shard": [key[0]], "split": [key[1]], **packed})

    sort_key = random_sort_key(seed)
    shard = pmod(sort_key["high"], lit(num_shards)).cast("int").alias("shard")
    packed = (
        df.select(shard, "split", sort_key["low"].alias("order"), "features", "label")
        .repartitionById(num_tasks, "shard")
        .groupBy("shard", "split")
        .applyInArrow(
            serialize_group, "shard int, split string, features binary, labels binary"
        )
    )
    return packed, num_tasks


@contextmanager
def _cache_shards(packed: DataFrame) -> Iterator[RDD]:
    """Cache the shards as a Python RDD to avoid converting them in every epoch."""
    shards = packed.rdd.map(Row.asDict).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield shards
    finally:
        shards.unpersist()


def _run_pass(
    shards: RDD,
    tasks: int,
    settings: TrainingSettings,
    state: TrainingState,
    train: bool,
    measure: bool = True,
) -> tuple[dict, TrainingState]:
    """Evaluate `state` on both splits if `measure` is set, and train an epoch if `train` is set."""
    broadcast = shards.context.broadcast(state.vectors)
    metadata = replace(state, vectors=None)

    def process(shard: dict) -> WeightedMeans:
        return _process_shard(
            shard, replace(metadata, vectors=broadcast.value), settings, train, measure
        )

    try:
        pooled = (
            reduce_summaries(
                shards.map(process), _merge_means, tasks, _to_single_precision
            )
            or {}
        )
    finally:
        broadcast.destroy()
    means = {name: mean for name, (_, mean) in pooled.items()}
    losses = {f"{s}_mse": float(means[s]) if s in means else None for s in (TRAIN, DEV)}
    losses |= {f"{s}_rows": pooled[s][0] if s in pooled else 0 for s in (TRAIN, DEV)}
    if "vectors" in means:
        steps = tuple(means["steps"].tolist())
        state = replace(state, vectors=means["vectors"], steps=steps)
    return losses, state


def _merge_means(left: WeightedMeans, right: WeightedMeans) -> WeightedMeans:
    """Merge weighted means in float64 so that merge order does not affect the result."""
    pooled = left | right
    for name in left.keys() & right.keys():
        num_rows = left[name][0] + right[name][0]
        total, other = (
            np.float64(n / num_rows) * mean for n, mean in (left[name], right[name])
        )
        total += other
        pooled[name] = num_rows, total
    return pooled


def _to_single_precision(pooled: WeightedMeans) -> WeightedMeans:
    """Cast the vectors back to float32 after the final merge."""
    if "vectors" not in pooled:
        return pooled
    num_rows, vectors = pooled["vectors"]
    return pooled | {"vectors": (num_rows, vectors.astype(np.float32))}


def _process_shard(
    shard: dict,
    state: TrainingState,
    settings: TrainingSettings,
    train: bool,
    measure: bool,
) -> WeightedMeans:
    """Return a shard's mean squared error (keyed by split) and trained state, as requested."""
    labels, means = np.frombuffer(shard["labels"]), {}
    features = np.frombuffer(shard["features"], np.float32).reshape(len(labels), -1)
    if measure:
        # When a dev loss is available, the train loss is only logged, so float32 is sufficient.
        is_monitored = shard["split"] == DEV or not state.history[0].get("dev_rows")
        errors = _predict(features, state, in_double=is_monitored) - labels
        means[shard["split"]] = np.square(errors).mean()
    if train and shard["split"] == TRAIN:
        rng = np.random.default_rng([settings.seed, state.epoch, shard["shard"]])
        targets = ((labels - state.label_mean) / state.label_scale).astype(np.float32)
        means["vectors"], means["steps"] = _run_gradient_descent(
            features, targets, state, settings, rng
        )
    return {name: (len(labels), mean) for name, mean in means.items()}


def _predict(features: np.ndarray, state: TrainingState, in_double: bool) -> np.ndarray:
    """Return predictions on the original label scale, with dropout disabled."""
    network = (
        state.network() if in_double else Network(state.architecture, state.vectors[0])
    )
    outputs = np.empty(len(features))
    for start in range(0, len(features), EVALUATION_ROWS):
        batch = slice(start, start + EVALUATION_ROWS)
        outputs[batch] = network.forward(
            features[batch].astype(network.parameters.dtype)
        )["output"]
    return outputs if in_double else outputs * state.label_scale + state.label_mean


def _run_gradient_descent(
    features: np.ndarray,
    targets: np.ndarray,
    state: TrainingState,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    vectors = state.vectors.copy()
    steps = list(state.steps)
    network = Network(state.architecture, vectors[0])
    update = OPTIMIZERS[settings.optimizer]
    encoder_size = state.architecture.parameter_count(state.architecture.encoder_layers)
    is_frozen = state.epoch < settings.unfreeze_epoch
    param_groups = [(slice(encoder_size, None), state.learning_rate)]
    if encoder_size and not is_frozen:
        param_groups.append(
            (slice(encoder_size), state.learning_rate * settings.encoder_rate_share)
        )

    indices = rng.permutation(len(targets))
    for batch in np.array_split(indices, math.ceil(len(indices) / settings.batch_size)):
        gradient = network.gradient(
            features[batch], targets[batch], settings.dropout, rng
        )
        if is_frozen:
            gradient[:encoder_size] = 0
        if not np.isfinite(gradient).all():
            raise FloatingPointError(f"the gradient overflowed in epoch {state.epoch}")
        gradient = clip_gradient(gradient, settings.clip_norm)
        for i, (param_slice, lr) in enumerate(param_groups):
            steps[i] += 1
            parameters, *moments = vectors[:, param_slice]
            update(
                parameters,
                gradient[param_slice],
                *moments,
                steps[i],
                lr,
                settings.weight_decay,
            )
    return vectors, np.array(steps)
