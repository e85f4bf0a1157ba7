"""Means and covariances of a vector column: the sufficient statistics for a linear model.

They are computed for every split in a single pass. Any number of linear models can then be fitted
and scored without rescanning the data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dishworth.operators.batches import reduce_batches, to_matrix
from dishworth.operators.splitting import SPLITS


@dataclass(frozen=True)
class Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray


def moments_by_split(df: DataFrame, vector: Column, dim: int) -> dict[str, Moments]:
    """Compute the moments of a finite `vector` for each non-empty train, dev and test split."""

    def summarise_batch(batch: pa.RecordBatch) -> dict[str, tuple]:
        summary = {}
        for split in batch["split"].unique().to_pylist():
            values = to_matrix(
                batch["vector"].filter(pc.equal(batch["split"], split)), dim
            )
            mean = values.mean(axis=0)
            centred = values - mean
            summary[split] = (len(values), mean, centred.T @ centred / len(values))
        return summary

    def merge_summaries(
        left: dict[str, tuple], right: dict[str, tuple]
    ) -> dict[str, tuple]:
        shared = left.keys() & right.keys()
        return (
            left
            | right
            | {split: _merge_moments(left[split], right[split]) for split in shared}
        )

    df = df.filter(col("split").isin(*SPLITS)).select("split", vector.alias("vector"))
    summary = reduce_batches(df, summarise_batch, merge_summaries) or {}
    return {split: Moments(*stats) for split, stats in summary.items()}


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge centred moments, avoiding the catastrophic cancellation of raw sums."""
    (left_count, left_mean, left_cov), (right_count, right_mean, right_cov) = (
        left,
        right,
    )
    right_weight = right_count / (left_count + right_count)
    delta = right_mean - left_mean
    within_cov = (1 - right_weight) * left_cov + right_weight * right_cov
    between_cov = right_weight * (1 - right_weight) * np.outer(delta, delta)
    return (
        left_count + right_count,
        left_mean + right_weight * delta,
        within_cov + between_cov,
    )
