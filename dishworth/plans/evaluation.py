"""Evaluate stored submissions against the ground truth, the baseline and each other."""

from pyspark.sql import DataFrame, SparkSession

from dishworth.models.baseline import evaluate_baseline
from dishworth.operators import scoring
from dishworth.sources.inputs import read_input


def mean_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's row count and the error from predicting the mean training price."""
    return evaluate_baseline(
        read_input(spark, data_dir, "dataset_rows"), "price_fractional"
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submission and rank the models within each run."""
    return scoring.rank_models(read_input(spark, data_dir, "submissions"))


def audit_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission against the test split to check that its score is reliable."""
    submissions = read_input(spark, data_dir, "submissions")
    return scoring.audit(submissions, read_input(spark, data_dir, "dataset_rows"))


def model_errors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's error per city and compare it with the baseline's."""
    return scoring.compute_errors_by_city(read_input(spark, data_dir, "submissions"))


def compare_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models in a run on the items that both predicted."""
    return scoring.head_to_head(read_input(spark, data_dir, "submissions"))
