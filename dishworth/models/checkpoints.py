"""Checkpoint selection. Names end with the score, so the best is found without loading models."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

from dishworth.operators.inventory import SCORE_PATTERN
from dishworth.storage import filesystem


def best_checkpoint(
    spark: SparkSession,
    folder: str,
    metric: str,
    extension: str = "",
    lowest: bool = True,
    is_whole: Callable[[str], bool] = lambda path: True,
) -> tuple[str, float]:
    """Return the path and score of the best checkpoint in `folder`; ties go to the first name."""
    pattern = re.compile(
        rf"{re.escape(metric)}=({SCORE_PATTERN}){re.escape(extension)}\Z"
    )
    candidates = [
        (f"{folder}/{name}", float(match[1]))
        for name in filesystem.list_entries(spark, folder)
        if (match := pattern.search(name))
    ]
    for path, score in sorted(
        candidates, key=lambda candidate: candidate[1], reverse=not lowest
    ):
        if is_whole(path):
            return path, score
    raise FileNotFoundError(f"no checkpoint with a {metric} score in {folder}")
