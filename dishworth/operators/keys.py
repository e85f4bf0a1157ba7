"""Key-based deduplication and uniqueness checks."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by `order_by`. Nulls sort lowest; other columns break ties.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    max_rows = df.groupBy(*key).agg(
        F.max(struct(*order_by, *other_columns)).alias("_winner")
    )
    return max_rows.select(*key, "_winner.*").select(*df.columns)


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return reduce(lambda acc, name: acc.filter(col(name).isNotNull()), key, df)


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    duplicate = df.groupBy(*key).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"{', '.join(key)} must be unique, but {duplicate.asDict()} repeats"
        )


def compute_missing(
    requested: DataFrame,
    existing: DataFrame | None,
    key: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `compute` to the distinct keys in `requested` that are not in `existing`."""
    missing = requested.select(*key).distinct()
    if existing is not None:
        missing = missing.join(existing, list(key), "left_anti")
    return compute(missing)
