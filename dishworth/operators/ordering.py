"""Global sorting and row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from dishworth.operators.evaluation import with_deterministic_salt
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import materialize


def sort_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows so that output files are globally ordered.

    A salt is appended to the sort key so that heavily skewed keys can span multiple partitions.
    """
    df, order_by = with_deterministic_salt(df, "_tie"), [*order_by, "_tie"]
    sort_exprs = {
        f"_key{i}": key for i, key in enumerate(order_by) if not isinstance(key, str)
    }
    sort_columns = [
        key if isinstance(key, str) else f"_key{i}" for i, key in enumerate(order_by)
    ]
    partitioned = df.withColumns(sort_exprs).repartitionByRange(*sort_columns)
    return partitioned.sortWithinPartitions(*sort_columns).drop(*sort_exprs, "_tie")


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number per group, ascending by `order_by`. Group keys must be non-null.

    A window would shuffle each group into one task. Here a group can span multiple sorted
    partitions, each of which only needs the group's row count in the preceding partitions.
    """
    ordered = sort_by_range(df, [*within, *order_by])
    numbered = materialize(
        ordered.withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = numbered.groupBy(*within, "_part").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )
    # Each group has at most one stats row per partition. Its offset maps `_serial` to a position.
    join_keys = [*within, "_part"]
    running_count = F.sum("rows").over(Window.partitionBy(*within).orderBy("_part"))
    offsets = stats.select(
        *join_keys, (running_count - col("rows") - col("first")).alias("_shift")
    )
    joined = skew_join(numbered, materialize(offsets), join_keys, left_is_bulky=True)
    return joined.select(*df.columns, (col("_serial") + col("_shift")).alias(name))
