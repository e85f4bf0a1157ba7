"""Running aggregates over ordered series, such as training epochs or crawls of a dish.

A plain window processes a whole series in one task. Here each series is partitioned into blocks of
consecutive steps: one window runs within each block, and a second over the per-block aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, shiftright, zeroifnull

from dishworth.operators.keys import drop_null_keys

# A 32-bit step gives at most 65,536 blocks of at most 65,536 steps.
STEP_BLOCK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how to aggregate `value` over preceding rows and merge two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def row_count() -> RunningAggregate:
    return RunningAggregate(lit(1), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def with_running_aggregates(
    df: DataFrame,
    series_keys: Sequence[str],
    step_col: str,
    aggregates: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add each named aggregate, computed over the rows in the same series with a lower `step_col`.

    Series keys must be non-null, and steps must be unique within a series. `block` must be
    non-decreasing in `step_col`; the default suits integer steps.
    """
    block = shiftright(step_col, STEP_BLOCK_BITS) if block is None else block
    block_keys = [*series_keys, "_block"]
    # Apply the join's null filters up front so that both sides reuse the same shuffle.
    blocks_df = drop_null_keys(df.withColumn("_block", block), block_keys).repartition(
        *block_keys
    )

    block_aggs_df = blocks_df.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_blocks = _preceding_rows_window(series_keys, "_block")
    prefix_aggs_df = block_aggs_df.select(
        *block_keys,
        *[
            agg.aggregate(col(name)).over(preceding_blocks).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    preceding_steps = _preceding_rows_window(block_keys, step_col)
    in_block_aggs = {
        name: agg.aggregate(agg.value).over(preceding_steps)
        for name, agg in aggregates.items()
    }
    merged_aggs = [
        agg.merge(col(name), col(f"_carried_{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        blocks_df.withColumns(in_block_aggs)
        .join(prefix_aggs_df, block_keys)
        .select(*df.columns, *merged_aggs)
    )


def _preceding_rows_window(partition_keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
