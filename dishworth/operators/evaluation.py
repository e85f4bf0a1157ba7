"""Utilities for controlling expression evaluation and partitioning of expensive per-row work."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    inline,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

FULL_CORE_BYTES = 64 << 20


def compute_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add aliased columns that are evaluated once per row, however often they are referenced.

    The optimizer inlines a regular column's expression into every filter it pushes down, which
    would parse a file once per predicate. Using a generator blocks that pushdown.
    """
    struct_name = make_unique_column_name(rows, "_computed")
    computed = rows.withColumn(struct_name, struct(*columns))
    return computed.select("*", inline(array(struct_name))).drop(struct_name)


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores; return large or streaming inputs unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) >= cores * FULL_CORE_BYTES:
        return rows
    return rows.repartition(cores)


def estimate_partition_count(rows: DataFrame, rows_per_task: int) -> int | None:
    """Return a partition count for expensive work on stored rows, or None if the scan has enough.

    Scans are split by size in bytes, so highly compressed data can put too many rows in one task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_count = rows.count()
    uses_all_cores = estimated_bytes(rows) >= cores * FULL_CORE_BYTES
    if uses_all_cores and row_count <= rows_per_task * rows.rdd.getNumPartitions():
        return None
    return cores * max(math.ceil(row_count / (cores * rows_per_task)), 1)


def with_deterministic_salt(rows: DataFrame, name: str) -> DataFrame:
    """Add a salt column that distinguishes identical rows and is stable across task retries.

    File scans have a deterministic row order, so their rows can be numbered directly. After a
    shuffle only a partition's contents are deterministic, so it is first sorted by row hash.
    """
    if may_contain_shuffle(rows):
        row = struct("*")
        has_maps = any("map<" in dtype for _, dtype in rows.dtypes)
        rows = rows.withColumn(name, xxhash64(to_json(row) if has_maps else row))
        rows = rows.sortWithinPartitions(name)
    return rows.withColumn(name, monotonically_increasing_id())


def may_contain_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan has an exchange, or an RDD scan that could hide one."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"\b(Exchange|ReusedExchange|ExistingRDD)\b", plan))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
