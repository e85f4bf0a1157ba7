"""Process Arrow batches with NumPy on executors, per row or reduced to one small result."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Partial = TypeVar("Partial")

MERGE_FAN_IN = 64


def to_matrix(vectors: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per non-null list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(-1, width)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a numeric Arrow array, or a matrix to an Arrow list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def scatter(results: pa.Array, is_valid: Sequence[bool]) -> pa.Array:
    """Scatter `results` to the positions where `is_valid` is true, filling the rest with nulls."""
    is_valid = np.asarray(is_valid, bool)
    return results.take(pa.array(np.maximum(is_valid.cumsum() - 1, 0), mask=~is_valid))


def map_vectors(
    vector_col: Column | str,
    width: int,
    batch_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema_ddl: str,
) -> Column:
    """Apply `batch_fn` to each batch of vectors as a matrix, returning a `schema_ddl` struct.

    Null vectors produce null. Matrix products are orders of magnitude faster in NumPy than in
    Spark's higher-order array functions, which are interpreted element by element.
    """
    schema = StructType.fromDDL(schema_ddl)
    field_names = schema.names

    @arrow_udf(schema)
    def map_batch(vectors: pa.Array) -> pa.Array:
        results = [to_arrow(result) for result in batch_fn(to_matrix(vectors, width))]
        return scatter(
            pa.StructArray.from_arrays(results, field_names), vectors.is_valid()
        )

    return map_batch(vector_col)


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Partial],
    merge: Callable[[Partial, Partial], Partial],
    num_partitions: int | None = None,
    finalise: Callable[[Partial], Partial] = lambda summary: summary,
) -> Partial | None:
    """Summarise each Arrow batch and merge the summaries. Return None if `df` is empty.

    Summaries must be fixed-size and contain only plain Python and NumPy values. They are merged
    within each partition and then tree-reduced, so no task receives more than MERGE_FAN_IN of
    them. Only the final summary is collected to the driver, after `finalise` is applied. Pass
    `num_partitions`, if known, to avoid querying Spark for it.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for summary in _reduce_partition(
            merge, (summarise(batch) for batch in batches if batch.num_rows)
        ):
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    pickled_rdd = df.mapInArrow(summarise_partition, "summary binary").rdd
    return reduce_summaries(
        pickled_rdd.map(lambda row: pickle.loads(row.summary)),
        merge,
        num_partitions,
        finalise,
    )


def reduce_summaries(
    summaries: RDD,
    merge: Callable[[Partial, Partial], Partial],
    num_partitions: int | None = None,
    finalise: Callable[[Partial], Partial] = lambda summary: summary,
) -> Partial | None:
    """Tree-reduce an RDD of precomputed summaries. See `reduce_batches` for details."""
    reduce_fn = partial(_reduce_partition, merge)
    num_partitions = num_partitions or summaries.getNumPartitions()
    merged_rdd = summaries.mapPartitions(reduce_fn)
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        keyed_rdd = merged_rdd.mapPartitionsWithIndex(
            lambda index, partition: ((index, x) for x in partition)
        )
        merged_rdd = (
            keyed_rdd.partitionBy(num_partitions, int).values().mapPartitions(reduce_fn)
        )
    result_rdd = merged_rdd.map(finalise)
    try:
        return next(reduce_fn(iter(result_rdd.collect())), None)
    finally:
        result_rdd.cleanShuffleDependencies()


def _reduce_partition(
    merge: Callable[[Partial, Partial], Partial], summaries: Iterator[Partial]
) -> Iterator[Partial]:
    for first in summaries:
        yield reduce(merge, summaries, first)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. a learning curve, that needs no Spark tasks to read."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    )


def create_arrow_table(rows: Sequence[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
