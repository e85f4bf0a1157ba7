"""Helpers for running available-now queries, deduplicating a stream and joining two streams."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat,
    current_timestamp,
    flatten,
    inline,
    lit,
    struct,
    transform,
)

from dishworth.operators.evaluation import compute_once
from dishworth.storage import filesystem
from dishworth.storage.tables import KeyedTable, StoredTable

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    store: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all available input, calling `store` with each micro-batch and its ID.

    After an interruption, the last batch is replayed with the same ID, which stored tables use to
    make writes idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(store).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    spark = stream.sparkSession
    if not filesystem.list_entries(spark, f"{checkpoint_dir}/commits"):
        # No input has arrived yet. Write an empty batch before batch 0 so readers get empty tables.
        store(spark.createDataFrame([], stream.schema), -1)


def make_table_writer(table: StoredTable, rebalance: bool = True) -> BatchHandler:
    """Return a handler that writes a stateful stream's batches to `table`, upserting if keyed."""
    append = partial(table.append, rebalance=rebalance)
    write = table.upsert if isinstance(table, KeyedTable) else append

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Streaming state only advances when a batch is evaluated, so a replay must still run.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_id)

    return write_batch


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key. Rows with the same key must be identical.

    Unlike an aggregation, streaming deduplication has no map-side combine. Each Arrow batch is
    therefore deduplicated before the shuffle, which limits skew from heavily duplicated rows.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {name: batch[name] for name in key} | {"_row": np.arange(len(batch))}
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


def join_streams_distinct(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join two streams, emitting each distinct pair in the batch where its later row arrives.

    Both streams have a `row` struct, and their other columns form a key that identifies a small
    group. Within a group, rows are joined on the struct field `on`; nulls never match. Run the
    result in update mode.

    Deduplicating and then joining would shuffle each row twice and store its key several times.
    Instead, the state holds one entry per group, with each row tagged with its batch timestamp,
    which stays the same when a batch is replayed.
    """
    key = [name for name in left.columns if name != "row"]
    batch_time = current_timestamp()
    timestamped_row = struct("row", batch_time.alias("batch"))
    union_df = left.select(*key, timestamped_row.alias("lefts")).unionByName(
        right.select(*key, timestamped_row.alias("rights")), allowMissingColumns=True
    )
    sides = ("lefts", "rights")
    agg_exprs = [collect_set(side).alias(side) for side in sides]
    grouped_df = union_df.dropna(subset=key).groupBy(*key).agg(*agg_exprs)

    def flag_new_rows(side: str) -> Column:
        seen_rows = array_distinct(
            F.filter(side, lambda entry: entry["batch"] != batch_time)["row"]
        )
        new_rows = array_except(col(side)["row"], seen_rows)
        return concat(_flag_rows(seen_rows, False), _flag_rows(new_rows, True)).alias(
            f"all_{side}"
        )

    def build_new_pairs(left_entry: Column) -> Column:
        def is_new_match(right_entry: Column) -> Column:
            return (left_entry["row"][on] == right_entry["row"][on]) & (
                left_entry["is_new"] | right_entry["is_new"]
            )

        def build_pair(right_entry: Column) -> Column:
            return struct(
                left_entry["row"].alias("left"), right_entry["row"].alias("right")
            )

        return transform(F.filter("all_rights", is_new_match), build_pair)

    pairs = flatten(transform("all_lefts", build_new_pairs))
    return compute_once(grouped_df, *map(flag_new_rows, sides)).select(
        *key, inline(pairs)
    )


def _flag_rows(rows: Column, is_new: bool) -> Column:
    return transform(
        rows, lambda row: struct(row.alias("row"), lit(is_new).alias("is_new"))
    )
