"""Distributed listing and reading of the crawler's raw files in a bucket.

Spark's file sources hold the entire listing on the driver and skip empty files. A crawl has
billions of files, and empty ones indicate failures, so this module lists and reads on executors.
"""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from dishworth.operators.batches import create_local_dataframe
from dishworth.storage import filesystem
from dishworth.storage.files import open_filesystem
from dishworth.storage.workspace import materialize, scratch

ENTRIES_PER_BATCH = 4096
PARALLEL_READS = 16

_ENTRY_SCHEMA = (
    "path string, size_bytes bigint, modified_at timestamp, is_folder boolean"
)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of each file's `path` (relative to `root`), `size_bytes` and `modified_at`.

    The traversal is breadth-first, with each level's folders repartitioned across tasks.
    """
    list_children = partial(_expand_folders, filesystem.get_absolute_uri(spark, root))
    entries_df = folders_df = create_local_dataframe(
        spark, [("", None, None, True)], _ENTRY_SCHEMA
    )
    with scratch(spark) as materialize_temp:
        while num_folders := folders_df.count():
            repartitioned_df = folders_df.repartition(
                min(num_folders, spark.sparkContext.defaultParallelism)
            )
            level_df = materialize_temp(
                repartitioned_df.mapInArrow(list_children, _ENTRY_SCHEMA)
            )
            entries_df, folders_df = entries_df.union(level_df), level_df.filter(
                "is_folder"
            )
        return materialize(
            entries_df.filter("NOT is_folder").drop("is_folder").hint("rebalance")
        )


def with_content(
    objects_df: DataFrame, root: str, bytes_per_task: int = 128 << 20
) -> DataFrame:
    """Add each listed file's binary `content`, spreading reads roughly evenly across tasks."""
    spark = objects_df.sparkSession
    root_uri = filesystem.get_absolute_uri(spark, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_filesystem(root_uri)

        def read_file(path: str) -> bytes:
            with fs.open_input_stream(f"{base_path}/{path}", compression=None) as file:
                return file.read()

        with ThreadPoolExecutor(PARALLEL_READS) as pool:
            for batch in batches:
                for start in range(0, len(batch), PARALLEL_READS):
                    chunk = batch.slice(start, PARALLEL_READS)
                    contents = list(pool.map(read_file, chunk["path"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    total_bytes = objects_df.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / bytes_per_task)
    )
    schema = objects_df.withColumn("content", lit(None).cast("binary")).schema
    return objects_df.repartition(num_partitions, "path").mapInArrow(
        read_batches, schema
    )


def decode_utf8(content_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid byte sequences."""
    return make_valid_utf8(col(content_col).cast("string"))


def _expand_folders(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the immediate children of each input folder."""
    fs, base_path = open_filesystem(root_uri)
    for batch in batches:
        entries = (
            {
                "path": f"{folder}/{file_info.base_name}".removeprefix("/"),
                "size_bytes": file_info.size,
                "modified_at": file_info.mtime,
                "is_folder": file_info.type == arrow_fs.FileType.Directory,
            }
            for folder in batch["path"].to_pylist()
            for file_info in fs.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{folder}")
            )
        )
        while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)
