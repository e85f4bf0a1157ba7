"""Parallel, in-place reading of zip archives.

An archive's central directory is listed first, and its entries are then partitioned by offset
range. This lets the whole cluster extract one large archive without shuffling any file content.
"""

import hashlib
import math
import zipfile
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lower, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishworth.operators.batches import create_local_dataframe
from dishworth.operators.skew import skew_join
from dishworth.sources.folders import ENTRIES_PER_BATCH, list_objects
from dishworth.storage import filesystem
from dishworth.storage.files import open_filesystem, write_file_atomically
from dishworth.storage.workspace import materialize

RUN_BYTES = 256 << 20
CHUNK_BYTES = 8 << 20

_ENTRY_SCHEMA = (
    "folder_uri string, archive string, entry string, number bigint, offset bigint"
)


def list_entries(spark: SparkSession, path: str) -> DataFrame:
    """List the files in the archive at `path`, or in all `.zip` files under that directory."""
    if filesystem.is_folder(spark, path):
        archive_paths = (
            list_objects(spark, path)
            .select("path")
            .where(lower("path").endswith(".zip"))
        )
    else:
        path, _, archive_name = path.rpartition("/")
        archive_paths = create_local_dataframe(spark, [(archive_name,)], "path string")
    folder_uri = filesystem.get_absolute_uri(spark, path or ".")

    def read_central_directories(archives: Iterator[dict]) -> Iterator[tuple]:
        source_fs, source_dir = open_filesystem(folder_uri)
        for archive_name in map(itemgetter("path"), archives):
            with source_fs.open_input_file(f"{source_dir}/{archive_name}") as file:
                for index, entry in enumerate(zipfile.ZipFile(file).infolist()):
                    if not entry.is_dir():
                        yield folder_uri, archive_name, entry.filename, index, entry.header_offset

    repartitioned = archive_paths.repartition(spark.sparkContext.defaultParallelism)
    return materialize(
        _map_rows(
            repartitioned, read_central_directories, StructType.fromDDL(_ENTRY_SCHEMA)
        )
    )


def extract_entries(entries: DataFrame, folder: str) -> DataFrame:
    """Extract entries to their `out_path` under `folder`, and add `size_bytes` and `sha256`.

    If several entries share a path, only the last by archive, name and index is written, so
    retries and reruns produce the same files.
    """
    spark = entries.sparkSession
    filesystem.create_folder(spark, folder)
    target_uri = filesystem.get_absolute_uri(spark, folder)

    def extract_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        target_fs, target_dir = open_filesystem(target_uri)
        for (folder_uri, archive_name), archive_rows in groupby(
            rows, itemgetter("folder_uri", "archive")
        ):
            source_fs, source_dir = open_filesystem(folder_uri)
            with source_fs.open_input_file(f"{source_dir}/{archive_name}") as file:
                archive = zipfile.ZipFile(file)
                for row in archive_rows:
                    entry, digest = archive.infolist()[row["number"]], hashlib.sha256()
                    chunks = _read_chunks(archive, entry, digest)
                    if row["is_last"]:
                        write_file_atomically(
                            target_fs, target_dir, row["out_path"], chunks
                        )
                    deque(chunks, maxlen=0)
                    yield *row.values(), entry.file_size, digest.hexdigest()

    sort_key = struct("archive", "entry", "number")
    last_entries = materialize(
        entries.groupBy("out_path").agg(F.max(sort_key).alias("last"))
    )
    flagged_entries = skew_join(entries, last_entries, ["out_path"])
    flagged_entries = flagged_entries.withColumn(
        "is_last", sort_key == col("last")
    ).drop("last")
    compressed_bytes = (
        entries.groupBy("archive").max("offset").groupBy().sum().first()[0] or 0
    )
    num_ranges = math.ceil(compressed_bytes / RUN_BYTES)
    range_id = floor(col("offset") / RUN_BYTES)
    repartitioned = flagged_entries.repartition(
        max(spark.sparkContext.defaultParallelism, num_ranges), "archive", range_id
    )
    repartitioned = repartitioned.sortWithinPartitions("archive", "offset")
    schema = StructType(
        [*repartitioned.schema, *StructType.fromDDL("size_bytes bigint, sha256 string")]
    )
    return materialize(
        _map_rows(repartitioned, extract_partition, schema).drop("is_last")
    )


def _read_chunks(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, digest
) -> Iterator[bytes]:
    with archive.open(entry) as stream:
        for chunk in iter(partial(stream.read, CHUNK_BYTES), b""):
            digest.update(chunk)
            yield chunk


def _map_rows(df: DataFrame, map_partition, schema: StructType) -> DataFrame:
    """Map each partition's rows, passed as dictionaries, to tuples that match `schema`."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map_partition(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*output_rows)), arrow_schema)

    return df.mapInArrow(map_batches, schema)
