"""Write each DataFrame row to its own file, at a path derived from the row."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishworth.storage import filesystem


def open_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use on executors."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_files(
    df: DataFrame, folder: str, path_col: Column, content_col: Column
) -> int:
    """Write each row's `content_col` to `path_col` under `folder` and return the file count.

    Executors write in parallel. Each file depends only on its row and overwrites any existing
    file, so task retries and reruns are idempotent. Text is encoded as UTF-8.
    The path segments `.` and `..` are percent-encoded to prevent traversal outside `folder`.
    """
    filesystem.create_folder(df.sparkSession, folder)
    root_uri = filesystem.get_absolute_uri(df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_filesystem(root_uri)
        for batch in batches:
            for relative_path, data in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                write_file_atomically(fs, root, relative_path, [data])
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = df.select(
        path_col.alias("path"), content_col.cast("binary").alias("content")
    )
    return (
        files_df.mapInArrow(write_batches, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _sanitize_path(path: str) -> str:
    segments = path.split("/")
    return "/".join(
        "%2E" * len(segment) if segment in (".", "..") else segment
        for segment in segments
    )


def write_file_atomically(
    fs: arrow_fs.FileSystem, root: str, relative_path: str, chunks: Iterable[bytes]
) -> None:
    """Write a file under `root` atomically, so readers never see a partial write."""
    path = write_path = f"{root}/{_sanitize_path(relative_path)}"
    if fs.type_name in ("local", "hdfs"):
        write_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}.partial"
        fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(write_path, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
    if write_path != path:
        fs.move(write_path, path)
