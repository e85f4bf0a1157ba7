"""Shared scratch space, and helpers to materialize or cache reused intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dishworth.session import is_local_mode, temporary_settings
from dishworth.storage import filesystem

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        # MLlib uses the checkpoint directory to truncate lineage during long fits.
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="dishworth-"))
        folder = folder or sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for this run in the shared folder."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/dishworth/{job}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and return a scan of the result.

    This truncates the lineage, survives executor loss and enables column pruning on later reads.
    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = filesystem.create_temp_folder(
        spark, f"{get_shared_folder(spark)}/dishworth"
    )
    return _write_and_scan(rows, f"{folder}/rows")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the context exits.

    Call `materialize` on any result used outside the context so it doesn't depend on those files.
    """
    with filesystem.temporary_folder(
        spark, f"{get_shared_folder(spark)}/dishworth"
    ) as folder:

        def materialize_temp(rows: DataFrame) -> DataFrame:
            with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
                return _write_and_scan(rows, f"{folder}/{uuid.uuid4().hex}")

        yield materialize_temp


def _write_and_scan(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors until the context exits. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
