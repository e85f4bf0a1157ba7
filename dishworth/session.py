"""Spark session configuration that the jobs rely on, and concurrent runs of independent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Menus and listings expand to about 20 times their on-disk size when sorted or grouped.
STORED_BYTES_PER_PARTITION = 2 << 20
MAX_SHUFFLE_PARTITIONS = 1 << 15
INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AUTO_PARTITIONS_CONF_KEY = "spark.dishworth.sizedPartitionNum"

DEFAULT_SETTINGS = {
    # A scan task's aggregation and shuffle buffers are many times larger than its input.
    "spark.sql.files.maxPartitionBytes": "32MB",
    # Split skewed join partitions even if that costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a few kilobytes of images, or of rows for many output directories, justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # The JVM never JIT-compiles longer methods, such as whole-stage code for two dozen typed fields.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Texts and images are large, and a Python worker holds several copies of its batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
    # JSON allows duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams never drop late data, so their state must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # State is mostly text, and is stored on disk as working files, changelogs and snapshots.
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


def build_session(
    app_name: str = "dishworth", master: str | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the spark-submit setting applies."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding any that are already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    is_local = is_local_mode(spark)
    # On a cluster, start with many shuffle partitions and let AQE coalesce the small ones.
    num_partitions = cores if is_local else max(8 * cores, 1024)
    sizing_settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_partitions,
        # The target partition size, which also sets the size of output files before compression.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": (
            "10MB" if is_local else "16MB"
        ),
    }
    for key, value in (DEFAULT_SETTINGS | sizing_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the input size, unless set explicitly.

    AQE coalesces small partitions, but can't split uniformly large ones.
    """
    current_partitions = spark.conf.get(INITIAL_PARTITIONS_CONF_KEY, None)
    if current_partitions != spark.conf.get(_AUTO_PARTITIONS_CONF_KEY, None):
        return
    target_partitions = min(
        math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(
        current_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for key in (INITIAL_PARTITIONS_CONF_KEY, _AUTO_PARTITIONS_CONF_KEY):
            spark.conf.set(key, target_partitions)


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    # Skip values that already match: if another thread's block set them, it must restore them.
    previous_values = {
        key: value for key, value in previous_values.items() if value != values[key]
    }
    try:
        for key in previous_values:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], at_once: int = 4
) -> list[Result]:
    """Run independent steps concurrently, to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
