"""Versioned Parquet tables with atomic commits.

Each write goes to a new `version=N` folder and finishes by adding a `_commit.json` there that
lists the table's current folders. Readers use the latest commit, so an interrupted write has no
effect, and a table can be overwritten by a query that reads from it. Files are never deleted:
superseded versions are left to the storage retention policy. Concurrent writers to a table are
not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by, struct
from pyspark.sql.types import LongType, StructType

from dishworth.operators.ordering import sort_by_range
from dishworth.storage import filesystem

VERSION_COLUMN = "version"
COMMIT_FILE = "_commit.json"
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tiered compaction fan-in: this many micro-batch folders are merged into one at each tier.
MERGED_FOLDERS = 16
# Object store listings are I/O-bound, so list this many folders concurrently.
MAX_CONCURRENT_LISTINGS = 16


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = filesystem.list_entries(spark, path)
    return sorted(
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{VERSION_COLUMN}=")
    )


def read_latest_commit(spark: SparkSession, path: str) -> dict | None:
    """Return the latest commit metadata under `path`, or None if nothing is committed."""
    for version in reversed(_list_versions(spark, path)):
        commit_path = f"{path}/{VERSION_COLUMN}={version}/{COMMIT_FILE}"
        if filesystem.exists(spark, commit_path):
            return filesystem.read_json(spark, commit_path)
    return None


def publish_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], dict | None]
) -> str:
    """Write a new version with `write_fn`, commit the metadata it returns and return the folder."""
    version_folder = (
        f"{VERSION_COLUMN}={max(_list_versions(spark, path), default=0) + 1}"
    )
    metadata = write_fn(f"{path}/{version_folder}") or {}
    filesystem.write_json(
        spark,
        f"{path}/{version_folder}/{COMMIT_FILE}",
        {"folders": [version_folder], **metadata},
    )
    return f"{path}/{version_folder}"


def get_current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folders referenced by the latest commit of a table or export."""
    commit = read_latest_commit(spark, path)
    if commit is None:
        raise FileNotFoundError(f"nothing has been written completely to {path}")
    return [f"{path}/{name}" for name in commit["folders"]]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == EMPTY_PARTITION else value for value in values)


def _count_folders_to_compact(batch_count: int) -> int:
    """Return how many of the latest folders to compact into micro-batch number `batch_count`."""
    merge_count, remainder = divmod(batch_count, MERGED_FOLDERS)
    return (
        0 if remainder else MERGED_FOLDERS - 1 + _count_folders_to_compact(merge_count)
    )


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table, optionally partitioned by non-null string columns."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    compression: str = "gzip"

    def exists(self) -> bool:
        return read_latest_commit(self.spark, self.path) is not None

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed and must be skipped on replay."""
        return self._commit().get("batch_id", batch_id - 1) >= batch_id

    def partitions(self) -> list[tuple[str, ...]]:
        """List the table's partition values from folder names, without scanning data."""
        return sorted(
            set(
                map(
                    _parse_partition_values,
                    self._partition_folders(self._commit()["folders"]),
                )
            )
        )

    def read(self) -> DataFrame:
        return self._read_with_version().drop(VERSION_COLUMN)

    def read_partitions(self, partitions: Iterable[tuple[str, ...]]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        requested = set(partitions)
        leaf_folders = self._partition_folders(self._commit()["folders"])
        folders = [
            leaf for leaf in leaf_folders if _parse_partition_values(leaf) in requested
        ]
        return self._read_with_version(folders).drop(VERSION_COLUMN)

    def write(
        self,
        df: DataFrame,
        order_by: Sequence[str | Column] = (),
        rebalance: bool = True,
    ) -> "StoredTable":
        """Overwrite the table with `df`.

        Rows are shuffled into files of about `spark.sql.adaptive.advisoryPartitionSizeInBytes`,
        so large partitions are split across files and tasks. `order_by` sorts each partition's
        files. Disable `rebalance` when rows are large and already evenly distributed.
        """
        if order_by:
            df = sort_by_range(df, [*self.partition_by, *order_by])
        elif rebalance:
            df = self._rebalanced(df)
        return self._store(df, lambda old, new: [new])

    def append(
        self, df: DataFrame, batch_id: int | None = None, rebalance: bool = True
    ) -> "StoredTable":
        """Append `df`. With a `batch_id`, the append is idempotent across micro-batch replays.

        Micro-batches periodically compact the preceding folders, so the folder count and write
        amplification grow only logarithmically with the number of batches.
        If `rebalance` is disabled, rows are rebalanced only during compaction.
        """
        output_df = self._rebalanced(df) if rebalance else df
        if batch_id is None:
            return self._store(output_df, lambda old, new: [*old, new])
        if self.has_batch(batch_id):
            return self
        commit = self._commit()
        retained_folders, batch_count = (
            commit.get("folders", []),
            commit.get("batches", 0) + 1,
        )
        if num_to_compact := _count_folders_to_compact(batch_count):
            existing_df, retained_folders = (
                self._read_with_version(retained_folders[-num_to_compact:]).drop(
                    VERSION_COLUMN
                ),
                retained_folders[:-num_to_compact],
            )
            output_df = self._rebalanced(
                df.unionByName(existing_df, allowMissingColumns=True)
            )
        return self._store(
            output_df, lambda _, new: [*retained_folders, new], batch_id, batch_count
        )

    def replace_partitions(self, df: DataFrame) -> "StoredTable":
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""

        def select_latest_folders(old_folders: list[str], new_folder: str) -> list[str]:
            new_leaves = self._partition_folders([new_folder])
            replaced_partitions = set(map(_parse_partition_values, new_leaves))
            old_leaves = self._partition_folders(old_folders)
            return [
                leaf
                for leaf in old_leaves
                if _parse_partition_values(leaf) not in replaced_partitions
            ] + new_leaves

        return self._store(self._rebalanced(df), select_latest_folders)

    def hide_superseded(self) -> "StoredTable":
        """Rename unreferenced versions so plain Parquet readers skip them. No files are deleted."""
        active_versions = {
            folder.partition("/")[0] for folder in self._commit()["folders"]
        }
        for version in _list_versions(self.spark, self.path):
            if (version_folder := f"{VERSION_COLUMN}={version}") not in active_versions:
                hidden_path = f"{self.path}/_superseded-{version}"
                filesystem.rename(
                    self.spark, f"{self.path}/{version_folder}", hidden_path
                )
        return self

    def _commit(self) -> dict:
        return read_latest_commit(self.spark, self.path) or {}

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _store(
        self,
        df: DataFrame,
        select_folders: Callable[[list[str], str], list[str]],
        batch_id: int | None = None,
        batch_count: int = 0,
    ) -> "StoredTable":
        """Commit `df`. `batch_count` counts the micro-batch appends since any other write."""

        def write_version(folder: str) -> dict:
            metadata = self._commit() | {"batches": batch_count}
            df.write.partitionBy(*self.partition_by).parquet(
                folder, compression=self.compression
            )
            metadata["folders"] = select_folders(
                metadata.get("folders", []), folder.rpartition("/")[2]
            )
            metadata |= {
                "schema": df.schema.jsonValue(),
                "partition_by": list(self.partition_by),
            }
            return metadata if batch_id is None else {**metadata, "batch_id": batch_id}

        publish_version(self.spark, self.path, write_version)
        return self

    def _partition_folders(self, folders: list[str]) -> list[str]:
        """Expand `folders` to leaf partition folders, keeping any that are already leaves."""

        def expand_one_level(folder: str) -> list[str]:
            depth = folder.count("/")
            if depth == len(self.partition_by):
                return [folder]
            names = filesystem.list_entries(self.spark, f"{self.path}/{folder}")
            subfolders = [
                name
                for name in names
                if name.startswith(f"{self.partition_by[depth]}=")
            ]
            return [f"{folder}/{name}" for name in subfolders]

        with ThreadPoolExecutor(MAX_CONCURRENT_LISTINGS) as pool:
            for _ in self.partition_by:
                folders = list(chain.from_iterable(pool.map(expand_one_level, folders)))
        return folders

    def _read_with_version(self, folders: list[str] | None = None) -> DataFrame:
        commit = self._commit()
        if not commit:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(commit["schema"]).add(VERSION_COLUMN, LongType())
        folders = commit["folders"] if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{name}" for name in folders])
        # Spark reads empty-string partition values back as null, so restore them.
        restored_cols = {
            name: coalesce(name, lit("")) for name in commit["partition_by"]
        }
        return df.withColumns(restored_cols).select(*schema.names)


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    Upserts write only the changed rows, and reads return the latest row for each key. After
    `compact_after` upserts, the table is compacted into a single version.
    """

    key: Sequence[str] = ()
    compact_after: int = 64

    def read(self) -> DataFrame:
        df = self._read_with_version()
        columns = df.drop(VERSION_COLUMN).columns
        if len(self._commit()["folders"]) <= 1:
            return df.select(*columns)
        values = struct(*[name for name in columns if name not in self.key])
        latest_df = df.groupBy(*self.key).agg(
            max_by(values, VERSION_COLUMN).alias("latest")
        )
        return latest_df.select(*self.key, "latest.*").select(*columns)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> "KeyedTable":
        """Insert or replace rows by key. `df` must not contain duplicate keys."""
        if batch_id is None or not self.has_batch(batch_id):
            self._store(self._rebalanced(df), lambda old, new: [*old, new], batch_id)
        if len(self._commit()["folders"]) > self.compact_after:
            self.write(self.read())
        return self


def quarantine(spark: SparkSession, output_dir: str, name: str) -> StoredTable:
    """Return the quarantine table for a job's rejected input records."""
    return StoredTable(spark, f"{output_dir}/quarantine/{name}")
