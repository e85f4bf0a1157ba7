"""Tests for stored tables, exports and the shared folder."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from dishworth.operators.batches import create_local_dataframe
from dishworth.session import apply_defaults, temporary_settings
from dishworth.storage import exports, filesystem
from dishworth.storage.tables import KeyedTable, StoredTable, get_current_folders
from dishworth.storage.workspace import (
    materialize,
    resolve_output_folder,
    scratch,
    get_shared_folder,
)
from tests.support import assert_same_rows, get_file_mtimes, list_stored_files


def create_zones_df(spark, *rows: tuple):
    return create_local_dataframe(spark, rows, "zone string, n int")


def test_partition_values_round_trip_unchanged(spark, output):
    df = create_zones_df(
        spark,
        *[
            (zone, 1)
            for zone in ("007", "7", "", " a/b=%2F ", "città", "{x}", "2023-01-01")
        ],
    )
    table = StoredTable(spark, output, ["zone"]).write(df)
    assert_same_rows(table.read(), df)
    assert table.partitions() == sorted((row.zone,) for row in df.collect())
    assert sorted(table.read_partitions([("7",), ("",), ("x",)]).collect()) == [
        ("", 1),
        ("7", 1),
    ]
    assert_same_rows(table.replace_partitions(df.limit(2)).read(), df)


def test_empty_table_preserves_schema(spark, output):
    table = StoredTable(spark, output, ["zone"])
    with pytest.raises(FileNotFoundError):
        table.read()
    for write in (table.write, table.append, table.replace_partitions):
        assert write(create_zones_df(spark)).read().dtypes == [
            ("zone", "string"),
            ("n", "int"),
        ]
        assert table.exists() and not table.has_rows()


def test_writes_are_atomic_and_preserve_existing_files(spark, output):
    table = StoredTable(spark, output).write(create_zones_df(spark, ("a", 1)))
    initial_mtimes = get_file_mtimes(output)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            table.read().withColumn("n", raise_error("stopped").cast("int")),
            rebalance=False,
        )
    assert table.read().collect() == [("a", 1)]
    assert table.write(table.read().withColumn("n", col("n") + 1)).read().collect() == [
        ("a", 2)
    ]
    assert initial_mtimes.items() <= get_file_mtimes(output).items()


def test_replace_partitions_fully_overwrites_only_matching_partitions(spark, output):
    table = StoredTable(spark, output, ["zone"])
    table.write(create_zones_df(spark, ("a", 1), ("b", 1))).append(
        create_zones_df(spark, ("a", 2), ("b", 2))
    )
    table.replace_partitions(create_zones_df(spark, ("b", 3), ("c", 3)))
    assert sorted(table.read().collect()) == [("a", 1), ("a", 2), ("b", 3), ("c", 3)]


def test_upsert_skips_replayed_batch_after_compaction(spark, output):
    table = KeyedTable(spark, output, key=["zone"], compact_after=2)
    table.upsert(create_zones_df(spark, ("a", 1), ("b", 1)), 0).upsert(
        create_zones_df(spark, ("b", None)), 1
    )
    assert sorted(table.read().collect()) == [("a", 1), ("b", None)]
    table.upsert(create_zones_df(spark, ("c", 3)), 2).upsert(
        create_zones_df(spark, ("a", 9)), 2
    )
    assert {file.parent.name for file in list_stored_files(spark, output)} == {
        "version=4"
    }
    assert sorted(table.read().collect()) == [("a", 1), ("b", None), ("c", 3)]


def test_json_lines_export_preserves_nulls_and_newlines(spark, output):
    folder = exports.export_json_lines(
        create_zones_df(spark, ("a\nb", None)), f"{output}/rows.jsonlines"
    )
    (part_file,) = Path(folder).glob("part-*")
    assert json.loads(part_file.read_text()) == {"zone": "a\nb", "n": None}


def test_file_extension_must_match_format(spark, output):
    for write in (exports.export_csv, exports.export_json_lines):
        with pytest.raises(ValueError, match="must end in"):
            write(create_zones_df(spark), f"{output}/rows.txt")
    with pytest.raises(ValueError, match="must end in"):
        filesystem.write_json(spark, f"{output}/report.txt", {})
    assert filesystem.total_bytes(spark, output) == 0


def test_default_output_and_scratch_use_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(shared_folder)
    assert all(
        shared_folder in file for file in materialize(spark.range(1)).inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        materialized_df = materialize(temp_df)
        assert all(file.exists() for file in files)
    assert materialized_df.count() == 3 and not any(file.exists() for file in files)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_explicit_session_config(spark):
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with temporary_settings(spark, {key: "5MB"}):
        assert apply_defaults(spark).conf.get(key) == "5MB"


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_streaming_appends_are_compacted(spark, output, monkeypatch, partition_by):
    monkeypatch.setattr("dishworth.storage.tables.MERGED_FOLDERS", 3)
    table = StoredTable(spark, output, partition_by)
    folder_counts = []

    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
            "id", "string(id % 2) AS part"
        )

    table.write(make_batch(100))
    for batch_id in range(10):
        table.append(make_batch(batch_id), batch_id).append(
            make_batch(batch_id), batch_id
        )
        folder_counts.append(len(get_current_folders(spark, output)))
    assert folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert sorted(table.read().collect()) == [
        (n, str(n % 2)) for n in (*range(10), 100)
    ]
