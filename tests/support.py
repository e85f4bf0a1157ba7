"""Test helpers for writing input tables, reading them without Spark, and comparing rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from dishworth.sources.inputs import INPUT_SCHEMAS
from dishworth.storage.tables import StoredTable, get_current_folders

EPOCH = datetime(2023, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_inputs(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table, filling missing columns with nulls."""
    for name, rows in tables.items():
        fields = [field.split() for field in INPUT_SCHEMAS[name].split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            path_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{path_pattern}'"
            )
        return pa.table(connection.sql(query)).to_pylist()


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def read_stored_rows(spark, path: str) -> list[dict]:
    return collect_rows(StoredTable(spark, path).read())


def list_stored_files(spark, path: str) -> list[Path]:
    """Return the current data files of a table or export, sorted by path."""
    return sorted(
        file
        for root in get_current_folders(spark, path)
        for file in Path(root).rglob("part-*")
    )


def get_file_mtimes(root: Path | str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(root).rglob("*")
        if file.is_file()
    }


def only(rows: DataFrame | list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in collect_rows(rows)]


def drop_columns(rows: DataFrame | list[dict], *columns: str) -> list[dict]:
    return [
        {k: v for k, v in row.items() if k not in columns} for row in collect_rows(rows)
    ]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value, tolerance) for name, value in expected_row.items()
            }


def _has_floats(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_has_floats, value))
    )


def _approx(value, tolerance: float):
    if not _has_floats(value):
        return value
    return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)


def _sort_key(row: dict) -> tuple:
    def format_value(value) -> str:
        if isinstance(value, list):
            return str([format_value(element) for element in value])
        if isinstance(value, float):
            return f"{value + 0.0:.5g}"
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    values = [row[name] for name in sorted(row)]
    return [format_value(v) for v in values if not _has_floats(v)], [
        format_value(value) for value in values
    ]
