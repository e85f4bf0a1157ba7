"""Text exports for tools outside Spark, and small job reports.

Exports are versioned like tables. Each export function returns the version folder it wrote.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, struct, to_json

from dishworth.operators.ordering import sort_by_range
from dishworth.storage import filesystem
from dishworth.storage.tables import publish_version

log = logging.getLogger(__name__)

# RFC 4180: escape quotes by doubling them, and preserve whitespace in fields.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(rows: DataFrame, path: str) -> str:
    _require_extension(path, ".csv")
    writer = rows.write.options(header="true", **CSV_OPTIONS)
    return publish_version(rows.sparkSession, path, writer.csv)


def export_json_lines(rows: DataFrame, path: str, record: Column | None = None) -> str:
    """Write JSON Lines from the JSON string column `record`, or from the whole row by default."""
    _require_extension(path, ".jsonlines")
    if record is None:
        record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return publish_version(rows.sparkSession, path, rows.select(record).write.text)


def export_text(
    rows: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str | Column]
) -> str:
    """Write each value of `columns` verbatim as a line, sorted across files in file name order."""
    require_txt_extension(path)
    lines_df = sort_by_range(rows, order_by).select(explode(array(*columns)))
    return publish_version(rows.sparkSession, path, lines_df.write.text)


def require_txt_extension(path: str) -> None:
    _require_extension(path, ".txt")


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: dict
) -> None:
    """Log a job's metrics and write them to `reports/NAME.json`."""
    log.info("%s: %s", name, metrics)
    filesystem.write_json(spark, f"{output_dir}/reports/{name}.json", metrics)


def read_report(spark: SparkSession, output_dir: str, name: str) -> dict:
    """Return a report's metrics, or an empty dict if the report doesn't exist."""
    path = f"{output_dir}/reports/{name}.json"
    return filesystem.read_json(spark, path) if filesystem.exists(spark, path) else {}


def _require_extension(path: str, extension: str) -> None:
    if not path.endswith(extension):
        raise ValueError(f"the export's name must end in {extension}: {path}")
