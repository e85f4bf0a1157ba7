"""Corpus table schemas and helpers for joining findings back to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    xxhash64,
)

from dishworth.llm.sieve import bloom_filtered_join
from dishworth.operators.evaluation import make_unique_column_name
from dishworth.session import apply_defaults
from dishworth.storage.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, ignoring any extra columns."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{table_name}.parquet")
    )


def row_key() -> Column:
    """Build a key that identifies documents despite null or reused IDs. Duplicate rows share it."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def attach_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, a sorted and possibly empty array of each document's distinct findings.

    Each finding has its document's `row_key` in the `row` column. The arrays are materialized and
    broadcast if small enough; otherwise the documents that may have findings are shuffled.
    """
    finding = struct(*[column for column in findings.columns if column != "row"])
    join_key = make_unique_column_name(docs, f"_{output_col}_row")
    findings_by_doc = findings.groupBy(col("row").alias(join_key)).agg(
        sort_array(collect_set(finding)).alias(output_col)
    )
    keyed = docs.drop(output_col).withColumn(join_key, row_key())
    joined = bloom_filtered_join(
        keyed, materialize(findings_by_doc), [join_key], "left"
    )
    return joined.drop(join_key).withColumn(output_col, coalesce(output_col, array()))
