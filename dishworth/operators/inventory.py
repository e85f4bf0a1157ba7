"""Queries over an object store listing of `path` and `size_bytes`, which may contain duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
)

from dishworth.functions import paths
from dishworth.sources import layout

SCORE_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def deduplicate_objects(listing: DataFrame) -> DataFrame:
    return listing.select("path", "size_bytes").distinct()


def compute_folder_totals(listing: DataFrame) -> DataFrame:
    """Compute the object count and total bytes of every folder, including its subfolders."""
    # Pre-aggregate by direct parent so the explode runs on one row per folder, not per object.
    parent_totals = (
        deduplicate_objects(listing.filter(col("path").contains("/")))
        .groupBy(paths.parent_folder("path").alias("parent"))
        .agg(count("*").alias("objects"), F.sum("size_bytes").alias("total_bytes"))
    )
    depths = explode(sequence(lit(0), regexp_count("parent", lit("/"))))
    folder = expr("substring_index(parent, '/', depth + 1)").alias("folder")
    totals = (
        parent_totals.withColumn("depth", depths)
        .groupBy(folder, "depth")
        .agg(
            F.sum("objects").alias("objects"), F.sum("total_bytes").alias("total_bytes")
        )
    )
    return totals.withColumn("has_data", col("total_bytes") > 0)


def filter_by_extension(listing: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Return the distinct objects whose extension is in `extensions` (case-sensitive)."""
    extension = paths.extension("path")
    matched = deduplicate_objects(listing.filter(extension.isin(*extensions)))
    return matched.select("path", extension.alias("extension"), "size_bytes")


def build_conversion_plan(
    listing: DataFrame, kinds: Sequence[str] = ("menu", "store")
) -> DataFrame:
    """List the CSV paths per document and kind, marked `done` if either file is non-empty."""
    documents = listing.filter(col("path").endswith(layout.DOCUMENT_EXTENSION))
    targets = [
        struct(
            lit(kind).alias("kind"),
            layout.csv_output_path("path", kind).alias("out_path"),
            layout.csv_input_path("path", kind).alias("load_path"),
        )
        for kind in kinds
    ]
    plan = documents.select("path").distinct().select("path", inline(array(*targets)))
    nonempty_csvs = listing.filter(
        col("path").contains(".csv") & (col("size_bytes") > 0)
    )
    nonempty_csvs = (
        nonempty_csvs.select("path").distinct().withColumn("found", lit(True))
    )
    for target in ("out_path", "load_path"):
        plan = plan.join(nonempty_csvs.toDF(target, f"has_{target}"), target, "left")
    is_done = coalesce("has_out_path", "has_load_path", lit(False))
    return plan.select("path", "kind", "out_path", "load_path", is_done.alias("done"))


def extract_score_from_path(path: Column | str, extension: str) -> Column:
    """Extract the number between a file name's last `=` and `extension`, or null if absent."""
    pattern = rf"=({SCORE_PATTERN}){paths.literal_pattern(extension)}\z"
    return nullif(regexp_extract(path, pattern, 1), lit("")).cast("double")


def get_best_checkpoint_per_folder(
    listing: DataFrame, metric: str, extension: str, lower_is_better: bool = True
) -> DataFrame:
    """Return each folder's best checkpoint by file name score; ties go to the smallest path."""
    is_checkpoint = col("path").endswith(extension) & paths.file_name("path").contains(
        metric
    )
    scored = listing.filter(is_checkpoint).select("path").distinct()
    scored = scored.withColumn(
        "score", extract_score_from_path("path", extension)
    ).dropna()
    sort_key = col("score") if lower_is_better else -col("score")
    folders = scored.groupBy(paths.parent_folder("path").alias("folder")).agg(
        count("*").alias("candidates"),
        F.min(struct(sort_key.alias("merit"), "path", "score")).alias("best"),
    )
    return folders.select(
        "folder",
        "candidates",
        col("best.path").alias("best_path"),
        col("best.score").alias("best_score"),
    )
