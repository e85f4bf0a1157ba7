"""Jobs that build model datasets and read them for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, octet_length

from dishworth.operators import preparation, recrawls
from dishworth.operators.filters import DnfFilters, select_where
from dishworth.operators.joins import count_rows_per_key
from dishworth.operators.ordering import with_position
from dishworth.operators.pictures import with_image_bytes
from dishworth.operators.preparation import ITEM_FIELDS, PreparationSettings
from dishworth.operators.shuffling import assign_shuffled_batches
from dishworth.operators.skew import skew_join
from dishworth.operators.splitting import (
    SEED,
    TRAIN,
    SplitRatios,
    in_split,
    build_split_report,
)
from dishworth.plans.steps import join_inputs, store_corpus, split_and_write_dataset
from dishworth.sources import documents
from dishworth.sources.inputs import ITEM_KEY, STORE_KEY, read_input
from dishworth.sources.listing import get_distinct_images
from dishworth.storage.tables import StoredTable, quarantine
from dishworth.storage.workspace import materialize, resolve_output_folder

# Expensive train dishes, plausibly priced southern dev and test dishes, and cheap eastern ones.
REVIEW_FILTER = (
    (("split", "=", "train"), ("price_fractional", ">=", 1000)),
    (
        ("split", "in", ("dev", "test")),
        ("lat", "<", 42),
        ("price_fractional", "not in", (0, 500)),
    ),
    (("split", "!=", "test"), ("lon", ">", 13), ("price_fractional", "<=", 300)),
)
REVIEW_COLUMNS = ("item_id", "split", "price_fractional", "txt")


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
    switches: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Build the model dataset from items with images, adding text, id and an exact, seeded split."""
    df = preparation.dataset_rows(join_inputs(spark, data_dir), switches)
    return split_and_write_dataset(
        df, resolve_output_folder(spark, output_dir, "dataset"), ratios, seed
    )


def prepare_described_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = SplitRatios(0.6, 0.2),
    seed: int = SEED,
) -> DataFrame:
    """Build the text dataset from items with descriptions, keeping newlines. Images are optional."""
    settings = PreparationSettings(
        drop_unpictured=False, drop_undescribed=True, replace_line_feeds=False
    )
    return prepare_dataset(spark, data_dir, output_dir, ratios, seed, settings)


def documents_to_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
) -> DataFrame:
    """Build the model dataset directly from the crawled documents, skipping the CSV stage."""
    output_path = resolve_output_folder(spark, output_dir, "dataset")
    parsed_df = documents.parse_documents(
        read_input(spark, data_dir, "store_documents")
    )
    parsed_df = materialize(
        parsed_df.select("path", *STORE_KEY, "verdict", "reason", "items")
    )
    quarantine(spark, output_path, "documents").write(
        documents.filter_invalid_documents(parsed_df)
    )
    items_df = documents.extract_items(parsed_df).select(*ITEM_KEY, *ITEM_FIELDS)
    items_df = items_df.withColumn(
        "price_fractional", col("price_fractional").cast("double")
    )
    dataset_df = preparation.dataset_rows(join_inputs(spark, data_dir, items_df))
    return split_and_write_dataset(dataset_df, output_path, ratios, seed)


def latest_crawl_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
) -> DataFrame:
    """Build a dataset with unique ids from each store's latest crawl and that crawl's images."""
    latest_df = recrawls.build_latest_crawl_table(
        read_input(spark, data_dir, "menu_items"),
        read_input(spark, data_dir, "zone_coordinates"),
        get_distinct_images(read_input(spark, data_dir, "bucket_objects")),
    )
    output_path = resolve_output_folder(spark, output_dir, "dataset")
    return split_and_write_dataset(
        preparation.dataset_rows(latest_df), output_path, ratios, seed, unique_ids=True
    )


def resplit_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = SplitRatios(0.8, 0.1),
    seed: int = SEED,
) -> DataFrame:
    """Re-split the released dataset, keeping each row's previous split as `old_split`."""
    df = read_input(spark, data_dir, "dataset_rows").withColumnRenamed(
        "split", "old_split"
    )
    return split_and_write_dataset(
        df, resolve_output_folder(spark, output_dir, "dataset"), ratios, seed
    )


def check_dataset_split(
    spark: SparkSession, data_dir: str, ratios: SplitRatios = SplitRatios()
) -> DataFrame:
    """Report whether the released dataset matches `ratios`, and how many ids its splits share."""
    return build_split_report(read_input(spark, data_dir, "dataset_rows"), ratios)


def export_train_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "train.txt",
    strict: bool = False,
) -> DataFrame:
    """Export the train split's texts for word-vector training; if `strict`, fail on null text."""
    dataset_df = read_input(spark, data_dir, "dataset_rows")
    return store_corpus(
        dataset_df, resolve_output_folder(spark, output_dir, "corpus"), name, strict
    )


def filter_dataset_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = REVIEW_COLUMNS,
    filters: DnfFilters = REVIEW_FILTER,
) -> DataFrame:
    """Select `columns` from the dataset rows matching `filters`, in disjunctive normal form."""
    return select_where(read_input(spark, data_dir, "dataset_rows"), columns, filters)


def lookup_dataset_items(
    spark: SparkSession, data_dir: str, item_ids: Sequence[str] | None = None
) -> DataFrame:
    """Look up the dataset rows for `item_ids`, defaulting to all submitted ids.

    `matches` is the row count per id; an unknown id returns one row of nulls with `matches` of 0.
    """
    dataset_df = read_input(spark, data_dir, "dataset_rows")
    if item_ids is None:
        requested_df = read_input(spark, data_dir, "submissions")
    else:
        requested_df = spark.createDataFrame(
            [(item_id,) for item_id in item_ids], "item_id string"
        )
        dataset_df = dataset_df.filter(col("item_id").isin(list(item_ids)))
    counts_df = count_rows_per_key(
        {"requests": requested_df, "matches": dataset_df}, ["item_id"]
    )
    counts_df = materialize(counts_df.filter(col("requests") > 0).drop("requests"))
    matched_df = skew_join(dataset_df, counts_df, ["item_id"])
    return matched_df.unionByName(
        counts_df.filter(col("matches") == 0), allowMissingColumns=True
    )


def index_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each split's rows in id order, giving the positions and labels used in training."""
    df = read_input(spark, data_dir, "dataset_rows")
    df = df.select(
        "split", "item_id", "img_path", col("price_fractional").alias("label")
    )
    indexed_df = with_position(df, ["item_id", "img_path", "label"], ["split"])
    return indexed_df.select("split", "position", "item_id", "img_path", "label")


def shuffle_train_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = 32,
    seed: int = SEED,
) -> DataFrame:
    """Assign the train split to batches, reshuffling deterministically for each epoch."""
    train_df = read_input(spark, data_dir, "dataset_rows").filter(in_split(TRAIN))
    labels_df = train_df.select("item_id", col("price_fractional").alias("label"))
    return assign_shuffled_batches(labels_df, epochs, batch_size, seed)


def assemble_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write samples with id, image bytes, text, coordinates and label, partitioned by split."""
    df = with_image_bytes(
        read_input(spark, data_dir, "dataset_rows"),
        read_input(spark, data_dir, "image_files"),
    )
    samples_df = df.select(
        "item_id",
        "split",
        "txt",
        array("lat", "lon").alias("coords"),
        col("price_fractional").alias("label"),
        octet_length("picture").cast("bigint").alias("image_bytes"),
        "picture",
    )
    output_path = resolve_output_folder(spark, output_dir, "samples")
    table = StoredTable(
        spark, f"{output_path}/samples", ["split"], compression="snappy"
    )
    return table.write(samples_df, rebalance=False).read().drop("picture")
