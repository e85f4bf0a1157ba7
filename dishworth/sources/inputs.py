"""Readers for the input tables. Each is a `NAME.parquet` file or folder in one data folder.

Jobs can be chained by setting their `output_dir` to the data folder. Items, dataset and encodings
written there are used as fallbacks when the input table is missing. Submissions, losses and
geocoder results written there are unioned with the provided input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dishworth.operators.evaluation import estimated_bytes
from dishworth.session import apply_defaults, scale_shuffle_partitions
from dishworth.storage import filesystem, run_outputs
from dishworth.storage.tables import StoredTable

ZONE_KEY = ("city", "zone")
STORE_KEY = (*ZONE_KEY, "store")
ITEM_KEY = (*STORE_KEY, "menu_row")

INPUT_SCHEMAS = {
    "location_pages": "path string, modified_at timestamp, html string",
    "store_documents": "path string, modified_at timestamp, content string",
    "csv_files": "path string, modified_at timestamp, content string",
    "image_files": "path string, modified_at timestamp, content binary",
    "bucket_objects": "path string, size_bytes bigint, modified_at timestamp",
    "menu_items": """
        file_path string, city string, zone string, store string, menu_row bigint,
        crawled_at timestamp, id bigint, name string, description string, category_id bigint,
        popular boolean, available boolean, is_signature_exclusive boolean,
        modifier_group_ids string, product_information string, nutritional_info string,
        max_selection string, percentage_discounted string,
        price_code string, price_fractional double, price_formatted string,
        price_discounted string, price_discounted_code string,
        price_discounted_fractional double, price_discounted_formatted string,
        image string, image_type_name string, image_alt_text string, image_url string,
        image_type string
    """,
    "zone_coordinates": "city string, zone string, lat double, lon double",
    "dataset_rows": """
        item_id string, img_path string, price_fractional double, lat double, lon double,
        txt string, split string
    """,
    "item_encodings": """
        item_id string, encoded_at timestamp, txt_vec array<float>, img_vec array<float>
    """,
    "head_weights": "layer string, unit int, bias double, weights array<double>",
    "submissions": """
        run_id string, model string, item_id string, true_price double, pred_price double
    """,
    "training_log": """
        run_id string, model string, trial int, epoch int, batch int, metric string, loss double,
        batch_rows int, logged_at timestamp
    """,
    "gazetteer": """
        place_id bigint, city string, zone string, lat double, lon double, importance int
    """,
    "encoder_files": "path string, content binary",
    "encoder_weights": "encoder string, layer string, unit int, bias double, weights array<double>",
}

STORED_TABLE_NAMES = {
    "menu_items": "items",
    "dataset_rows": "dataset",
    "item_encodings": "encodings",
}

STREAM_BYTES_PER_CORE = 512 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and scale up shuffle partitions for its size."""
    apply_defaults(spark)
    path = f"{data_dir}/{name}.parquet"
    input_exists = filesystem.exists(spark, path)
    job_output_df = (
        None
        if input_exists and name in STORED_TABLE_NAMES
        else _read_job_output(spark, data_dir, name)
    )
    if job_output_df is None:
        return _scale_shuffles_for_scan(
            spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
        )
    job_output_df = job_output_df.select(*StructType.fromDDL(INPUT_SCHEMAS[name]).names)
    if not input_exists:
        return (
            _scale_shuffles_for_scan(job_output_df)
            if name in STORED_TABLE_NAMES
            else job_output_df
        )
    input_df = _scale_shuffles_for_scan(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    )
    if name == "zone_coordinates":
        job_output_df = job_output_df.join(input_df, list(ZONE_KEY), "anti")
    return input_df.union(job_output_df)


def _scale_shuffles_for_scan(df: DataFrame) -> DataFrame:
    scale_shuffle_partitions(df.sparkSession, estimated_bytes(df))
    return df


def geocoder_answers(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/geocoder_answers")


def _read_job_output(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    if name == "submissions":
        return run_outputs.read_submissions(spark, folder)
    if name == "training_log":
        return run_outputs.read_losses(spark, folder, INPUT_SCHEMAS[name])
    if (
        name == "zone_coordinates"
        and (geocoder_table := geocoder_answers(spark, folder)).exists()
    ):
        return geocoder_table.read()
    if (
        name in STORED_TABLE_NAMES
        and (
            table := StoredTable(spark, f"{folder}/{STORED_TABLE_NAMES[name]}")
        ).exists()
    ):
        return table.read()
    return None


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, sizing micro-batches to the cluster by default."""
    reader = apply_defaults(spark).readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", STREAM_BYTES_PER_CORE * num_cores)
    path = f"{data_dir}/{name}.parquet"
    if name == "training_log" and not filesystem.exists(spark, path):
        return reader.parquet(run_outputs.get_training_log_folder(data_dir))
    # File streams require a folder or a glob, so match a single file with a glob pattern.
    return reader.parquet(
        path if filesystem.is_folder(spark, path) else f"{path[:-1]}[t]"
    )
