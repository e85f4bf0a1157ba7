"""Batch inference with a saved model on newly crawled dishes that are not in a dataset yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishworth.functions.text import item_text
from dishworth.models import catalog, features
from dishworth.models.linear import LinearModel
from dishworth.models.runs import ENCODERS_FILE, Run
from dishworth.models.vector_cache import (
    ENCODER_SETS,
    EncoderPair,
    encode_rows_with_images,
    get_encoder_metadata,
)
from dishworth.operators.recrawls import CRAWLED_ITEM_KEY, MENU_COLUMNS
from dishworth.plans.steps import get_zone_partitioned_table
from dishworth.sources import csv_files, layout
from dishworth.sources.inputs import ZONE_KEY, read_input
from dishworth.sources.listing import parse_image_paths
from dishworth.storage import filesystem
from dishworth.storage.exports import write_report
from dishworth.storage.tables import quarantine
from dishworth.storage.workspace import materialize


def price_new_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    encoders: Sequence[str] = ENCODER_SETS["separate"],
) -> DataFrame:
    """Predict prices for the pending menu files from text and images, alongside listed prices.

    If `model_dir` is given, its model is used and the dataset isn't read. Otherwise, a ridge
    regression on the embeddings from `encoders` is first fitted to the released dataset and saved
    as `models/crawl_pricer/RUN`. `priced_dishes` has one row per dish and readable image from the
    same crawl; the report counts the dishes without such an image.
    """
    run = Run.start(spark, output_dir)
    model_dir = model_dir or _fit_price_model(data_dir, run, encoders)
    saved_metadata = filesystem.read_json(spark, f"{model_dir}/{ENCODERS_FILE}")
    encoder_pair = EncoderPair.load(
        read_input(spark, data_dir, "encoder_files"), saved_metadata["encoders"]
    )
    if get_encoder_metadata(*encoder_pair) != saved_metadata:
        raise ValueError(f"the encoders have changed since {model_dir} was fitted")
    model = LinearModel.load(spark, f"{model_dir}/{catalog.REGRESSION_FILE}")

    menu_files = read_input(spark, data_dir, "csv_files")
    records = csv_files.parse_records(menu_files, csv_files.MENU_CSV_SPEC).select(
        *MENU_COLUMNS, "reason"
    )
    records = materialize(records)
    quarantine(spark, run.output, "menu_records").write(csv_files.bad_records(records))
    dishes = csv_files.filter_valid_records(records)
    image_files = read_input(spark, data_dir, "image_files")
    predictions = encode_rows_with_images(
        _join_same_crawl_images(dishes, image_files),
        image_files,
        encoder_pair,
        run.output,
    ).select(
        *(*ZONE_KEY, "file_path", "menu_row", "img_path", "txt"),
        col("price_fractional").alias("listed_price"),
        model.predict(features.concat_text_picture_vectors()).alias("pred_price"),
    )
    predictions = (
        get_zone_partitioned_table(spark, run.output, "priced_dishes")
        .write(predictions)
        .read()
    )

    dish_count = dishes.count()
    scored_count = predictions.select("file_path", "menu_row").distinct().count()
    report = {
        "model_dir": model_dir,
        "dishes": dish_count,
        "dishes_without_picture": dish_count - scored_count,
    }
    write_report(spark, run.output, "priced_dishes", report)
    return predictions.drop(*ZONE_KEY)


def _fit_price_model(data_dir: str, run: Run, encoders: Sequence[str]) -> str:
    """Fit and save the price model, and return its directory."""
    spark, model_name = run.spark, "crawl_pricer"
    encoder_pair = EncoderPair.load(
        read_input(spark, data_dir, "encoder_files"), encoders
    )
    rows = features.priced_rows(read_input(spark, data_dir, "dataset_rows"))
    rows = encode_rows_with_images(
        rows, read_input(spark, data_dir, "image_files"), encoder_pair, run.output
    )
    examples = features.to_examples(rows, features.concat_text_picture_vectors())
    predictions = catalog.fit_predict_ridge(
        examples, encoder_pair.widths.total, run, model_name
    )
    if not run.reported(model_name):
        raise ValueError("there are no pictured train rows to fit on")
    run.save_encoders(model_name, get_encoder_metadata(*encoder_pair))
    run.submit(model_name, predictions)
    return run.model_folder(model_name)


def _join_same_crawl_images(dishes: DataFrame, image_files: DataFrame) -> DataFrame:
    images = parse_image_paths(image_files).select(
        "*", *layout.crawl_columns("img_path")
    )
    dishes = dishes.select(
        "*", *layout.crawl_columns("file_path"), item_text().alias("txt")
    )
    return materialize(dishes.join(images, list(CRAWLED_ITEM_KEY)))
