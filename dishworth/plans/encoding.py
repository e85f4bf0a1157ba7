"""Jobs that encode the dataset with the pretrained encoders in `encoder_files` and fine-tune them.

Vectors are cached per encoder in `cache/`, so each distinct text or image is encoded only once.
Each job's report records the encoders it used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, current_timestamp

from dishworth.functions.numbers import cosine
from dishworth.models import catalog, features, finetuning
from dishworth.models.pretrained import BATCH_SIZE, PictureModel, TextModel
from dishworth.models.runs import Run
from dishworth.models.trainer import TrainingSettings
from dishworth.models.vector_cache import (
    ENCODER_SETS,
    EncoderPair,
    get_encoder_metadata,
    with_image_vectors,
    with_text_vectors,
)
from dishworth.operators.keys import get_max_row_per_key
from dishworth.operators.pictures import describe_referenced_images
from dishworth.operators.skew import skew_join
from dishworth.sources.inputs import read_input
from dishworth.storage.exports import write_report
from dishworth.storage.tables import StoredTable
from dishworth.storage.workspace import materialize, resolve_output_folder

FINE_TUNING_SETTINGS = TrainingSettings(
    unfreeze_epoch=10, encoder_rate_share=0.2, batch_size=32
)


def encode_texts_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: str = "text",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute `txt_vec` for each dataset row using a frozen language model."""
    output_path = resolve_output_folder(spark, output_dir, "encodings")
    model = TextModel(read_input(spark, data_dir, "encoder_files"), encoder)
    dataset_df = read_input(spark, data_dir, "dataset_rows")
    encoded_df = with_text_vectors(dataset_df, model, output_path, batch_size)
    write_report(spark, output_path, "text_vectors", get_encoder_metadata(model))
    return encoded_df.select("item_id", "split", "txt_vec")


def encode_images_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: str = "picture",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute `img_vec` for each dataset row using a frozen vision model; null without an image."""
    output_path = resolve_output_folder(spark, output_dir, "encodings")
    model = PictureModel(read_input(spark, data_dir, "encoder_files"), encoder)
    dataset_df = read_input(spark, data_dir, "dataset_rows")
    image_files_df = read_input(spark, data_dir, "image_files")
    encoded_df = with_image_vectors(
        dataset_df, image_files_df, model, output_path, batch_size
    )
    write_report(spark, output_path, "picture_vectors", get_encoder_metadata(model))
    return encoded_df.select("item_id", "split", "img_path", "img_vec")


def encode_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoders: Sequence[str] = ENCODER_SETS["separate"],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write the `encodings` table of text and image vectors per item id, used by the price models.

    Rows are deduplicated by id, keeping the greatest image path and breaking ties by text.
    """
    output_path = resolve_output_folder(spark, output_dir, "encodings")
    encoder_pair = EncoderPair.load(
        read_input(spark, data_dir, "encoder_files"), encoders
    )
    inputs_df = read_input(spark, data_dir, "dataset_rows").select(
        "item_id", "img_path", "txt"
    )
    deduplicated_df = materialize(
        get_max_row_per_key(inputs_df, ["item_id"], ["img_path", "txt"])
    )
    encoded_df = _with_text_and_image_vectors(
        deduplicated_df, data_dir, encoder_pair, output_path, batch_size
    ).select("item_id", current_timestamp().alias("encoded_at"), "txt_vec", "img_vec")
    table = StoredTable(spark, f"{output_path}/encodings", compression="snappy")
    table.write(encoded_df, rebalance=False)
    write_report(spark, output_path, "encodings", get_encoder_metadata(*encoder_pair))
    return table.read().drop("encoded_at")


def encode_pairs_pretrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoders: Sequence[str] = ENCODER_SETS["dual"],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Embed each row's text and image in a shared space and compute their cosine `similarity`."""
    output_path = resolve_output_folder(spark, output_dir, "encodings")
    encoder_pair = EncoderPair.load(
        read_input(spark, data_dir, "encoder_files"), encoders
    )
    if encoder_pair.text.width != encoder_pair.picture.width:
        raise ValueError(
            f"the encoders {list(encoders)} share no space: they give {encoder_pair.widths}"
        )
    dataset_df = read_input(spark, data_dir, "dataset_rows")
    encoded_df = _with_text_and_image_vectors(
        dataset_df, data_dir, encoder_pair, output_path, batch_size
    )
    write_report(
        spark, output_path, "pair_vectors", get_encoder_metadata(*encoder_pair)
    )
    return encoded_df.select(
        "item_id",
        "split",
        "txt_vec",
        "img_vec",
        cosine("txt_vec", "img_vec").alias("similarity"),
    )


def finetune_encoders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: TrainingSettings = FINE_TUNING_SETTINGS,
    encoders: Sequence[str] = ENCODER_SETS["separate"],
    gated: bool = True,
) -> DataFrame:
    """Train a fusion network on raw text and images, unfreezing its encoders partway through.

    The encoders are initialized from `encoder_weights` and stay frozen while the head warms up, then
    train at a lower learning rate. The report's `kept_epoch` is the epoch with the lowest dev loss.
    Returns test predictions for the rows that have a price and a readable image.
    """
    run = Run.start(spark, output_dir, run_id)
    model_name = "finetuned_fusion"
    encoder_pair = EncoderPair.load(
        read_input(spark, data_dir, "encoder_files"), encoders
    )
    weights_df = read_input(spark, data_dir, "encoder_weights")
    initial_network = finetuning.build_pretrained_network(
        weights_df, encoder_pair, gated, settings.seed
    )

    priced_df = features.priced_rows(read_input(spark, data_dir, "dataset_rows"))
    image_files_df = read_input(spark, data_dir, "image_files")
    patch_means = finetuning.patch_means(
        "content", encoder_pair.picture, initial_network.architecture.img_width
    )
    image_features_df = materialize(
        describe_referenced_images(
            priced_df, image_files_df, patch_means.alias("means")
        )
    )
    with_images_df = skew_join(
        priced_df, image_features_df.filter("means IS NOT NULL"), ["img_path"]
    )
    token_frequencies = finetuning.token_frequencies(
        "txt", encoder_pair.text, initial_network.architecture.txt_width
    )
    feature_vector = concat(token_frequencies, "means").cast("array<float>")

    examples_df = materialize(features.to_examples(with_images_df, feature_vector))
    run.save_encoders(model_name, get_encoder_metadata(*encoder_pair))
    return run.submit(
        model_name,
        catalog.fit_predict_network(
            examples_df, initial_network, run, model_name, settings
        ),
    )


def _with_text_and_image_vectors(
    df: DataFrame,
    data_dir: str,
    encoder_pair: EncoderPair,
    output_path: str,
    batch_size: int,
) -> DataFrame:
    image_files_df = read_input(df.sparkSession, data_dir, "image_files")
    image_encoded_df = materialize(
        with_image_vectors(
            df, image_files_df, encoder_pair.picture, output_path, batch_size
        )
    )
    return with_text_vectors(
        image_encoded_df, encoder_pair.text, output_path, batch_size
    )
