"""Cached embeddings from frozen encoders. Each distinct text or image is encoded only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from dishworth.models.features import EmbeddingDims
from dishworth.models.pretrained import (
    BATCH_SIZE,
    FrozenEncoder,
    PictureModel,
    TextModel,
    picture_vectors,
)
from dishworth.operators.keys import compute_missing
from dishworth.operators.pictures import describe_referenced_images
from dishworth.operators.skew import skew_join
from dishworth.storage.tables import StoredTable
from dishworth.storage.workspace import materialize

# Names of the (text, image) encoders that are used together.
ENCODER_SETS = {"separate": ("text", "picture"), "dual": ("dual_text", "dual_picture")}


class EncoderPair(NamedTuple):
    text: TextModel
    picture: PictureModel

    @classmethod
    def load(cls, files_df: DataFrame, names: Sequence[str]) -> "EncoderPair":
        return cls(TextModel(files_df, names[0]), PictureModel(files_df, names[1]))

    @property
    def widths(self) -> EmbeddingDims:
        return EmbeddingDims(self.text.width, self.picture.width)


def get_encoder_metadata(*encoders: FrozenEncoder) -> dict:
    """Return the encoder names, versions and dimensions to record in a report or saved model."""
    return {
        "encoders": [encoder.name for encoder in encoders],
        "versions": [encoder.version for encoder in encoders],
        "widths": [encoder.width for encoder in encoders],
    }


def with_text_vectors(
    df: DataFrame, model: TextModel, folder: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add `txt_vec`, the embedding of `txt`. Null text is encoded as an empty string."""
    df = df.withColumn("text", coalesce("txt", lit("")))

    def encode(missing_df: DataFrame) -> DataFrame:
        return missing_df.withColumn("txt_vec", model.vector("text", batch_size))

    return skew_join(
        df, _get_or_compute_vectors(df, "text", model, folder, encode), ["text"]
    ).drop("text")


def with_image_vectors(
    df: DataFrame,
    files_df: DataFrame,
    model: PictureModel,
    folder: str,
    batch_size: int = BATCH_SIZE,
    also_for: Sequence[PictureModel] = (),
) -> DataFrame:
    """Add `img_vec`, the embedding of the image at `img_path`, or null if missing or unreadable.

    Images decoded on a cache miss are also encoded and cached for the models in `also_for`.
    """
    models = list({encoder.version: encoder for encoder in (model, *also_for)}.values())

    def encode(missing_df: DataFrame) -> DataFrame:
        return describe_referenced_images(
            missing_df, files_df, model.vector("content", batch_size).alias("img_vec")
        )

    def encode_with_all_models(missing_df: DataFrame) -> DataFrame:
        vectors_col = picture_vectors("content", models, batch_size).alias("vectors")
        encoded_df = materialize(
            describe_referenced_images(missing_df, files_df, vectors_col)
        )
        primary_df, *other_dfs = (
            encoded_df.select("img_path", encoded_df.vectors[index].alias("img_vec"))
            for index in range(len(models))
        )
        for other_model, new_df in zip(models[1:], other_dfs):
            cache = _get_cache_table(df.sparkSession, other_model, folder)
            cache.append(
                new_df.join(cache.read(), "img_path", "anti")
                if cache.exists()
                else new_df
            )
        return primary_df

    vectors_df = _get_or_compute_vectors(
        df, "img_path", model, folder, encode_with_all_models if models[1:] else encode
    )
    return skew_join(df, vectors_df, ["img_path"], "left")


def encode_rows_with_images(
    df: DataFrame,
    files_df: DataFrame,
    encoders: EncoderPair,
    folder: str,
    also_for: Sequence[PictureModel] = (),
) -> DataFrame:
    """Add image and text embeddings, dropping rows with no readable image before encoding text."""
    images_df = with_image_vectors(
        df, files_df, encoders.picture, folder, also_for=also_for
    )
    images_df = materialize(images_df.filter(col("img_vec").isNotNull()))
    return with_text_vectors(images_df, encoders.text, folder)


def _get_cache_table(
    spark: SparkSession, model: FrozenEncoder, folder: str
) -> StoredTable:
    return StoredTable(spark, f"{folder}/cache/{model.version}", (), "snappy")


def _get_or_compute_vectors(
    df: DataFrame,
    key: str,
    model: FrozenEncoder,
    folder: str,
    encode_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    cache = _get_cache_table(df.sparkSession, model, folder)
    cached_df = cache.read() if cache.exists() else None
    return cache.append(compute_missing(df, cached_df, [key], encode_fn)).read()
