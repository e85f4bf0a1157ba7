"""Feature preparation for price models: dataset rows joined with their frozen encodings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    posexplode,
    when,
)

from dishworth.functions.numbers import (
    QUANTILE_SKETCH_SIZE,
    constant_vector,
    is_finite,
    is_sound,
)
from dishworth.operators.skew import skew_join


class EmbeddingDims(NamedTuple):
    """Output dimensions of the text and picture encoders."""

    txt: int
    img: int

    @property
    def total(self) -> int:
        return self.txt + self.img


EMBEDDING_DIMS = EmbeddingDims(txt=48, img=64)


def has_valid_encoding(dims: EmbeddingDims = EMBEDDING_DIMS) -> Column:
    return is_sound("txt_vec", dims.txt) & is_sound("img_vec", dims.img)


def concat_text_picture_vectors() -> Column:
    """Build the feature vector for the linear and neural heads."""
    return concat("txt_vec", "img_vec").alias("features")


def concat_picture_text_vectors() -> Column:
    """Build the feature vector for the tree models."""
    return concat("img_vec", "txt_vec").alias("features")


def with_vectors(features_df: DataFrame, dims: EmbeddingDims) -> DataFrame:
    """Split the tree models' `features` column back into `img_vec` and `txt_vec`."""
    img_vec = F.slice("features", 1, dims.img)
    txt_vec = F.slice("features", dims.img + 1, dims.txt)
    return features_df.withColumns({"img_vec": img_vec, "txt_vec": txt_vec}).drop(
        "features"
    )


def priced_rows(df: DataFrame) -> DataFrame:
    """Rename the price column to `label` and keep the rows where it is finite."""
    return df.withColumnRenamed("price_fractional", "label").filter(is_finite("label"))


def join_valid_encodings(
    df: DataFrame, encodings_df: DataFrame, dims: EmbeddingDims = EMBEDDING_DIMS
) -> DataFrame:
    """Inner-join priced rows to valid encodings on `item_id`, adding `txt_vec` and `img_vec`."""
    valid_df = encodings_df.filter(has_valid_encoding(dims)).select(
        "item_id", "txt_vec", "img_vec"
    )
    return skew_join(priced_rows(df), valid_df, ["item_id"])


def to_examples(df: DataFrame, features: Column) -> DataFrame:
    """Project to the input schema shared by all models: `item_id`, `split`, `label`, `features`."""
    return df.select("item_id", "split", "label", features.alias("features"))


def left_out_rows(
    df: DataFrame, encodings_df: DataFrame, dims: EmbeddingDims = EMBEDDING_DIMS
) -> DataFrame:
    """Count the excluded rows per split, grouped by the first reason that applies."""
    validity_df = encodings_df.select(
        "item_id", has_valid_encoding(dims).alias("is_sound")
    )
    grouped = df.groupBy(
        "item_id", "split", is_finite("price_fractional").alias("is_priced")
    )
    reason = (
        when(~col("is_priced"), "no finite price")
        .when(col("is_sound").isNull(), "no encoding")
        .when(~col("is_sound"), "unsound encoding")
    )
    return (
        grouped.count()
        .join(validity_df, "item_id", "left")
        .filter(reason.isNotNull())
        .groupBy("split", reason.alias("reason"))
        .agg(F.sum("count").alias("row_count"))
    )


def bin_edges(df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the edges of `num_bins` approximately equal-frequency bins for each feature."""
    sketches_df = (
        df.select(posexplode("features").alias("feature", "value"))
        .groupBy("feature")
        .agg(kll_sketch_agg_float("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    probabilities = constant_vector([edge / num_bins for edge in range(1, num_bins)])
    counts_df = sketches_df.withColumn("train_rows", kll_sketch_get_n_float("sketch"))
    edges_df = counts_df.select(
        "feature",
        "train_rows",
        posexplode(kll_sketch_get_quantile_float("sketch", probabilities)).alias(
            "index", "edge"
        ),
    )
    edge_no = (col("index") + 1).alias("edge_no")
    return edges_df.select("feature", edge_no, "train_rows", col("edge").cast("double"))
