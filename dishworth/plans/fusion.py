"""Build feature matrices from frozen encodings and apply the saved fusion network's layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishworth.models import features, serving
from dishworth.models.network import PROJECTIONS
from dishworth.operators.splitting import TRAIN, in_split
from dishworth.plans.steps import (
    encoding_widths,
    matrix_table,
    load_price_network,
    load_model_inputs,
)
from dishworth.sources.inputs import read_input
from dishworth.storage.exports import export_csv
from dishworth.storage.tables import StoredTable, quarantine
from dishworth.storage.workspace import materialize, resolve_output_folder


def build_feature_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reuse: bool = True,
) -> DataFrame:
    """Write a labelled feature matrix per split, skipping existing splits if `reuse` is set."""
    output = resolve_output_folder(spark, output_dir, "features")
    table = matrix_table(spark, output)
    widths = encoding_widths(spark, data_dir)
    dataset = read_input(spark, data_dir, "dataset_rows")
    encodings = read_input(spark, data_dir, "item_encodings")
    excluded_table = StoredTable(spark, f"{output}/reports/left_out_rows", ["split"])

    existing_splits = (
        [split for (split,) in table.partitions()] if reuse and table.exists() else []
    )
    dataset = dataset.filter(~col("split").isin(existing_splits))
    valid_df = features.join_valid_encodings(dataset, encodings, widths)
    matrices = features.to_examples(valid_df, features.concat_picture_text_vectors())
    if not existing_splits:
        excluded_table.write(features.left_out_rows(dataset, encodings, widths))
        table.write(matrices, rebalance=False)
    elif not dataset.isEmpty():
        excluded_table.replace_partitions(
            features.left_out_rows(dataset, encodings, widths)
        )
        table.replace_partitions(matrices)
    return table.read()


def feature_bin_edges(spark: SparkSession, data_dir: str, bins: int = 256) -> DataFrame:
    """Compute approximate quantile bin edges per feature on the train split, for tree training."""
    train_df = load_model_inputs(spark, data_dir).filter(in_split(TRAIN))
    return features.bin_edges(
        train_df.select(features.concat_picture_text_vectors()), bins
    )


def layer_normalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each item's text and image vectors and apply layer normalization."""
    widths = encoding_widths(spark, data_dir)
    normalized = serving.layer_norm(
        features.concat_text_picture_vectors(), widths.total
    )
    valid_df = read_input(spark, data_dir, "item_encodings").filter(
        features.has_valid_encoding(widths)
    )
    return valid_df.select("item_id", normalized.alias("normalized")).select(
        "item_id", "normalized.*"
    )


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project text and image vectors to a common dimension using the saved projection layers."""
    weights = read_input(spark, data_dir, "head_weights")
    network = serving.network_from_table(weights, layers=PROJECTIONS)
    return read_input(spark, data_dir, "item_encodings").select(
        "item_id",
        serving.projection(network, "txt_proj", "txt_vec").alias("txt_features"),
        serving.projection(network, "img_proj", "img_vec").alias("img_features"),
    )


def gate_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's text and image weights with the saved gate and scale both vectors."""
    weights = read_input(spark, data_dir, "head_weights")
    network = serving.network_from_table(weights, layers=(*PROJECTIONS, "gate"))
    gated = serving.apply_gating(network, features.concat_text_picture_vectors()).alias(
        "gated"
    )
    valid_df = read_input(spark, data_dir, "item_encodings").filter(
        serving.has_compatible_encoding(network)
    )
    return valid_df.select("item_id", gated).select("item_id", "gated.*")


def score_saved_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict prices from valid item encodings with the saved network or the one in `model_dir`."""
    output = resolve_output_folder(spark, output_dir, "scoring")
    network = load_price_network(spark, data_dir, model_dir)
    encodings = read_input(spark, data_dir, "item_encodings")
    quarantine(spark, output, "encodings").write(
        encodings.filter(~serving.has_compatible_encoding(network))
    )
    predictions = materialize(
        serving.predict_prices(encodings, network).select("item_id", "pred_price")
    )
    export_csv(predictions, f"{output}/predictions.csv")
    return predictions
