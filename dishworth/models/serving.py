"""Apply a fusion network to DataFrame columns, and convert it to and from a weights table."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dishworth.functions.numbers import is_sound
from dishworth.models.features import (
    EMBEDDING_DIMS,
    EmbeddingDims,
    has_valid_encoding,
    concat_text_picture_vectors,
)
from dishworth.models.network import Architecture, Network, standardise
from dishworth.operators.batches import map_vectors, create_local_dataframe
from dishworth.sources.inputs import INPUT_SCHEMAS

SAVED_HEAD_ARCHITECTURE = Architecture(
    *EMBEDDING_DIMS, projection=32, gated=True, hidden=(32,)
)


def network_from_table(
    weights_df: DataFrame,
    architecture: Architecture = SAVED_HEAD_ARCHITECTURE,
    layers: tuple[str, ...] | None = None,
) -> Network:
    """Load `layers` (default: all) from a table of `layer`, `unit`, `bias` and `weights`."""
    shapes = {name: architecture.shapes[name] for name in layers or architecture.shapes}
    expected_units = sum(units for units, _ in shapes.values())
    layers_df = weights_df.filter(col("layer").isin(*shapes)).orderBy("layer", "unit")
    rows = layers_df.limit(expected_units + 1).collect()
    if len(rows) > expected_units:
        raise ValueError(
            f"the layers {list(shapes)} have more than their {expected_units} units"
        )
    network = Network(architecture)
    for name, (units, fan_in) in shapes.items():
        layer = [row for row in rows if row.layer == name]
        if not layer:
            raise ValueError(f"layer {name!r} is missing")
        if [(row.unit, len(row.weights)) for row in layer] != [
            (u, fan_in) for u in range(units)
        ]:
            raise ValueError(
                f"layer {name!r} must have {units} units of {fan_in} weights"
            )
        network.weights[name][:] = [row.weights for row in layer]
        network.biases[name][:] = [row.bias for row in layer]
    if not np.isfinite(network.parameters).all():
        raise ValueError("the network has weights that are not finite")
    return network


def network_to_table(spark: SparkSession, network: Network) -> DataFrame:
    rows = [
        (name, unit, float(network.biases[name][unit]), unit_weights.tolist())
        for name, weights in network.weights.items()
        for unit, unit_weights in enumerate(weights)
    ]
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS["head_weights"])


def layer_norm(vector_col: Column | str, dim: int) -> Column:
    """Return a struct of the vector's `row_mean`, `row_variance` and standardised `features`."""
    schema = "row_mean double, row_variance double, features array<double>"
    return map_vectors(vector_col, dim, standardise, schema)


def projection(network: Network, layer: str, vector_col: str) -> Column:
    """Apply `layer` with ReLU activation to a vector column; invalid vectors yield null."""
    dim = network.weights[layer].shape[1]
    valid_vector = when(is_sound(vector_col, dim), col(vector_col))

    def project(batch: np.ndarray) -> list[np.ndarray]:
        return [network.rectified(layer, batch)]

    return map_vectors(valid_vector, dim, project, "projected array<double>").projected


def apply_gating(network: Network, features_col: Column | str) -> Column:
    """Return a struct of the gate's `txt_weight` and `img_weight`, and the `fused` features."""

    def apply_gate(batch: np.ndarray) -> list[np.ndarray]:
        activations = network.fuse(batch)
        return [*activations["shares"].T, activations["fused"]]

    schema = "txt_weight double, img_weight double, fused array<double>"
    return map_vectors(
        features_col, network.architecture.input_width, apply_gate, schema
    )


def prediction(
    network: Network, features_col: Column | str, decimals: int | None = None
) -> Column:
    """Return a struct of `pred_price`, plus `txt_weight` and `img_weight` for gated networks.

    Floating-point error in a matrix product depends on a row's position in its batch. Rounding to
    `decimals` removes this noise, so identical inputs give identical results.
    """
    gated = network.architecture.gated

    def predict(batch: np.ndarray) -> list[np.ndarray]:
        activations = network.forward(batch)
        results = [activations["output"], *(activations["shares"].T if gated else ())]
        return (
            results
            if decimals is None
            else [result.round(decimals) for result in results]
        )

    schema = "pred_price double" + (
        ", txt_weight double, img_weight double" if gated else ""
    )
    return map_vectors(features_col, network.architecture.input_width, predict, schema)


def has_compatible_encoding(network: Network) -> Column:
    """Check whether a row's embeddings are valid and match the network's input dimensions."""
    architecture = network.architecture
    return has_valid_encoding(
        EmbeddingDims(architecture.txt_width, architecture.img_width)
    )


def predict_prices(embeddings: DataFrame, network: Network) -> DataFrame:
    """Filter a batch or streaming DataFrame to valid embeddings and add `pred_price`."""
    price = prediction(network, concat_text_picture_vectors()).pred_price
    return embeddings.filter(has_compatible_encoding(network)).withColumn(
        "pred_price", price
    )
