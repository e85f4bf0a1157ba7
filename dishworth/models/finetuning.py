"""Use pretrained encoders as the first layers of a fusion network, to fine-tune them on prices.

A text encoder starts from the mean token embedding, which is equivalent to a linear layer over
relative token frequencies. A picture encoder starts from average-pooled patches. Both are followed
by a ReLU `hidden` layer and an `output` layer.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
)

from dishworth.models.encoders import encode_pictures, encode_texts, pooled_means
from dishworth.models.network import (
    LINEAR,
    RECTIFIED,
    UNIT_LENGTH,
    Architecture,
    Layer,
    Network,
)
from dishworth.models.pretrained import BATCH_SIZE, PictureModel, TextModel
from dishworth.models.serving import network_from_table
from dishworth.models.vector_cache import EncoderPair

# Output-layer activation by encoder name. Unlisted encoders have a linear output.
OUTPUT_ACTIVATIONS = {
    "picture": RECTIFIED,
    "dual_text": UNIT_LENGTH,
    "dual_picture": UNIT_LENGTH,
}


def build_pretrained_network(
    weights_df: DataFrame, encoder_pair: EncoderPair, gated: bool, seed: int
) -> Network:
    """Build a network with pretrained encoder layers and a newly initialised head.

    `weights_df` has one row per `encoder`, `layer` and `unit`.
    """
    names = [encoder.name for encoder in encoder_pair]
    weights_df = _as_linear_layers(weights_df.filter(col("encoder").isin(names)))
    weights_df = weights_df.withColumn(
        "layer", concat_ws(".", "encoder", "layer")
    ).drop("encoder")
    size = struct(count("*").alias("units"), F.max(F.size("weights")).alias("inputs"))
    sizes = dict(weights_df.groupBy("layer").agg(size).collect())

    def build_layers(name: str) -> tuple[Layer, ...]:
        activations = {
            "embedding": LINEAR,
            "hidden": RECTIFIED,
            "output": OUTPUT_ACTIVATIONS.get(name, LINEAR),
        }
        candidates = {
            f"{name}.{layer}": activation for layer, activation in activations.items()
        }
        if not candidates.keys() & sizes.keys():
            raise ValueError(f"there are no weights of the encoder {name!r}")
        return tuple(
            Layer(key, sizes[key].units, candidates[key])
            for key in candidates
            if key in sizes
        )

    towers = tuple(map(build_layers, names))
    input_dims = [sizes[tower[0].name].inputs for tower in towers]
    architecture = Architecture(*input_dims, gated=gated, encoders=towers)
    network = Network.initial(architecture, seed)
    num_params = architecture.parameter_count(architecture.encoder_layers)
    pretrained = network_from_table(
        weights_df, architecture, tuple(architecture.encoder_layers)
    )
    network.parameters[:num_params] = pretrained.parameters[:num_params]
    return network


def _as_linear_layers(weights_df: DataFrame) -> DataFrame:
    """Transpose per-token embeddings into linear layers with one unit per embedding dimension."""
    is_embedding = col("layer") == "embedding"
    exploded_df = weights_df.filter(is_embedding).select(
        "encoder", "layer", "unit", posexplode("weights")
    )
    weights_by_token = sort_array(collect_list(struct("unit", "col")))["col"].alias(
        "weights"
    )
    transposed_df = exploded_df.groupBy(
        "encoder", "layer", col("pos").alias("unit")
    ).agg(weights_by_token)
    return weights_df.filter(~is_embedding).unionByName(
        transposed_df.withColumn("bias", lit(0.0))
    )


def token_frequencies(text_col: str, model: TextModel, vocab_size: int) -> Column:
    """Return each text's relative token frequencies, indexed by token id."""

    def compute_frequencies(texts: list[str]) -> np.ndarray:
        counts = np.zeros((len(texts), vocab_size))
        for row, ids in model.token_windows(texts):
            np.add.at(counts[row], ids, 1)
        return counts / counts.sum(axis=1, keepdims=True).clip(1)

    return encode_texts(text_col, compute_frequencies)


def patch_means(content_col: str, model: PictureModel, num_features: int) -> Column:
    """Average-pool each preprocessed picture to `num_features` values in channel, row, column order."""
    pool = partial(pooled_means, grid=math.isqrt(num_features // 3))
    return encode_pictures(content_col, pool, BATCH_SIZE, model.form)
