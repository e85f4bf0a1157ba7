"""Minimal ONNX models with known outputs, serialized directly in protobuf wire format."""

import json

import numpy as np
import tokenizers

FLOAT, INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _build_single_node_model(
    op_type: str, inputs: list[str], input_type: int, *initializers: bytes
) -> bytes:
    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    node = _encode_message(*[(1, name) for name in inputs], (2, "output"), (4, op_type))
    io_fields = (11, encode_value_info(inputs[-1], input_type)), (
        12,
        encode_value_info("output", FLOAT),
    )
    graph = _encode_message(
        (1, node), (2, "tiny"), *[(5, tensor) for tensor in initializers], *io_fields
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def build_channel_mean_model() -> bytes:
    """Build an image model that returns the mean of each channel."""
    return _build_single_node_model("GlobalAveragePool", ["pixel_values"], FLOAT)


def embedding(weights: np.ndarray) -> bytes:
    """Build an embedding lookup model that maps each token ID to its row in `weights`."""
    dim_fields = [(1, dim) for dim in weights.shape]
    initializer = _encode_message(
        *dim_fields, (2, FLOAT), (8, "table"), (9, weights.astype("<f4").tobytes())
    )
    return _build_single_node_model(
        "Gather", ["table", "input_ids"], INT64, initializer
    )


def encoder_files() -> list[dict]:
    """Return model and config files for test encoders with an embedding size of 3.

    `text` truncates to 3 tokens, `picture` uses ImageNet normalization, and `plain` uses raw
    pixel values.
    """
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(3)
    imagenet_config = {
        "size": 224,
        "mean": [0.485, 0.456, 0.406],
        "std": [0.229, 0.224, 0.225],
    }
    raw_pixel_config = {"size": 160, "mean": [0, 0, 0], "std": [1 / 255] * 3}
    files = {
        "text/model.onnx": embedding(np.eye(3)),
        "text/tokenizer.json": tokenizer.to_str().encode(),
        "picture/model.onnx": build_channel_mean_model(),
        "picture/preprocessor.json": json.dumps(imagenet_config).encode(),
        "plain/model.onnx": build_channel_mean_model(),
        "plain/preprocessor.json": json.dumps(raw_pixel_config).encode(),
    }
    return [{"path": path, "content": content} for path, content in files.items()]
