"""ONNX inference with frozen pretrained encoders.

An encoder NAME consists of `NAME/model.onnx`, plus `NAME/tokenizer.json` for text or
`NAME/preprocessor.json` for images. These files determine the embedding dimension and the image
preprocessing.
"""

import hashlib
import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from dishworth.imaging.pixels import TensorSpec
from dishworth.models.encoders import (
    encode_pictures,
    encode_pictures_for_all,
    encode_texts,
)

# The size limit of a single ONNX file, also used as the broadcast limit.
MAX_MODEL_BYTES = 2 << 30
MODEL = "model.onnx"
TOKENIZER = "tokenizer.json"
PREPROCESSOR = "preprocessor.json"
BATCH_SIZE = 32


class FrozenEncoder:
    """An encoder whose files are broadcast once and parsed once per Python worker.

    `version` combines the name with a digest of the files and is the cache key for its embeddings.
    """

    def __init__(self, files: DataFrame, name: str, config_file: str) -> None:
        paths = {f"{name}/{filename}": filename for filename in (MODEL, config_file)}
        encoder_files = files.filter(col("path").isin(*paths))
        count, total_bytes = encoder_files.agg(
            F.count("*"), F.sum(length("content"))
        ).first()
        if count != len(paths):
            raise ValueError(f"the encoder {name!r} needs the files {list(paths)}")
        if total_bytes > MAX_MODEL_BYTES:
            raise ValueError(f"the encoder {name!r} is too large to broadcast")
        contents = {
            paths[row.path]: bytes(row.content) for row in encoder_files.collect()
        }
        digest = hashlib.sha256(contents[MODEL] + contents[config_file]).hexdigest()
        self.name = name
        self.version = f"{name}-{digest[:12]}"
        self._files = files.sparkSession.sparkContext.broadcast(contents)

    def _loaded(self, filename: str, loader: Callable[[bytes], object]):
        # The broadcast value outlives the task, so cache the parsed objects in it.
        files = self._files.value
        if ("loaded", filename) not in files:
            files["loaded", filename] = loader(files[filename])
        return files["loaded", filename]

    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return self._loaded(
            MODEL, lambda model: onnxruntime.InferenceSession(model, options)
        )


class PictureModel(FrozenEncoder):
    """A vision model whose first input is the image batch and first output is the embedding."""

    def __init__(self, files: DataFrame, name: str) -> None:
        super().__init__(files, name, PREPROCESSOR)
        config = self._loaded(PREPROCESSOR, json.loads)
        self.form = TensorSpec(config["size"], config["mean"], config["std"])
        self.width = self(
            np.ones((1, 3, self.form.size, self.form.size), np.float32)
        ).shape[1]

    def vector(self, content_col: str, batch_size: int = BATCH_SIZE) -> Column:
        return encode_pictures(content_col, self, batch_size, self.form).cast(
            "array<float>"
        )

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        session = self._session()
        outputs = session.run(None, {session.get_inputs()[0].name: tensors})
        return outputs[0].reshape(len(tensors), -1)


def picture_vectors(
    content_col: str, models: Sequence[PictureModel], batch_size: int = BATCH_SIZE
) -> Column:
    """Return an array column with one embedding per model, decoding each image only once."""
    encoders = [(model, model.form) for model in models]
    return encode_pictures_for_all(content_col, encoders, batch_size).cast(
        "array<array<float>>"
    )


class TextModel(FrozenEncoder):
    """A language model whose first output is the embedding, directly or via first-token pooling.

    Texts that exceed the tokenizer's length limit are encoded in consecutive windows, and the
    window embeddings are averaged, weighted by token count.
    """

    def __init__(self, files: DataFrame, name: str) -> None:
        super().__init__(files, name, TOKENIZER)
        self.width = self([""]).shape[1]

    def vector(self, text_col: str, batch_size: int = BATCH_SIZE) -> Column:
        return encode_texts(text_col, self, batch_size).cast("array<float>")

    def token_windows(self, texts: Sequence[str]) -> list[tuple[int, list[int]]]:
        """Return a (text index, token ids) pair for each window."""
        from tokenizers import Tokenizer

        tokenizer = self._loaded(TOKENIZER, Tokenizer.from_buffer)
        tokenizer.no_padding()
        return [
            (text_index, window.ids)
            for text_index, encoding in enumerate(map(tokenizer.encode, texts))
            for window in (encoding, *encoding.overflowing)
        ]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = self.token_windows(texts)
        vectors = np.vstack(
            [
                self._encode_windows(
                    [ids for _, ids in windows[start : start + len(texts)]]
                )
                for start in range(0, len(windows), len(texts))
            ]
        )
        lengths = np.array([[len(ids)] for _, ids in windows])
        offsets = np.searchsorted(
            [text_index for text_index, _ in windows], range(len(texts))
        )
        totals = np.add.reduceat(lengths, offsets)
        return np.add.reduceat(
            np.where(lengths, vectors, 0) * lengths, offsets
        ) / totals.clip(1)

    def _encode_windows(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = [token for window in windows for token in window]
        feeds = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        session = self._session()
        inputs = {
            node.name: feeds[node.name].astype(np.int64)
            for node in session.get_inputs()
        }
        output = session.run(None, inputs)[0]
        return output[:, 0] if output.ndim == 3 else output
