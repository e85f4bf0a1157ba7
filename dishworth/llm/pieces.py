"""SentencePiece encoding and decoding of documents, in one pass without a shuffle."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from dishworth.llm.arrays import map_texts
from dishworth.llm.piece_model import PieceModel
from dishworth.llm.transducer import PieceTransducer
from dishworth.storage import filesystem

DEFAULT_MODEL = "piece_bpe_32k.model"
# Repeated words are encoded once per block, so larger blocks save work, but a block needs about
# 50 times its size in memory.
BLOCK_BYTES = 768 << 10


def load_transducer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTransducer:
    """Load and compile a model on the driver, from any file system the session can access.

    Defaults to DEFAULT_MODEL in the local directory set by the TOKENIZER_DIR environment variable.
    """
    if model_path is None:
        model_path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
        )
    return PieceTransducer(PieceModel.parse(filesystem.read_bytes(spark, model_path)))


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether decoding reproduces the text).

    Token IDs match SentencePiece's output for the full text, without BOS or EOS tokens. Strings
    such as `</s>` are treated as plain text. Null or empty text has no tokens. The round trip fails
    only when the model is lossy: it reads U+2581 as a space, applies its character map, trims
    spaces, or encounters an unknown character without byte fallback. Duplicate rows are encoded
    identically, and existing columns with these three names are overwritten.
    """

    def encode(texts: pa.Array) -> pa.Array:
        token_ids = transducer.encode(texts)
        fields = {
            "token_ids": token_ids,
            "n_tokens": np.diff(token_ids.offsets).astype(np.int64),
            "round_trip": pc.equal(
                transducer.decode(token_ids), texts.cast(pa.binary())
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    encoded = map_texts("text", encode, schema, BLOCK_BYTES)
    output_cols = ("token_ids", "n_tokens", "round_trip")
    return docs.withColumns({name: encoded[name] for name in output_cols})


def decode_token_ids(token_ids: Column | str, transducer: PieceTransducer) -> Column:
    """Decode token IDs to text. Null arrays become empty strings; invalid UTF-8 becomes U+FFFD."""

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return transducer.decode(batch)

    return make_valid_utf8(decode(token_ids).cast("string"))
