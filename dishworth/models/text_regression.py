"""Bag-of-words price regression on menu text, implemented as a single MLlib pipeline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    explode,
    expr,
    stddev_pop,
)

from dishworth.functions.text import WORD
from dishworth.models.linear import ITERATIVE_SOLVER_PARAMS

# Hash buckets per distinct word, sized to keep collisions rare.
BUCKETS_PER_WORD = 16
# Limits memory use: each training task holds a gradient with one value per bucket.
MAX_BUCKETS = 1 << 22


def fit_text_regression(df: DataFrame, pseudo_count: float = 4) -> PipelineModel:
    """Regress `label` on the presence of lowercased words in `txt`. The model adds `pred_price`.

    The ridge penalty acts as `pseudo_count` extra observations of each word with zero effect.
    """
    num_rows, label_std = df.agg(count("*"), stddev_pop("label")).first()
    if not num_rows:
        raise ValueError("there are no priced train rows to fit on")
    tokens = f"regexp_extract_all(lower(coalesce(txt, '')), r'{WORD}', 0)"
    vocab_size = (
        df.select(explode(expr(tokens))).agg(approx_count_distinct("col")).first()[0]
    )
    num_buckets = min(1 << (BUCKETS_PER_WORD * vocab_size).bit_length(), MAX_BUCKETS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {tokens} AS tokens FROM __THIS__"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_buckets,
            binary=True,
        ),
        LinearRegression(
            predictionCol="pred_price",
            # MLlib divides the penalty by the label's standard deviation.
            regParam=pseudo_count / num_rows * label_std,
            **ITERATIVE_SOLVER_PARAMS,
        ),
    ]
    return Pipeline(stages=stages).fit(df)
