"""Validation and arithmetic for numeric columns and vectors stored as arrays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    isnotnull,
    lit,
    size,
    split,
    sqrt,
    try_divide,
    when,
    zip_with,
)

# A KLL sketch of this size has a rank error of at most about 0.07 percent.
QUANTILE_SKETCH_SIZE = 4096


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity.
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def is_sound(vector: Column | str, dim: int) -> Column:
    """Return true if the vector has exactly `dim` elements, all finite. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    is_complete = (size(vector) == dim) & ~array_contains(
        vector, lit(math.nan).cast("float")
    )
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_complete & is_bounded, lit(False))


def constant_vector(values: Sequence[float]) -> Column:
    """Build an array of doubles from a single literal, regardless of its length."""
    text = ",".join(repr(float(value)) for value in values)
    return split(lit(text), ",").cast("array<double>")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors; null if either is null or all zeros."""
    return try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def squared_error(actual: str = "true_price", predicted: str = "pred_price") -> Column:
    error = col(actual) - col(predicted)
    return error * error
