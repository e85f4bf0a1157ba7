"""Row filters in disjunctive normal form (DNF): an OR of groups of ANDed conditions."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

Condition = tuple[str, str, Any]
DnfFilters = Sequence[Sequence[Condition]]

_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_MEMBERSHIP_OPERATORS = ("in", "not in")


def select_where(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    filters: DnfFilters | None = None,
) -> DataFrame:
    """Select `columns` from the rows matching `filters`, defaulting to all columns and rows.

    A condition is `(column, operator, value)`. Nulls and NaNs never match. The filter is a plain
    predicate, so it supports partition and row group pruning.
    """
    columns = df.columns if columns is None else columns
    _require_columns(df, columns)
    if filters is not None:
        conjunctions = [
            reduce(
                operator.and_,
                [_build_predicate(df, *condition) for condition in group],
                lit(True),
            )
            for group in filters
        ]
        df = df.filter(reduce(operator.or_, conjunctions, lit(False)))
    return df.select(*columns)


def _build_predicate(df: DataFrame, name: str, op: str, value: Any) -> Column:
    _require_columns(df, [name])
    column = col(name)
    if op in _COMPARISON_OPERATORS:
        predicate = _COMPARISON_OPERATORS[op](column, lit(value))
    elif op not in _MEMBERSHIP_OPERATORS:
        raise ValueError(
            f"unknown operator {op!r}; use {[*_COMPARISON_OPERATORS, *_MEMBERSHIP_OPERATORS]}"
        )
    elif not isinstance(value, (list, tuple, set, frozenset)):
        raise ValueError(f"{op!r} takes a list of values, not {value!r}")
    else:
        is_member = column.isin([entry for entry in value if entry is not None])
        predicate = is_member if op == "in" else ~is_member & column.isNotNull()
    is_floating = dict(df.dtypes)[name] in ("float", "double")
    # Spark orders NaN above infinity. Unlike isnan, a comparison can be pushed down to the scan.
    return predicate & (column <= math.inf) if is_floating else predicate


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in df.columns]:
        raise ValueError(f"unknown columns {unknown}; the table has {df.columns}")
