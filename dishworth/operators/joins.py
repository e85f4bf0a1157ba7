"""Declarative joins, and key profiling to detect unmatched rows and fan-out before joining."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from dishworth.operators.ordering import with_position
from dishworth.operators.skew import skew_join


@dataclass(frozen=True)
class JoinSide:
    """A join input: its selected columns, its join keys, and whether keys may be duplicated."""

    rows: DataFrame
    columns: Sequence[str]
    join_on: Sequence[str]
    repeats: bool = True

    def __post_init__(self) -> None:
        if undeclared := [name for name in self.join_on if name not in self.columns]:
            raise ValueError(
                f"join columns {undeclared} are not among the declared columns"
            )
        if missing := [name for name in self.columns if name not in self.rows.columns]:
            raise ValueError(f"the table has no columns {missing}")


def left_join_all(sides: Sequence[JoinSide]) -> DataFrame:
    """Left-join each remaining table to the first on the join keys the two share."""
    if len(sides) < 2:
        raise ValueError("a join takes at least two tables")
    left_side, *right_sides = sides
    joined = left_side.rows.select(*left_side.columns)
    for side in right_sides:
        join_keys = [name for name in left_side.join_on if name in side.join_on]
        if not join_keys:
            raise ValueError(
                f"{list(side.join_on)} shares no join column with the first table"
            )
        right_df = side.rows.select(*side.columns)
        joined = skew_join(joined, right_df, join_keys, "left", side.repeats)
    return joined


def union_tables(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the tables by column name, recording each row's table name in `source_column`."""
    tagged = [
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def count_rows_per_key(
    tables: Mapping[str, DataFrame], key: Sequence[str]
) -> DataFrame:
    """Count rows per key across all tables, with one count column named after each table."""
    keys = union_tables({name: df.select(*key) for name, df in tables.items()}, "_side")
    counts = [count_if(col("_side") == name).alias(name) for name in tables]
    return keys.groupBy(*key).agg(*counts)


def unify_categories(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Give each distinct value of the string columns a shared `code` and `in_NAME` table flags."""
    values = count_rows_per_key(tables, columns).unpivot(
        list(tables), columns, "column_name", "category"
    )
    flags = {f"in_{name}": F.max(name) > 0 for name in tables}
    categories = values.groupBy("column_name", "category").agg(
        *[flag.alias(name) for name, flag in flags.items()]
    )
    encoded = with_position(
        categories, ["category"], within=["column_name"], name="code"
    )
    return encoded.select("column_name", "category", col("code").cast("int"), *flags)
