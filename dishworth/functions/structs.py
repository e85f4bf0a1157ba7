"""Flatten nested structs and derive column names from their fields."""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class LeafField:
    """A non-struct field in a nested schema."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def name(self) -> str:
        return "_".join(self.path)

    def of(self, record: Column) -> Column:
        """Extract this field from `record`, returning null if any parent struct is null."""
        return reduce(
            lambda parent, field_name: parent.getField(field_name), self.path, record
        )


def leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> list[LeafField]:
    leaves = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaves += leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            leaves.append(LeafField((*parent_path, field.name), field.dataType))
    return leaves


def column_name(field_name: str) -> str:
    """Convert a field name to snake_case, e.g. `priceDiscounted_code` to `price_discounted_code`."""
    return re.sub("[A-Z]", lambda match: "_" + match.group().lower(), field_name)


def flatten_struct(record: Column, schema: StructType) -> list[Column]:
    """Return one column per leaf field, joining nested names with `_`. Arrays are not exploded."""
    return [
        leaf.of(record).alias(column_name(leaf.name)) for leaf in leaf_fields(schema)
    ]
