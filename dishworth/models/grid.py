"""Parameter grids, with the same trial numbering for running a search and reading its log."""

import math
from collections.abc import Mapping
from itertools import islice, product

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit


class ParameterGrid:
    """The first `max_iter` parameter combinations, with the last parameter varying fastest."""

    def __init__(self, values: Mapping[str, object], max_iter: int = 1000) -> None:
        self.values = {
            name: list(choices) if isinstance(choices, (list, tuple)) else [choices]
            for name, choices in values.items()
        }
        self.size = min(math.prod(map(len, self.values.values())), max_iter)
        if self.size < 1:
            raise ValueError("the grid has no combination to try")

    def combinations(self) -> list[dict]:
        selected = islice(product(*self.values.values()), self.size)
        return [dict(zip(self.values, combination)) for combination in selected]

    def columns(self, trial: Column) -> list[Column]:
        """Return one column per parameter, holding its value for trial number `trial`."""
        columns, stride = [], 1
        for name, choices in reversed(self.values.items()):
            index = (floor(trial / stride) % len(choices)).cast("int")
            columns.insert(0, get(lit(choices), index).alias(name))
            stride *= len(choices)
        return columns
