"""A seeded train, dev and test split with exact sizes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from dishworth.operators.batches import create_local_dataframe
from dishworth.operators.shuffling import ROW_ID_COLUMNS, random_sort_key, with_row_id
from dishworth.session import run_concurrently

TRAIN, DEV, TEST = SPLITS = ("train", "dev", "test")

SEED = 42
RATIO_TOLERANCE = 1e-7
BITS_PER_PASS = 12
MAX_KEYS_TO_COLLECT = 20_000

_REPORT_SCHEMA = """
    split string, row_count bigint, expected_rows bigint, as_expected boolean,
    item_ids bigint, shared_item_ids bigint
"""


@dataclass(frozen=True)
class SplitRatios:
    """The fraction of rows in each split. Unspecified ratios divide the remainder evenly."""

    train: float | None = 0.7
    dev: float | None = None
    test: float | None = None

    def __post_init__(self) -> None:
        ratios = {name: getattr(self, name) for name in SPLITS}
        missing = [name for name, ratio in ratios.items() if ratio is None]
        if TRAIN in missing and len(missing) > 1:
            raise ValueError("give the train ratio, or both the dev and the test ratio")
        remainder = 1.0
        for name in SPLITS:
            if name not in missing:
                remainder -= _validate_ratio(name, ratios[name])
        if not missing and abs(remainder) > RATIO_TOLERANCE:
            raise ValueError(f"the ratios must sum to 1, not {1 - remainder}")
        if missing and remainder <= RATIO_TOLERANCE:
            raise ValueError(
                f"the given ratios leave nothing for {' and '.join(missing)}"
            )
        for name in missing:
            object.__setattr__(self, name, remainder / len(missing))

    def sizes(self, num_rows: int) -> dict[str, int]:
        train_size = int(num_rows * self.train)
        dev_size = min(int(num_rows * self.dev), num_rows - train_size)
        return {
            TRAIN: train_size,
            DEV: dev_size,
            TEST: num_rows - train_size - dev_size,
        }


def _validate_ratio(name: str, ratio: object) -> float:
    if not isinstance(ratio, float) or not 0 < ratio < 1:
        raise ValueError(
            f"the {name} ratio must lie strictly between 0 and 1, not {ratio!r}"
        )
    return ratio


def in_split(split: str) -> Column:
    return col("split") == split


def assign_exact_splits(
    df: DataFrame,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
    clustered_by: Sequence[str] = (),
) -> DataFrame:
    """Add `split`, with exactly `ratios.sizes(n)` rows each. Duplicates are assigned independently.

    Each row gets a random sort key; the lowest keys go to train, the next to dev. To avoid a global
    sort, only the two boundary keys are located, and each row is compared against them. For
    `clustered_by`, see `with_row_id`.
    """
    keyed_df = (
        with_row_id(df, clustered_by)
        .withColumn("_lot", random_sort_key(seed))
        .drop(*ROW_ID_COLUMNS)
    )
    keys_df = keyed_df.select("_lot.*")
    prefix_counts = count_by_prefix(keys_df, BITS_PER_PASS)
    total_rows = sum(count for _, count in prefix_counts)
    sizes = ratios.sizes(total_rows)

    def is_in_lowest_n(n: int) -> Column:
        if n in (0, total_rows):
            return lit(n > 0)
        high, low = find_nth_sort_key(keys_df, n, prefix_counts)
        return col("_lot") < expr(f"named_struct('high', {high}L, 'low', {low}L)")

    boundary_searches = [
        partial(is_in_lowest_n, n) for n in (sizes[TRAIN], total_rows - sizes[TEST])
    ]
    is_train, is_not_test = run_concurrently(df.sparkSession, boundary_searches)
    split = when(is_train, TRAIN).when(is_not_test, DEV).otherwise(TEST)
    return keyed_df.withColumn("split", split).drop("_lot")


def build_split_report(dataset_df: DataFrame, ratios: SplitRatios) -> DataFrame:
    """Report each split's actual and expected row counts, and its id overlap with other splits.

    Splitting is by row, not by id, so an id with several rows can leak between train and test.
    """
    split_counts = {split: count_if(in_split(split)) for split in SPLITS}
    item_counts_df = dataset_df.groupBy("item_id").agg(
        F.count("*").alias("rows"),
        *[count.alias(split) for split, count in split_counts.items()],
    )

    def aggregate_split_stats(split: str) -> Column:
        rows_in_split = col(split)
        is_shared = (rows_in_split > 0) & (rows_in_split < col("rows"))
        return struct(
            zeroifnull(F.sum(rows_in_split)),
            count_if(rows_in_split > 0),
            count_if(is_shared),
        )

    total_rows, *split_stats = item_counts_df.agg(
        zeroifnull(F.sum("rows")), *map(aggregate_split_stats, SPLITS)
    ).first()
    report_rows = [
        (split, actual, expected, actual == expected, num_ids, num_shared_ids)
        for (split, expected), (actual, num_ids, num_shared_ids) in zip(
            ratios.sizes(total_rows).items(), split_stats
        )
    ]
    return create_local_dataframe(dataset_df.sparkSession, report_rows, _REPORT_SCHEMA)


def find_nth_sort_key(
    keys_df: DataFrame,
    rank: int,
    prefix_counts: Sequence[tuple[int, int]],
    prefix_bits: int = BITS_PER_PASS,
    lots_to_fetch: int = MAX_KEYS_TO_COLLECT,
) -> tuple[int, int]:
    """Return the sort key at zero-based `rank`, given the key count per `prefix_bits`-bit prefix.

    Each radix selection pass narrows the search 4,096-fold, until few enough keys remain to collect.
    """
    for prefix, count in prefix_counts:
        if rank < count:
            break
        rank -= count
    keys_df = keys_df.filter(shiftright("high", 64 - prefix_bits) == prefix)
    if count <= lots_to_fetch or prefix_bits + BITS_PER_PASS > 64:
        return tuple(sorted(keys_df.collect())[rank])
    prefix_bits += BITS_PER_PASS
    return find_nth_sort_key(
        keys_df, rank, count_by_prefix(keys_df, prefix_bits), prefix_bits, lots_to_fetch
    )


def count_by_prefix(keys_df: DataFrame, prefix_bits: int) -> list[tuple[int, int]]:
    return sorted(
        keys_df.groupBy(shiftright("high", 64 - prefix_bits)).count().collect()
    )
