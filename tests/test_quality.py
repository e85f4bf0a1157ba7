"""Tests that compare approximate data profiles with exact counts."""

from collections import defaultdict

import numpy as np

from dishworth.plans import quality
from tests.brute_force import item_key
from tests.support import (
    assert_same_rows,
    read_input_rows,
    is_finite,
    collect_rows,
    write_inputs,
)


def test_price_quantiles_are_within_rank_error_bounds(spark, data_dir):
    prices_by_group = defaultdict(list)
    for item in read_input_rows(data_dir, "menu_items"):
        if is_finite(price := item["price_fractional"]):
            city, zone = item["city"], item["zone"]
            for group in (("zone", city, zone), ("city", city, "*"), ("all", "*", "*")):
                prices_by_group[group].append(price)
    rows = quality.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(prices_by_group)
    for row in rows:
        prices = np.array(prices_by_group[row[:3]])
        assert row.priced_rows == len(prices) and list(row[4:]) == sorted(row[4:])
        for quantile, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[4:]):
            assert value in prices
            assert (prices < value).sum() <= (quantile + 0.005) * len(prices) + 1
            assert (prices <= value).sum() >= (quantile - 0.005) * len(prices) - 1


def assert_close_to_exact_counts(estimates: list[dict], items: list[dict]) -> None:
    assert {row["city"] for row in estimates} == {
        "*",
        *(item["city"] for item in items),
    }
    for row in estimates:
        group = [
            item
            for item in items
            if row["level"] == "all" or item["city"] == row["city"]
        ]
        distinct_keys = {
            "stores": {item_key(item)[:3] for item in group},
            "item_keys": set(map(item_key, group)),
            "dish_ids": {item.get("id") for item in group} - {None},
        }
        assert row["row_count"] == len(group)
        assert all(
            abs(row[name] - len(keys)) <= 0.02 * len(keys)
            for name, keys in distinct_keys.items()
        )


def test_approx_key_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_rows(quality.approx_key_counts(spark, data_dir))
    assert_close_to_exact_counts(estimates, read_input_rows(data_dir, "menu_items"))


def test_duplicates_do_not_change_high_cardinality_estimates(spark, tmp_path):
    items = [
        {"city": city, "zone": "z", "store": str(n % 997), "menu_row": n}
        for city, size in (("small", 5), ("middling", 45_000), ("large", 150_000))
        for n in range(size)
    ]
    estimates = collect_rows(
        quality.approx_key_counts(spark, write_inputs(tmp_path, menu_items=items))
    )
    assert_close_to_exact_counts(estimates, items)
    for part in range(3):
        write_inputs(tmp_path, menu_items=items[::-1][part::3])
    expected = [row | {"row_count": 2 * row["row_count"]} for row in estimates]
    assert_same_rows(quality.approx_key_counts(spark, str(tmp_path)), expected)
