"""DuckDB SQL equivalent of the baseline model's submission."""

BASELINE_PREDICTIONS = """
SELECT item_id, price_fractional AS true_price,
       (SELECT avg(price_fractional) FROM dataset_rows
        WHERE split = 'train' AND isfinite(price_fractional)) AS pred_price
FROM dataset_rows
WHERE split = 'test'
"""
