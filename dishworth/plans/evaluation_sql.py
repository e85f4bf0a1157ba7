"""DuckDB SQL queries for scoring, auditing and comparing submissions."""

_SCORED_CTE = """
scored AS (
    SELECT *, (true_price - pred_price) * (true_price - pred_price) AS squared_error
    FROM submissions WHERE isfinite(true_price) AND isfinite(pred_price)
)"""

BASELINE_SCORES = """
WITH prices AS (
    SELECT split, CASE WHEN isfinite(price_fractional) THEN price_fractional END AS price
    FROM dataset_rows
)
SELECT split, count(*) AS row_count, count(price) AS priced_rows, baseline,
       avg((price - baseline) ** 2) AS mse, sqrt(avg((price - baseline) ** 2)) AS rmse
FROM (SELECT *, (SELECT avg(price) FROM prices WHERE split = 'train') AS baseline FROM prices)
GROUP BY split, baseline
"""

MODEL_SCORES = f"""
WITH {_SCORED_CTE}
SELECT run_id, model, row_count, coalesce(scored_rows, 0) AS scored_rows, mse, sqrt(mse) AS rmse,
       CASE WHEN mse IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY run_id ORDER BY round(sqrt(mse), 3) NULLS LAST, model
       ) AS INTEGER) END AS run_rank
FROM (SELECT run_id, model, count(*) AS row_count FROM submissions GROUP BY ALL)
LEFT JOIN (
    SELECT run_id, model, count(*) AS scored_rows, avg(squared_error) AS mse
    FROM scored GROUP BY ALL
) USING (run_id, model)
"""

SUBMISSION_AUDIT = """
WITH test AS (SELECT item_id, price_fractional FROM dataset_rows WHERE split = 'test'),
checked AS (
    SELECT *, (SELECT count(*) FROM test WHERE test.item_id = s.item_id) AS test_rows,
           EXISTS (
               SELECT 1 FROM test
               WHERE test.item_id = s.item_id AND price_fractional IS NOT DISTINCT FROM true_price
           ) AS label_fits,
           row_number() OVER (PARTITION BY run_id, model, item_id) AS nth
    FROM submissions s
),
counted AS (
    SELECT run_id, model, count(*) AS row_count,
           (SELECT count(DISTINCT item_id) FROM test)
               - count(DISTINCT item_id) FILTER (test_rows > 0) AS missing_items,
           count(*) FILTER (test_rows = 0) AS foreign_rows,
           count(*) FILTER (test_rows > 0 AND nth > test_rows) AS surplus_rows,
           count(*) FILTER (test_rows > 0 AND NOT label_fits) AS wrong_labels,
           count(*) FILTER (isfinite(pred_price) IS NOT TRUE) AS bad_predictions
    FROM checked GROUP BY run_id, model
)
SELECT *,
       missing_items + foreign_rows + surplus_rows + wrong_labels + bad_predictions = 0 AS passed
FROM counted
"""

ERRORS_BY_CITY = f"""
WITH {_SCORED_CTE},
errors AS (
    SELECT run_id, model, split_part(item_id, '_', 1) AS city, count(*) AS scored_rows,
           avg(pred_price - true_price) AS bias, sqrt(avg(squared_error)) AS rmse
    FROM scored GROUP BY ALL
)
SELECT errors.*, baseline_rmse, rmse / nullif(baseline_rmse, 0) AS rmse_ratio
FROM errors
LEFT JOIN (
    SELECT run_id, city, rmse AS baseline_rmse FROM errors WHERE model = 'mean_baseline'
) USING (run_id, city)
"""

MODEL_PAIRS = f"""
WITH {_SCORED_CTE},
errors AS (SELECT run_id, model, item_id, max(squared_error) AS worst FROM scored GROUP BY ALL)
SELECT run_id, a.model AS model_a, b.model AS model_b, count(*) AS shared_items,
       avg(a.worst) AS mse_a, avg(b.worst) AS mse_b,
       count(*) FILTER (a.worst < b.worst) AS wins_a,
       count(*) FILTER (a.worst > b.worst) AS wins_b,
       count(*) FILTER (a.worst = b.worst) AS ties
FROM errors a JOIN errors b USING (run_id, item_id)
WHERE a.model < b.model
GROUP BY ALL
"""
