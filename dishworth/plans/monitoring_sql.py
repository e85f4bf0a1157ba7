"""DuckDB SQL queries for analyzing training logs."""

from dishworth.plans.shared_sql import VALIDATION_CURVES_CTE

EPOCH_LOSSES = """
SELECT run_id, model, epoch, metric, count(*) AS batches,
       count(*) FILTER (isfinite(loss)) AS finite_batches,
       avg(loss) FILTER (isfinite(loss)) AS batch_mean,
       sum(loss * batch_rows) FILTER (isfinite(loss) AND batch_rows > 0)
           / sum(batch_rows) FILTER (isfinite(loss) AND batch_rows > 0) AS row_mean
FROM (SELECT DISTINCT * FROM training_log)
WHERE metric IN ('train_loss', 'val_loss')
GROUP BY ALL
"""

RUNNING_BEST = f"""
WITH {VALIDATION_CURVES_CTE}
SELECT *, coalesce(val_loss < previous_best, true) AS improved,
       CASE WHEN val_loss < previous_best THEN previous_best - val_loss END AS improvement,
       least(val_loss, previous_best) AS best_loss
FROM (
    SELECT *, min(val_loss) OVER (
        PARTITION BY run_id, model ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best
    FROM curves
)
"""

EARLY_STOPS = f"""
WITH waits AS (
    SELECT *, NOT bool_or(improved) OVER (
        PARTITION BY run_id, model ORDER BY epoch ROWS 9 PRECEDING
    ) AS exhausted
    FROM ({RUNNING_BEST})
),
stops AS (
    SELECT *, min(epoch) FILTER (exhausted) OVER (PARTITION BY run_id, model) AS stop_epoch
    FROM waits
)
SELECT run_id, model, count(*) AS epochs, stop_epoch,
       max(epoch) FILTER (improved AND epoch <= coalesce(stop_epoch, epoch)) AS best_epoch,
       min(val_loss) FILTER (epoch <= coalesce(stop_epoch, epoch)) AS best_loss
FROM stops
GROUP BY run_id, model, stop_epoch
"""

BOOSTING_STOPS = """
WITH scores AS (
    SELECT *, coalesce(loss < min(loss) OVER (
        PARTITION BY run_id, model, trial ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS improved
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE metric = 'dev_rmse' AND batch = 0 AND isfinite(loss)
),
waits AS (
    SELECT *, CAST(epoch AS BIGINT) - max(epoch) FILTER (improved) OVER (
        PARTITION BY run_id, model, trial ORDER BY epoch
    ) AS waited
    FROM scores
),
stops AS (
    SELECT *,
           min(epoch) FILTER (waited >= 10) OVER (PARTITION BY run_id, model, trial) AS stop_round
    FROM waits
)
SELECT *, best_round + 1 AS trees_kept
FROM (
    SELECT run_id, model, trial, count(*) AS rounds, stop_round,
           max(epoch) FILTER (improved AND epoch <= coalesce(stop_round, epoch)) AS best_round,
           min(loss) FILTER (epoch <= coalesce(stop_round, epoch)) AS best_score
    FROM stops
    GROUP BY run_id, model, trial, stop_round
)
"""

GRID_RESULTS = """
WITH scores AS (
    SELECT run_id, model, trial, min(loss) AS best_score
    FROM training_log
    WHERE metric = 'dev_rmse' AND isfinite(loss) AND trial BETWEEN 0 AND 449
    GROUP BY ALL
),
trials AS (
    SELECT *, CAST(unnest(range(450)) AS INTEGER) AS trial
    FROM (SELECT DISTINCT run_id, model FROM scores)
)
SELECT run_id, model, trial,
       CAST([0.5, 0.6, 0.7, 0.8, 0.9, 1][trial // 75 + 1] AS DOUBLE) AS colsample,
       CAST([0.01, 0.05, 0.1, 0.2, 0.3][trial // 15 % 5 + 1] AS DOUBLE) AS eta,
       [4, 5, 6, 7, 8][trial // 3 % 5 + 1] AS max_depth,
       CAST([0.8, 0.9, 1][trial % 3 + 1] AS DOUBLE) AS subsample,
       best_score,
       row_number() OVER (
           PARTITION BY run_id, model ORDER BY best_score NULLS LAST, trial
       ) = 1 AS is_best
FROM trials LEFT JOIN scores USING (run_id, model, trial)
"""
