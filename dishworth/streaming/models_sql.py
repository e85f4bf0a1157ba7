"""DuckDB reference query for the training status once all losses have been processed."""

from dishworth.plans.shared_sql import VALIDATION_CURVES_CTE

TRAINING_STATUS_SQL = f"""
WITH {VALIDATION_CURVES_CTE},
marked AS (
    SELECT *,
           first(epoch) OVER (PARTITION BY run_id, model ORDER BY val_loss, epoch) AS best_epoch
    FROM curves
)
SELECT run_id, model, count(*) AS epochs, max(epoch) AS last_epoch,
       arg_max(val_loss, epoch) AS last_loss, best_epoch, min(val_loss) AS best_loss,
       count(*) FILTER (epoch > best_epoch) AS epochs_since_best,
       count(*) FILTER (epoch > best_epoch) >= 10 AS stalled
FROM marked
GROUP BY run_id, model, best_epoch
"""
