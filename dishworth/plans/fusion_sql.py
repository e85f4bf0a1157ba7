"""DuckDB SQL queries for feature matrices and the saved network's forward pass."""

from dishworth.plans.shared_sql import VALID_ENCODINGS_CTE

_LAYERS_CTE = """
layers AS (
    PIVOT (
        SELECT layer, list({'weights': weights, 'bias': bias} ORDER BY unit) AS units
        FROM head_weights GROUP BY layer
    ) ON layer IN ('txt_proj', 'img_proj', 'gate', 'norm', 'hidden', 'output') USING first(units)
)"""

_GATED_CTE = f"""
{VALID_ENCODINGS_CTE}, {_LAYERS_CTE},
projected AS MATERIALIZED (
    SELECT item_id, encoded_at,
           [greatest(0, u.bias + list_dot_product(u.weights, txt_vec)) FOR u IN txt_proj] AS t,
           [greatest(0, u.bias + list_dot_product(u.weights, img_vec)) FOR u IN img_proj] AS v
    FROM sound, layers
),
scored AS MATERIALIZED (
    SELECT projected.*, [u.bias + list_dot_product(u.weights, t || v) FOR u IN gate] AS a
    FROM projected, layers
),
shares AS MATERIALIZED (
    SELECT *, 1 / (1 + exp(a[2] - a[1])) AS txt_weight, 1 / (1 + exp(a[1] - a[2])) AS img_weight
    FROM scored
),
gated AS MATERIALIZED (
    SELECT *, [x * txt_weight FOR x IN t] || [x * img_weight FOR x IN v] AS fused FROM shares
)"""

FEATURE_MATRICES = f"""
WITH {VALID_ENCODINGS_CTE}
SELECT item_id, split, price_fractional AS label, img_vec || txt_vec AS features
FROM dataset_rows JOIN sound USING (item_id)
WHERE isfinite(price_fractional)
"""

NORMALIZED_FEATURES = f"""
WITH {VALID_ENCODINGS_CTE},
joined AS (SELECT item_id, CAST(txt_vec || img_vec AS DOUBLE[]) AS xs FROM sound)
SELECT item_id, row_mean, row_variance,
       [(x - row_mean) / sqrt(row_variance + 0.00001) FOR x IN xs] AS features
FROM (SELECT *, list_avg(xs) AS row_mean, list_var_pop(xs) AS row_variance FROM joined)
"""

PROJECTED_FEATURES = """
WITH vectors AS (
    SELECT item_id, 'txt_proj' AS layer, txt_vec AS xs, 48 AS width FROM item_encodings
    UNION ALL
    SELECT item_id, 'img_proj', img_vec, 64 FROM item_encodings
),
sound AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len(xs) = width AND len(list_filter(xs, lambda x: isfinite(x))) = width
),
units AS (
    SELECT item_id, layer, unit, greatest(0, bias + list_dot_product(weights, xs)) AS value
    FROM sound JOIN head_weights USING (layer)
)
SELECT item_id,
       list(value ORDER BY unit) FILTER (layer = 'txt_proj') AS txt_features,
       list(value ORDER BY unit) FILTER (layer = 'img_proj') AS img_features
FROM item_encodings LEFT JOIN units USING (item_id)
GROUP BY item_id
"""

GATED_FEATURES = (
    f"WITH {_GATED_CTE} SELECT item_id, txt_weight, img_weight, fused FROM gated"
)

ENCODINGS_WITH_PREDICTIONS = f"""
WITH {_GATED_CTE},
spread AS MATERIALIZED (
    SELECT *, list_avg(fused) AS mean, sqrt(list_var_pop(fused) + 0.00001) AS deviation FROM gated
),
normed AS MATERIALIZED (
    SELECT item_id, encoded_at,
           [(fused[i] - mean) / deviation * norm[i].weights[1] + norm[i].bias
            FOR i IN range(1, 65)] AS xs
    FROM spread, layers
),
activated AS MATERIALIZED (
    SELECT item_id, encoded_at,
           [greatest(0, u.bias + list_dot_product(u.weights, xs)) FOR u IN hidden] AS xs
    FROM normed, layers
)
SELECT item_id, encoded_at,
       output[1].bias + list_dot_product(output[1].weights, xs) AS pred_price
FROM activated, layers
"""

PREDICTED_PRICES = f"SELECT item_id, pred_price FROM ({ENCODINGS_WITH_PREDICTIONS})"
