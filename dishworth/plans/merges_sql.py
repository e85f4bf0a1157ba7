"""DuckDB SQL query for the refreshed dataset release."""

from dishworth.plans.shared_sql import ITEM_ID_EXPR, ITEM_TEXT_EXPR, IMAGES_CTE

REFRESHED_RELEASE = f"""
WITH {IMAGES_CTE},
released AS (
    SELECT * FROM dataset_rows
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY img_path DESC, split DESC, price_fractional DESC NULLS LAST, txt DESC NULLS LAST
    ) = 1
),
fresh AS (
    SELECT {ITEM_ID_EXPR} AS item_id, img_path, price_fractional, {ITEM_TEXT_EXPR} AS txt
    FROM menu_items JOIN pictures USING (city, zone, store, menu_row)
    QUALIFY row_number() OVER (
        PARTITION BY city, zone, store, menu_row
        ORDER BY crawled_at DESC, file_path DESC, img_path DESC
    ) = 1
)
SELECT fresh.*, coalesce(split, 'train') AS split,
       CASE WHEN split IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh LEFT JOIN released USING (item_id)
UNION ALL
SELECT item_id, img_path, price_fractional, txt, split, 'kept'
FROM released ANTI JOIN fresh USING (item_id)
"""
