"""DuckDB reference queries for the jobs that build and read datasets."""

from dishworth.plans.interim_sql import FULL_TABLE
from dishworth.plans.shared_sql import ITEM_ID_EXPR, ITEM_TEXT_EXPR, IMAGES_CTE

ROWS_WITH_IMAGES_BEFORE_SPLIT = f"""
SELECT {ITEM_ID_EXPR} AS item_id, img_path, price_fractional, lat, lon, {ITEM_TEXT_EXPR} AS txt
FROM ({FULL_TABLE})
WHERE img_path IS NOT NULL
"""

ROWS_WITH_DESCRIPTIONS_BEFORE_SPLIT = f"""
SELECT {ITEM_ID_EXPR} AS item_id, img_path, price_fractional, lat, lon,
       name || ' ' || description AS txt
FROM ({FULL_TABLE})
WHERE description IS NOT NULL
"""

LATEST_CRAWL_ROWS_BEFORE_SPLIT = f"""
WITH {IMAGES_CTE},
latest AS (
    SELECT DISTINCT *, string_split(file_path, '/')[-3] AS job,
           string_split(file_path, '/')[-2] AS time
    FROM menu_items
    QUALIFY rank() OVER (
        PARTITION BY city, zone, store ORDER BY crawled_at DESC, file_path DESC
    ) = 1
)
SELECT {ITEM_ID_EXPR} AS item_id, max(img_path) AS img_path, price_fractional, lat, lon,
       {ITEM_TEXT_EXPR} AS txt
FROM latest
JOIN pictures USING (city, zone, store, menu_row, job, time)
LEFT JOIN zone_coordinates USING (city, zone)
GROUP BY ALL
"""

SPLIT_CHECK = """
WITH sizes AS (
    SELECT count(*) AS n, floor(n * CAST(0.7 AS DOUBLE)) AS train,
           floor(n * ((1 - CAST(0.7 AS DOUBLE)) / 2)) AS dev
    FROM dataset_rows
),
expected AS (
    SELECT unnest(['train', 'dev', 'test']) AS split,
           CAST(unnest([train, dev, n - train - dev]) AS BIGINT) AS expected_rows
    FROM sizes
),
marked AS (SELECT *, count(DISTINCT split) OVER (PARTITION BY item_id) AS splits FROM dataset_rows)
SELECT split, count(item_id) AS row_count, expected_rows,
       count(item_id) = expected_rows AS as_expected, count(DISTINCT item_id) AS item_ids,
       count(DISTINCT item_id) FILTER (splits > 1) AS shared_item_ids
FROM expected LEFT JOIN marked USING (split)
GROUP BY split, expected_rows
"""

TRAIN_CORPUS = """
SELECT item_id, txt AS line FROM dataset_rows WHERE split = 'train' AND txt IS NOT NULL
"""

ROWS_UNDER_REVIEW = """
SELECT item_id, split, price_fractional, txt
FROM dataset_rows
WHERE NOT isnan(price_fractional) AND (
    (split = 'train' AND price_fractional >= 1000)
    OR (split IN ('dev', 'test') AND lat < 42 AND price_fractional NOT IN (0, 500))
    OR (split <> 'test' AND lon > 13 AND NOT isnan(lon) AND price_fractional <= 300)
)
"""

SUBMITTED_ITEMS = """
SELECT item_id, img_path, price_fractional, lat, lon, txt, split,
       count(split) OVER (PARTITION BY item_id) AS matches
FROM (SELECT DISTINCT item_id FROM submissions)
LEFT JOIN dataset_rows USING (item_id)
"""

SPLIT_POSITIONS = """
SELECT split,
       row_number() OVER (
           PARTITION BY split ORDER BY item_id, img_path, price_fractional NULLS FIRST
       ) - 1 AS position,
       item_id, img_path, price_fractional AS label
FROM dataset_rows
"""

SAMPLES = """
SELECT item_id, split, txt, [lat, lon] AS coords, price_fractional AS label,
       octet_length(content) AS image_bytes
FROM dataset_rows LEFT JOIN image_files ON path = img_path
"""
