"""DuckDB SQL equivalents of the exact data quality profiles of the items table."""

from dishworth.plans.shared_sql import IMAGES_CTE

CATEGORY_DOMAINS = f"""
WITH {IMAGES_CTE},
sides AS (
    SELECT 'items' AS side, city, zone FROM menu_items
    UNION SELECT 'coordinates', city, zone FROM zone_coordinates
    UNION SELECT 'images', city, zone FROM pictures
)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS code,
       bool_or(side = 'items') AS in_items, bool_or(side = 'coordinates') AS in_coordinates,
       bool_or(side = 'images') AS in_images
FROM (UNPIVOT sides ON city, zone INTO NAME column_name VALUE category)
GROUP BY column_name, category
"""

DUPLICATE_ITEM_KEYS = """
SELECT city, zone, store, menu_row, count(*) AS row_count, count(DISTINCT file_path) AS files,
       count(DISTINCT name) AS names, count(DISTINCT price_fractional) AS prices,
       min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at
FROM menu_items
GROUP BY city, zone, store, menu_row
HAVING count(*) > 1
"""

PRICE_CHANGES = """
WITH observations AS (
    SELECT city, zone, store, id, crawled_at,
           first(price_fractional ORDER BY file_path DESC, menu_row) AS price
    FROM menu_items WHERE id IS NOT NULL AND isfinite(price_fractional)
    GROUP BY ALL
)
SELECT *, price - previous_price AS price_change
FROM (
    SELECT city, zone, store, id, crawled_at, lag(crawled_at) OVER dish AS previous_crawled_at,
           lag(price) OVER dish AS previous_price, price
    FROM observations
    WINDOW dish AS (PARTITION BY city, zone, store, id ORDER BY crawled_at)
)
WHERE price <> previous_price
"""

JOIN_COVERAGE = f"""
WITH {IMAGES_CTE},
keys AS (
    SELECT city, zone, item_rows, picture_rows
    FROM (SELECT city, zone, store, menu_row, count(*) AS item_rows FROM menu_items GROUP BY ALL)
    FULL JOIN (
        SELECT city, zone, store, menu_row, count(*) AS picture_rows FROM pictures GROUP BY ALL
    ) USING (city, zone, store, menu_row)
)
SELECT city, zone, CAST(coalesce(sum(item_rows), 0) AS BIGINT) AS item_rows,
       count(item_rows) AS item_keys, count(item_rows * picture_rows) AS matched_keys,
       CAST(coalesce(sum(picture_rows) FILTER (item_rows IS NULL), 0) AS BIGINT) AS orphan_images,
       CAST(coalesce(sum(item_rows * picture_rows), 0) AS BIGINT) AS joined_rows,
       coalesce(bool_or(isfinite(lat) AND isfinite(lon)), false) AS has_coordinates
FROM keys LEFT JOIN zone_coordinates USING (city, zone)
GROUP BY city, zone
"""
