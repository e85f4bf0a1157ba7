"""DuckDB reference queries for the crawl streams' results once all input has been processed."""

from dishworth.plans.shared_sql import ITEM_ID_EXPR, ITEM_TEXT_EXPR, IMAGES_CTE

LATEST_ITEMS_SQL = """
SELECT city, zone, store, menu_row, file_path, crawled_at,
       min(crawled_at) OVER item AS first_crawled_at, name, description, price_fractional
FROM menu_items
WINDOW item AS (PARTITION BY city, zone, store, menu_row)
QUALIFY row_number() OVER (item ORDER BY crawled_at DESC, file_path DESC) = 1
"""

ITEMS_WITH_PICTURES_SQL = f"""
WITH {IMAGES_CTE},
items AS (
    SELECT DISTINCT *, string_split(file_path, '/')[-3] AS job,
           string_split(file_path, '/')[-2] AS time
    FROM menu_items
)
SELECT file_path, menu_row, img_path, {ITEM_ID_EXPR} AS item_id, {ITEM_TEXT_EXPR} AS txt,
       price_fractional, lat, lon
FROM items
JOIN pictures USING (city, zone, store, menu_row, job, time)
LEFT JOIN zone_coordinates USING (city, zone)
"""

PICTURE_ARRIVALS_SQL = f"""
WITH {IMAGES_CTE}
SELECT city, to_timestamp(floor(epoch(modified_at) / 3600) * 3600) AS hour_start,
       count(*) AS images, count(*) FILTER (size_bytes = 0) AS empty_images,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM pictures
GROUP BY ALL
"""
