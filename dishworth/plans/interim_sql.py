"""DuckDB SQL queries for the interim tables."""

from dishworth.plans.shared_sql import IMAGES_CTE

IMAGES_TABLE = f"""
WITH {IMAGES_CTE}
SELECT img_path, city, zone, store, menu_row, format FROM pictures
"""

ZONE_STATUS = """
SELECT city, zone, CASE WHEN located THEN lat END AS lat, CASE WHEN located THEN lon END AS lon,
       CASE WHEN located THEN 'found' WHEN asked THEN 'no_hit' ELSE 'pending' END AS status
FROM (SELECT DISTINCT city, zone FROM menu_items)
LEFT JOIN (
    SELECT *, isfinite(lat) AND isfinite(lon) AS located, true AS asked FROM zone_coordinates
) USING (city, zone)
"""

FULL_TABLE = f"""
WITH {IMAGES_CTE}
SELECT city, zone, store, menu_row, name, description, price_fractional, lat, lon, img_path
FROM menu_items
LEFT JOIN zone_coordinates USING (city, zone)
LEFT JOIN pictures USING (city, zone, store, menu_row)
"""
