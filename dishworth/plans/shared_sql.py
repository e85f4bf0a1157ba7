"""DuckDB SQL fragments shared by several queries."""

IMAGES_CTE = r"""
pictures AS (
    SELECT path AS img_path, part.city, part.zone, part.store,
           CAST(part.menu_row AS BIGINT) AS menu_row, part.format, part.job, part.time,
           size_bytes, modified_at
    FROM (
        SELECT DISTINCT *, regexp_extract(
            path,
            '^[^/]+/data/images/[A-Za-z.]+/store/([A-Za-z-]+)/([A-Za-z-]+)/([^/]+)/([T0-9.:-]+)/'
                || '([A-Za-z0-9-]+)-([0-9]{1,18})(\.[A-Za-z0-9]+)$',
            ['city', 'zone', 'job', 'time', 'store', 'menu_row', 'format']
        ) AS part
        FROM bucket_objects
    )
    WHERE part.city <> ''
)"""

VALID_ENCODINGS_CTE = """
sound AS (
    SELECT item_id, encoded_at, txt_vec, img_vec
    FROM item_encodings
    WHERE len(txt_vec) = 48 AND len(img_vec) = 64
      AND len(list_filter(txt_vec || img_vec, lambda x: isfinite(x))) = 112
)"""

ITEM_ID_EXPR = "city || '_' || zone || '_' || store || '_' || menu_row"

ITEM_TEXT_EXPR = "replace(name || ' ' || coalesce(description, ''), chr(10), ' ')"

VALIDATION_CURVES_CTE = """
curves AS (
    SELECT run_id, model, epoch, avg(loss) AS val_loss
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE metric = 'val_loss' AND isfinite(loss)
    GROUP BY ALL
)"""
