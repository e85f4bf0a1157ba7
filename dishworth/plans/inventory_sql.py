"""DuckDB SQL queries for the object store inventory reports."""

FOLDER_SIZES = """
SELECT array_to_string(pieces[:depth + 1], '/') AS folder, CAST(depth AS INTEGER) AS depth,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       sum(size_bytes) > 0 AS has_data
FROM (
    SELECT *, unnest(range(len(pieces) - 1)) AS depth
    FROM (SELECT DISTINCT string_split(path, '/') AS pieces, size_bytes FROM bucket_objects)
)
GROUP BY ALL
"""

IMPORTABLE_OBJECTS = r"""
SELECT DISTINCT path, regexp_extract(path, '[^/](\.[^./]*)$', 1) AS extension, size_bytes
FROM bucket_objects
WHERE extension IN (
    '.json', '.txt', '.xml', '.parquet', '.jpeg', '.jpg', '.csv', '.jsonlines', '.gzip', '.html'
)
"""

CONVERSION_PLAN = r"""
WITH documents AS (
    SELECT path, unnest(['menu', 'store']) AS kind,
           regexp_replace(path, '/data/', '/data-interim/') AS moved
    FROM (SELECT DISTINCT path FROM bucket_objects WHERE ends_with(path, '.jsonlines'))
),
targets AS (
    SELECT path, kind,
           regexp_replace(
               regexp_replace(moved, '/content/', '/processed/'),
               '\.jsonlines', '-' || kind || '.csv'
           ) AS out_path,
           regexp_replace(
               regexp_replace(path, '/content/', '/processed/'),
               '\.jsonlines', '-' || kind || '.csv'
           ) AS load_path
    FROM documents
),
filled AS (SELECT path FROM bucket_objects WHERE size_bytes > 0)
SELECT *, out_path IN (FROM filled) OR load_path IN (FROM filled) AS done FROM targets
"""

BEST_CHECKPOINTS = r"""
WITH candidates AS (
    SELECT DISTINCT path, regexp_replace(path, '/?[^/]*$', '') AS folder,
           TRY_CAST(regexp_extract(path, '=(-?[0-9]+(\.[0-9]+)?)\.ckpt$', 1) AS DOUBLE) AS score
    FROM bucket_objects
    WHERE contains(string_split(path, '/')[-1], 'avg_val_loss')
)
SELECT folder, count(*) AS candidates, first(path ORDER BY score, path) AS best_path,
       min(score) AS best_score
FROM candidates WHERE score IS NOT NULL
GROUP BY folder
"""
