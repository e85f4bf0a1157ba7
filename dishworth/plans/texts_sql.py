"""DuckDB SQL equivalents of text chunking and tokenization."""

DESCRIPTION_PIECES = """
SELECT file_path, menu_row, CAST(start // 4096 AS INTEGER) AS piece_no,
       substr(description, start + 1, 4096) AS piece
FROM (
    SELECT *, unnest(range(0, greatest(length(description), 1), 4096)) AS start
    FROM (SELECT DISTINCT file_path, menu_row, description FROM menu_items)
    WHERE description IS NOT NULL
)
"""

TOKENS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, item_id, split,
           regexp_extract_all(lower(coalesce(txt, '')), '[^ \t\n\v\f\r]+') AS tokens
    FROM dataset_rows
),
words AS (
    SELECT text_no, split, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM texts
),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS word_id
    FROM words WHERE split = 'train' GROUP BY word HAVING count(*) >= 5
),
ids AS (
    SELECT text_no, list(coalesce(word_id, 0) ORDER BY place) AS token_ids
    FROM words LEFT JOIN vocabulary USING (word) GROUP BY text_no
)
SELECT item_id, split, tokens, coalesce(token_ids, []) AS token_ids
FROM texts LEFT JOIN ids USING (text_no)
"""
