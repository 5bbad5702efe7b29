-- uses: scan_label_lines
WITH lines AS (SELECT regexp_extract_all(value, '[^ \t\v\f]+') AS tokens FROM scan_label_lines),
tokens AS (SELECT (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token FROM lines),
counts AS (
    SELECT
        position,
        count(*) AS n_values,
        count(*) FILTER (regexp_full_match(token, '[+-]?\d+')) AS n_integers,
        count(*) FILTER (regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS n_numbers
    FROM tokens
    GROUP BY position
)
SELECT
    position,
    coalesce(
        string_split(
            'class_name truncated occluded alpha x1 y1 x2 y2 height width length x y z rotation_y', ' '
        )[position + 1],
        'extra_' || position
    ) AS column_name,
    CASE
        WHEN n_integers = n_values THEN 'bigint'
        WHEN n_numbers = n_values THEN 'double'
        ELSE 'string'
    END AS data_type,
    n_values,
    n_integers,
    n_numbers
FROM counts
