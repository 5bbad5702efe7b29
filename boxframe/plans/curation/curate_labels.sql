-- uses: scan_label_lines
WITH split AS (SELECT *, regexp_split_to_array(value, '[ \t\v\f]+') AS tokens FROM scan_label_lines),
numbered AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(t, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                    THEN try_cast(t AS FLOAT)
            END
            FOR t IN tokens
        ] AS n
    FROM split
    WHERE tokens[1] IN ('Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck')
)
SELECT
    dataset, file_name, line_no, image_id,
    tokens[1] AS class_name,
    n[2] AS truncated,
    try_cast(trunc(try_cast(regexp_extract(tokens[3], '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)) AS INT) AS occluded,
    n[4] AS alpha,
    n[5] AS x1, n[6] AS y1, n[7] AS x2, n[8] AS y2,
    n[9] AS height, n[10] AS width, n[11] AS length,
    n[12] AS x, n[13] AS y, n[14] AS z,
    n[15] AS rotation_y,
    x2 - x1 AS bbox_width,
    y2 - y1 AS bbox_height,
    bbox_width * bbox_height AS bbox_area,
    x1::DOUBLE + bbox_width::DOUBLE / 2 AS center_x_pixels,
    y1::DOUBLE + bbox_height::DOUBLE / 2 AS center_y_pixels
FROM numbered
