-- uses: normalize_boxes
WITH points AS (
    SELECT class_id, 'center' AS plane, cx AS a, cy AS b FROM normalize_boxes
    UNION ALL
    SELECT class_id, 'size', w, h FROM normalize_boxes
)
SELECT
    class_id,
    plane,
    greatest(0, least(49, floor(50 * a)))::INT AS bin_x,
    greatest(0, least(49, floor(50 * b)))::INT AS bin_y,
    count(*) AS n_boxes
FROM points
GROUP BY ALL
