-- uses: response_elements canonical_boxes
WITH scaled AS (
    SELECT
        *,
        abs(x1) <= 1 AND abs(y1) <= 1 AND abs(x2) <= 1 AND abs(y2) <= 1 AS in_fractions,
        if(in_fractions, coalesce(nullif(frame_w, 0), 1280), 1) AS across,
        if(in_fractions, coalesce(nullif(frame_h, 0), 720), 1) AS down
    FROM canonical_boxes
    JOIN response_elements USING (request_id, pos)
)
SELECT
    request_id,
    pos,
    x1 * across AS x,
    y1 * down AS y,
    greatest(1, x2 * across - x) AS width,
    greatest(1, y2 * down - y) AS height,
    coalesce(name, 'Object') || ' ' || floor(coalesce(confidence, 0) * 100 + 0.5)::BIGINT || '%' AS caption
FROM scaled
