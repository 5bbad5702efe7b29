-- uses: response_elements
WITH boxes AS (
    SELECT
        *,
        [json_extract(element, '$.' || field) FOR field IN ['bbox', 'box', 'bounding_box']
            IF json_type(element, '$.' || field) != 'NULL'][1] AS box
    FROM response_elements
),
texts AS (
    SELECT
        request_id,
        pos,
        if(
            json_array_length(element, '$.bbox') >= 4,
            json_extract_string(element, '$.bbox[*]')[:4],
            [
                coalesce(box ->> '$.xmin', box ->> '$.x_min', box ->> '$.left', box ->> '$.x1'),
                coalesce(box ->> '$.ymin', box ->> '$.y_min', box ->> '$.top', box ->> '$.y1'),
                coalesce(box ->> '$.xmax', box ->> '$.x_max', box ->> '$.right', box ->> '$.x2'),
                coalesce(box ->> '$.ymax', box ->> '$.y_max', box ->> '$.bottom', box ->> '$.y2')
            ]
        ) AS corners
    FROM boxes
),
numbers AS (
    SELECT *, [c::DOUBLE FOR c IN corners IF regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')] AS n
    FROM texts
)
SELECT request_id, pos, n[1] AS x1, n[2] AS y1, n[3] AS x2, n[4] AS y2 FROM numbers WHERE len(n) = 4
