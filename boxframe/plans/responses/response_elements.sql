-- Each element of each response's detection list once, with its name and confidence.
WITH docs AS (
    SELECT DISTINCT ON (request_id) *, if(json_valid(response), response, NULL)::JSON AS doc FROM model_responses
),
lists AS (
    SELECT
        *,
        CASE 'ARRAY'
            WHEN json_type(doc) THEN json_extract(doc, '$[*]')
            WHEN json_type(doc, '$.detections') THEN json_extract(doc, '$.detections[*]')
            WHEN json_type(doc, '$.predictions') THEN json_extract(doc, '$.predictions[*]')
        END AS elements
    FROM docs
),
flat AS (
    SELECT
        request_id, ts, endpoint, frame_w, frame_h,
        (generate_subscripts(elements, 1) - 1)::INT AS pos,
        unnest(elements) AS element
    FROM lists
)
SELECT
    *,
    coalesce(element ->> '$.class_name', element ->> '$.class') AS name,
    coalesce(element ->> '$.confidence', element ->> '$.score', '0') AS stated,
    if(regexp_full_match(stated, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), stated, NULL)::DOUBLE AS confidence
FROM flat
