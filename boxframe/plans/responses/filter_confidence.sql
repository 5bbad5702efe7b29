-- uses: normalize_detections parse_requests
SELECT
    request_id,
    pos,
    (row_number() OVER (PARTITION BY request_id ORDER BY pos) - 1)::INT AS kept_pos,
    class_name,
    confidence,
    threshold
FROM normalize_detections
JOIN parse_requests USING (request_id)
WHERE threshold BETWEEN 0 AND 1 AND confidence >= threshold
