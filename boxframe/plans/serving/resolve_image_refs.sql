-- uses: parse_requests
SELECT
    request_id,
    bucket,
    object_key,
    CASE
        WHEN bucket NOT IN ('frames-input', 'frames-raw') THEN 'not_allowed'
        WHEN uri IS NULL THEN 'missing'
        ELSE 'found'
    END AS outcome,
    if(outcome = 'found', coalesce(request.content_type, nullif(image.content_type, ''), 'image/png'), NULL)
        AS content_type,
    if(outcome = 'found', octet_length(content), NULL) AS image_bytes,
    if(outcome = 'found', md5(content), NULL) AS image_md5
FROM parse_requests AS request
LEFT JOIN inbox_images AS image USING (bucket, object_key)
WHERE source = 's3-reference'
