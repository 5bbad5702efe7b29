-- Each prediction request once, with the fields of its payload.
WITH calls AS (
    SELECT DISTINCT ON (request_id)
        request_id,
        ts,
        api_key,
        body,
        is_base64,
        [header.value FOR header IN map_entries(headers) IF lower(header.key) = 'content-type'][-1] AS header
    FROM api_requests
    WHERE http_method = 'POST' AND ends_with(url_path, '/predict')
),
bodies AS (
    SELECT
        *,
        coalesce(is_base64 AND starts_with(header, 'image/'), false) AS is_binary,
        if(NOT is_binary AND json_valid(body), body, NULL)::JSON AS doc
    FROM calls
),
fields AS (
    SELECT
        *,
        json_type(doc) AS body_type,
        json_type(doc, '$.confidence_threshold') AS asked_type,
        doc ->> '$.confidence_threshold' AS asked,
        if(json_type(doc, '$.s3_bucket') = 'VARCHAR', doc ->> '$.s3_bucket', NULL) AS s3_bucket,
        if(json_type(doc, '$.s3_key') = 'VARCHAR', doc ->> '$.s3_key', NULL) AS s3_key,
        if(json_type(doc, '$.image_base64') = 'VARCHAR', doc ->> '$.image_base64', NULL) AS image_base64,
        if(json_type(doc, '$.content_type') = 'VARCHAR', doc ->> '$.content_type', NULL) AS stated_type
    FROM bodies
),
sources AS (
    SELECT
        *,
        CASE
            WHEN is_binary THEN 'binary-body'
            WHEN s3_bucket IS NOT NULL AND s3_key IS NOT NULL THEN 's3-reference'
            WHEN image_base64 IS NOT NULL THEN 'json-base64'
        END AS source,
        CASE source WHEN 'binary-body' THEN coalesce(body, '') WHEN 'json-base64' THEN image_base64 END AS encoded
    FROM fields
)
SELECT
    request_id,
    ts,
    api_key,
    if(is_binary, 'OBJECT', body_type) AS body_type,
    source,
    CASE source
        WHEN 'binary-body' THEN header
        WHEN 's3-reference' THEN stated_type
        WHEN 'json-base64' THEN coalesce(stated_type, 'image/png')
    END AS content_type,
    CASE
        WHEN is_binary OR (sources.body_type = 'OBJECT' AND asked_type IS NULL) THEN 0.7::DOUBLE
        WHEN asked_type = 'BOOLEAN' THEN (asked = 'true')::DOUBLE
        WHEN regexp_full_match(asked, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN asked::DOUBLE
    END AS threshold,
    if(source = 's3-reference', s3_bucket, NULL) AS bucket,
    if(source = 's3-reference', s3_key, NULL) AS object_key,
    CASE
        WHEN regexp_full_match(encoded, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            THEN from_base64(encoded)
    END AS image
FROM sources
