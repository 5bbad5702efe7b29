-- uses: request_payloads resolve_image_refs
WITH checked AS (
    SELECT
        request_id,
        coalesce(octet_length(image), image_bytes) AS size,
        CASE
            WHEN body_type IS NULL THEN 'Body must be JSON or binary image data'
            WHEN body_type != 'OBJECT' THEN 'JSON body must be an object'
            WHEN threshold IS NULL THEN 'confidence_threshold must be a number'
            WHEN threshold NOT BETWEEN 0 AND 1 THEN 'confidence_threshold must be between 0 and 1'
            WHEN source IS NULL THEN 'Request must include image_base64 or s3_bucket+s3_key'
            WHEN outcome = 'not_allowed' THEN 'Bucket not allowed: ' || request.bucket
            WHEN outcome = 'missing' THEN 'Prediction failed'
            WHEN size IS NULL THEN 'Invalid base64 image data'
            WHEN size > 6000000 THEN 'Image is too large: ' || size || ' bytes. Max is 6000000 bytes.'
        END AS error
    FROM request_payloads AS request
    LEFT JOIN resolve_image_refs USING (request_id)
)
SELECT
    request_id,
    CASE WHEN error IS NULL THEN 200 WHEN error = 'Prediction failed' THEN 500 ELSE 400 END AS status,
    error
FROM checked
