-- uses: request_payloads
SELECT request_id, source, content_type, threshold, bucket, object_key, octet_length(image) AS image_bytes
FROM request_payloads
