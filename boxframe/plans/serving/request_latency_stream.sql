SELECT DISTINCT
    request.request_id,
    request.ts AS requested_at,
    response.request_id IS NOT NULL AS answered,
    endpoint,
    (epoch_us(response.ts) - epoch_us(request.ts)) / 1000 AS latency_ms
FROM api_requests AS request
LEFT JOIN model_responses AS response
    ON response.request_id = request.request_id AND epoch_us(response.ts) - epoch_us(request.ts) BETWEEN 0 AND 60000000
WHERE http_method = 'POST' AND ends_with(url_path, '/predict')
