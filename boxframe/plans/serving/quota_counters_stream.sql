SELECT
    api_key,
    date_trunc('month', make_timestamp(epoch_us(ts)))::DATE AS month_start,
    count(DISTINCT request_id) AS used,
    greatest(1000 - used, 0) AS remaining,
    used > 1000 AS over_quota,
    max(ts) AS last_request_at
FROM api_requests
WHERE api_key IS NOT NULL
GROUP BY api_key, month_start
