SELECT
    request_id,
    api_key,
    date_trunc('month', make_timestamp(epoch_us(ts)))::DATE AS month_start,
    row_number() OVER (PARTITION BY api_key, month_start ORDER BY ts, request_id) AS used,
    used > 1000 AS over_quota
FROM (SELECT DISTINCT request_id, ts, api_key FROM api_requests WHERE api_key IS NOT NULL)
