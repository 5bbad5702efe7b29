-- uses: request_payloads validate_requests request_latency_stream
SELECT
    to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS period_start,
    count(*) AS n_requests,
    count(*) FILTER (status = 400) AS n_4xx,
    count(*) FILTER (status = 500) AS n_5xx,
    count(DISTINCT api_key) AS n_clients,
    count(*) FILTER (answered) AS n_answered,
    coalesce(sum(latency_ms), 0) AS latency_ms
FROM request_payloads
JOIN validate_requests USING (request_id)
JOIN request_latency_stream USING (request_id)
GROUP BY period_start
