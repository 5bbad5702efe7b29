-- uses: finite_points
SELECT
    resource,
    to_timestamp(period * 300) AS period_start,
    coalesce(sum(value) FILTER (metric = 'Invocations'), 0) AS invocations,
    coalesce(sum(value) FILTER (metric = 'Invocation5XXErrors'), 0) AS errors,
    if(invocations > 0, errors / invocations, NULL) AS error_rate,
    if(error_rate > 0.05, 'ALARM', 'OK') AS state
FROM finite_points
WHERE namespace = 'Endpoint' AND resource IS NOT NULL AND metric IN ('Invocations', 'Invocation5XXErrors')
GROUP BY resource, period
