-- uses: endpoint_periods
SELECT resource, to_timestamp(period * 300) AS period_start, if(total >= 1, 'ALARM', 'OK') AS state, total AS errors
FROM endpoint_periods
WHERE metric = 'Invocation5XXErrors'
QUALIFY state != lag(state, 1, 'OK') OVER (PARTITION BY resource ORDER BY period)
