-- uses: finite_points
-- Each endpoint metric's sum in every period from its first reading to the latest reading of any kind.
WITH sums AS (
    SELECT resource, metric, period, sum(value) AS total
    FROM finite_points
    WHERE namespace = 'Endpoint' AND resource IS NOT NULL AND metric IN ('Invocations', 'Invocation5XXErrors')
    GROUP BY ALL
),
latest AS (SELECT floor(epoch_us(max(ts)) / 300000000)::BIGINT FROM metric_points),
calendar AS (
    SELECT
        resource,
        metric,
        unnest(generate_series(min(period), (FROM latest))) AS period
    FROM sums
    GROUP BY resource, metric
)
SELECT resource, metric, period, coalesce(total, 0) AS total
FROM calendar
LEFT JOIN sums USING (resource, metric, period)
