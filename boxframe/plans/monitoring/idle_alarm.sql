-- uses: endpoint_periods
WITH marked AS (
    SELECT
        *,
        count(*) FILTER (total > 0) OVER (PARTITION BY resource ORDER BY period) AS stretch,
        period = max(period) OVER (PARTITION BY resource) AS is_last
    FROM endpoint_periods
    WHERE metric = 'Invocations'
)
SELECT
    resource,
    to_timestamp(min(period) * 300) AS idle_start,
    to_timestamp((max(period) + 1) * 300) AS idle_end,
    to_timestamp((min(period) + 72) * 300) AS alarm_at,
    bool_or(is_last) AS ongoing
FROM marked
WHERE total <= 0
GROUP BY resource, stretch
HAVING count(*) >= 72
