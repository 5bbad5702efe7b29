-- uses: metric_rollup
SELECT namespace, metric, resource, period_start, value
FROM metric_rollup
WHERE statistic = 'Maximum'
QUALIFY row_number() OVER (PARTITION BY namespace, metric, resource ORDER BY period_start DESC) = 1
