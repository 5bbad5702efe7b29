-- uses: finite_points
WITH shown AS (
    SELECT
        *,
        CASE
            WHEN metric IN ('ExecutorRunTime', 'ModelLatency', 'Invocation5XXErrors') THEN 'Average'
            WHEN metric IN (
                'ProcessedImages', 'FailedImages', 'ProcessedAnnotations', 'AvgFileSize',
                'CuratedObjectCount', 'YoloTrainImages', 'YoloValImages'
            ) THEN 'Maximum'
            WHEN metric IN ('Count', 'Latency', '4XXError', '5XXError', 'Invocations', 'Errors', 'Duration') THEN 'Sum'
        END AS statistic
    FROM finite_points
)
SELECT
    namespace,
    metric,
    resource,
    to_timestamp(period * 300) AS period_start,
    statistic,
    CASE statistic WHEN 'Average' THEN avg(value) WHEN 'Maximum' THEN max(value) ELSE sum(value) END AS value,
    count(*) AS n_points
FROM shown
WHERE statistic IS NOT NULL
GROUP BY namespace, metric, resource, period, statistic
