-- uses: response_elements
WITH daily AS (
    SELECT
        endpoint,
        make_timestamp(epoch_us(ts))::DATE AS day,
        coalesce(name, 'Unknown') AS class_name,
        count(*) AS n_detections,
        count(DISTINCT request_id) AS n_requests,
        avg(confidence) AS mean_confidence
    FROM response_elements
    WHERE confidence >= 0.7
    GROUP BY ALL
),
shares AS (SELECT *, n_detections / sum(n_detections) OVER (PARTITION BY endpoint, day) AS share FROM daily)
SELECT
    *,
    (
        SELECT max(if(earlier.class_name = today.class_name, earlier.share, 0))
        FROM shares AS earlier
        WHERE earlier.endpoint = today.endpoint AND earlier.day = today.day - 1
    ) AS previous_share
FROM shares AS today
