-- uses: scan_label_lines curate_labels
WITH kept AS (
    SELECT dataset, count(*) AS boxes, count(DISTINCT image_id) AS images FROM curate_labels GROUP BY dataset
),
raw AS (SELECT dataset, avg(length(value)) AS line_length FROM scan_label_lines GROUP BY dataset)
SELECT
    dataset,
    unnest(['ProcessedAnnotations', 'ProcessedImages', 'FailedImages', 'AvgFileSize']) AS metric,
    'DataEngineering' AS namespace,
    unnest([coalesce(boxes, 0), coalesce(images, 0), 0, coalesce(line_length, 0)]::DOUBLE[]) AS value,
    unnest(['Count', 'Count', 'Count', 'Bytes']) AS unit
FROM (SELECT DISTINCT dataset FROM label_files)
LEFT JOIN kept USING (dataset)
LEFT JOIN raw USING (dataset)
