-- uses: sync_raw_files
WITH plans AS (
    SELECT dataset, false AS force, kind, size, action FROM sync_raw_files
    UNION ALL
    SELECT dataset, true, kind, size, 'copied' FROM sync_raw_files
)
SELECT
    dataset,
    force,
    count(*) FILTER (action = 'copied' AND kind = 'image') AS copied_images,
    count(*) FILTER (action = 'skipped' AND kind = 'image') AS skipped_images,
    count(*) FILTER (action = 'copied' AND kind = 'label') AS copied_labels,
    count(*) FILTER (action = 'skipped' AND kind = 'label') AS skipped_labels,
    sum(size) / 1048576 AS total_mb
FROM plans
GROUP BY dataset, force
