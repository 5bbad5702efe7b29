-- uses: sync_raw_files
SELECT
    dataset,
    object_key,
    coalesce(copied.size, listed.size) AS size,
    listed.size AS old_size,
    CASE WHEN copied.size IS NULL THEN 'kept' WHEN listed.size IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM (FROM store_objects WHERE zone = 'raw') AS listed
FULL JOIN (FROM sync_raw_files WHERE action = 'copied') AS copied USING (dataset, object_key)
