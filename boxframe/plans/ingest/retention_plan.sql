SELECT
    dataset,
    zone,
    object_key,
    size,
    floor((epoch_us(TIMESTAMP '2025-04-03') - epoch_us(modified_at)) / 86400000000)::INT AS age_days,
    CASE
        WHEN zone = 'raw' AND age_days >= 90 AND storage_class IS DISTINCT FROM 'GLACIER' THEN 'archive'
        WHEN zone = 'uploads' AND age_days >= 7 THEN 'abort'
        WHEN (zone = 'logs' AND age_days >= 7) OR (zone = 'api_logs' AND age_days >= 14) THEN 'expire'
        ELSE 'keep'
    END AS action
FROM store_objects
