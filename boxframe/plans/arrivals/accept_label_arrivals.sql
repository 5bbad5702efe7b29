-- uses: decoded_arrivals
WITH notices AS (
    SELECT
        event_id,
        dataset,
        received_at,
        label_key,
        CASE
            WHEN starts_with(label_key, 'labels/') AND ends_with(label_key, '.txt')
                THEN 'images/' || replace(string_split(label_key, '/')[-1], '.txt', '') || '.png'
        END AS image_key
    FROM decoded_arrivals
)
SELECT
    notices.*,
    CASE
        WHEN image_key IS NULL THEN 'not_label'
        WHEN modified_at <= received_at THEN 'accepted'
        ELSE 'no_image'
    END AS outcome
FROM notices
LEFT JOIN store_objects AS image
    ON image.zone = 'raw' AND image.dataset = notices.dataset AND image.object_key = image_key
