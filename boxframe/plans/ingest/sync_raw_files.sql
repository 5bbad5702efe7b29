-- uses: pair_images_labels
WITH wanted AS (
    SELECT dataset, 'images/' || stem || '.png' AS object_key, 'image' AS kind, image_size AS size
    FROM pair_images_labels
    UNION ALL
    SELECT dataset, 'labels/' || stem || '.txt', 'label', label_size FROM pair_images_labels
)
SELECT wanted.*, if(kept.zone IS NULL, 'copied', 'skipped') AS action
FROM wanted
LEFT JOIN (FROM store_objects WHERE zone = 'raw') AS kept USING (dataset, object_key, size)
