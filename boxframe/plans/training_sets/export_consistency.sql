WITH files AS (
    SELECT dataset, string_split(object_key, '/') AS parts
    FROM store_objects
    WHERE zone = 'curated'
),
sides AS (
    SELECT
        dataset,
        parts[4][:-5] AS image_id,
        parts[3] AS split,
        bool_or(parts[2] = 'images') AS has_image,
        bool_or(parts[2] = 'labels') AS has_label
    FROM files
    WHERE len(parts) = 4 AND parts[1] = 'yolo_dataset' AND parts[3] IN ('train', 'val') AND length(parts[4]) > 4
        AND parts[2] || right(parts[4], 4) IN ('images.png', 'labels.txt')
    GROUP BY ALL
)
SELECT dataset, image_id, 'in_both_splits' AS problem FROM sides WHERE has_image GROUP BY ALL HAVING count(*) = 2
UNION
SELECT dataset, image_id, 'image_without_label' FROM sides WHERE NOT has_label
UNION
SELECT dataset, image_id, 'label_without_image' FROM sides WHERE NOT has_image
