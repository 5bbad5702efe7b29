SELECT
    dataset,
    count(*) FILTER (starts_with(exported, 'yolo_dataset/images/train/')) AS train_images,
    count(*) FILTER (starts_with(exported, 'yolo_dataset/images/val/')) AS val_images,
    count(*) FILTER (starts_with(exported, 'yolo_dataset/labels/train/')) AS train_labels,
    count(*) FILTER (starts_with(exported, 'yolo_dataset/labels/val/')) AS val_labels,
    train_images + val_images + train_labels + val_labels + 1 AS total_objects,
    CASE
        WHEN count(*) FILTER (exported = 'yolo_dataset/dataset.yaml') = 0 THEN 'missing_manifest'
        WHEN train_images = 0 OR val_images = 0 THEN 'incomplete'
        ELSE 'ok'
    END AS verdict
FROM (SELECT dataset, if(zone = 'curated', object_key, NULL) AS exported FROM store_objects)
GROUP BY dataset
