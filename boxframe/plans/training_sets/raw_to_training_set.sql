-- uses: pair_images_labels curate_labels normalize_boxes
WITH images AS (
    SELECT box.dataset, box.image_id, count(*) AS n_boxes, bool_or(class_id IS NULL OR image.stem IS NULL) AS failed
    FROM curate_labels AS box
    LEFT JOIN normalize_boxes USING (dataset, file_name, line_no, image_id)
    JOIN pair_images_labels AS label ON label.dataset = box.dataset AND label.stem || '.txt' = box.file_name
    LEFT JOIN pair_images_labels AS image ON image.dataset = box.dataset AND image.stem = box.image_id
    GROUP BY ALL
),
counts AS (
    SELECT
        dataset,
        (SELECT count(*) FROM pair_images_labels AS pair WHERE pair.dataset = known.dataset) AS n_pairs,
        coalesce(sum(n_boxes), 0)::BIGINT AS n_annotations,
        count(image_id) AS n_images,
        count(image_id) * 4 // 5 AS n_train,
        n_images - n_train AS n_val,
        count(*) FILTER (failed) AS n_failed
    FROM (SELECT dataset FROM image_files UNION SELECT dataset FROM label_files) AS known
    LEFT JOIN images USING (dataset)
    GROUP BY dataset
)
SELECT
    *,
    if(n_failed = 0 AND n_train > 0, 2 * n_images + 1, NULL) AS total_objects,
    CASE WHEN n_failed > 0 THEN 'export_failed' WHEN n_train = 0 OR n_val = 0 THEN 'incomplete' ELSE 'ok' END AS verdict
FROM counts
