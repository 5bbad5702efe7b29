-- uses: curate_labels image_dimensions
WITH images AS (
    SELECT
        dataset,
        image_id,
        count(*) AS n_boxes,
        count(*) FILTER (isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)) AS n_sound
    FROM curate_labels
    GROUP BY dataset, image_id
),
checked AS (
    SELECT
        images.dataset,
        image_id,
        CASE
            WHEN file.file_name IS NULL THEN 'missing_image'
            WHEN file.error IS NOT NULL THEN 'unreadable_image'
            WHEN n_sound < n_boxes THEN 'bad_geometry'
        END AS error,
        n_boxes
    FROM images
    LEFT JOIN image_dimensions AS file ON file.dataset = images.dataset AND file.file_name = image_id || '.png'
)
SELECT *, count(*) OVER (PARTITION BY dataset) AS n_failed FROM checked WHERE error IS NOT NULL
