-- uses: curate_labels
WITH sides AS (
    SELECT dataset, unnest(['train', 'val']) AS split, unnest([total * 4 // 5, total - total * 4 // 5]) AS n_images
    FROM (SELECT dataset, count(DISTINCT image_id) AS total FROM curate_labels GROUP BY dataset)
)
SELECT * FROM sides WHERE n_images > 0
