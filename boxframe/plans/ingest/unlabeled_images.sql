-- uses: pair_images_labels
SELECT dataset, file_name, octet_length(content) AS size
FROM image_files AS image
WHERE ends_with(file_name, '.png') AND NOT EXISTS (
    SELECT 1
    FROM pair_images_labels AS pair
    WHERE pair.dataset = image.dataset AND pair.stem || '.png' = image.file_name
)
