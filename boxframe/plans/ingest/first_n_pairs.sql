-- uses: pair_images_labels
SELECT
    row_number() OVER (ORDER BY stem || '.png', dataset)::INT AS place,
    dataset,
    stem,
    image_size + label_size AS pair_bytes
FROM pair_images_labels
QUALIFY place <= 100
