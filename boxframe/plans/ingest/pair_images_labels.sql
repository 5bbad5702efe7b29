SELECT
    image.dataset,
    image.file_name[:-5] AS stem,
    octet_length(image.content) AS image_size,
    strlen(label.content) AS label_size
FROM image_files AS image
JOIN label_files AS label ON label.dataset = image.dataset AND label.file_name = image.file_name[:-5] || '.txt'
WHERE ends_with(image.file_name, '.png')
