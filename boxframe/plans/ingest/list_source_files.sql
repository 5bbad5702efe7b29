SELECT 'image' AS kind, dataset, file_name, file_path, octet_length(content) AS size, modified_at FROM image_files
UNION ALL
SELECT 'label', dataset, file_name, file_path, strlen(content), modified_at FROM label_files
