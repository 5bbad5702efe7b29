WITH files AS (
    SELECT dataset, file_name, regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS lines FROM label_files
)
SELECT
    dataset,
    file_name,
    (generate_subscripts(lines, 1) - 1)::INT AS line_no,
    regexp_extract(file_name, '([0-9]{6})\.txt$', 1) AS image_id,
    rtrim(unnest(lines), chr(13) || chr(10)) AS value
FROM files
