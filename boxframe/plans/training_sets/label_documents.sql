-- uses: curate_labels normalize_boxes
SELECT
    dataset,
    image_id,
    count(*) AS n_boxes,
    string_agg(printf('%d %.6f %.6f %.6f %.6f', class_id, cx, cy, w, h), chr(10) ORDER BY file_name, line_no)
        AS label_text
FROM curate_labels
LEFT JOIN normalize_boxes USING (dataset, file_name, line_no, image_id)
GROUP BY dataset, image_id
HAVING count(class_id) = count(*)
