-- uses: scan_label_lines curate_labels
SELECT
    dataset,
    CASE
        WHEN regexp_full_match(value, '[ \t\v\f]*') THEN 'blank'
        WHEN regexp_matches(value, '^[ \t\v\f]') THEN 'indented'
        WHEN class_name IS NULL THEN 'other_class'
        WHEN len([v FOR v IN [x1, y1, x2, y2] IF isfinite(v)]) < 4 THEN 'bad_geometry'
        WHEN bbox_width <= 0 OR bbox_height <= 0 THEN 'empty_box'
        WHEN len([
            v FOR v IN [truncated, occluded, alpha, height, width, length, x, y, z, rotation_y] IF isfinite(v)
        ]) < 10 THEN 'bad_field'
        ELSE 'clean'
    END AS fate,
    count(*) AS n_lines,
    count(DISTINCT file_name) AS n_files
FROM scan_label_lines
LEFT JOIN curate_labels USING (dataset, file_name, line_no)
GROUP BY dataset, fate
