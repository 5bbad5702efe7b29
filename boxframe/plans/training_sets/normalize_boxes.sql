-- uses: curate_labels image_dimensions
SELECT
    box.dataset,
    box.file_name,
    line_no,
    image_id,
    list_position(['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck'], class_name) - 1 AS class_id,
    img_w,
    img_h,
    center_x_pixels / img_w AS cx,
    center_y_pixels / img_h AS cy,
    bbox_width::DOUBLE / img_w AS w,
    bbox_height::DOUBLE / img_h AS h
FROM curate_labels AS box
JOIN image_dimensions AS image ON image.dataset = box.dataset AND image.file_name = box.image_id || '.png'
WHERE error IS NULL AND isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
