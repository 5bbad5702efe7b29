-- uses: curate_labels
SELECT
    dataset,
    class_name,
    count(*) AS n_boxes,
    count(DISTINCT image_id) AS n_images,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share,
    count(*) FILTER (occluded > 0) AS n_occluded,
    avg(bbox_width::DOUBLE) FILTER (measurable) AS mean_width,
    avg(bbox_height::DOUBLE) FILTER (measurable) AS mean_height,
    median(bbox_area::DOUBLE) FILTER (measurable) AS median_area
FROM (SELECT *, isfinite(bbox_width) AND isfinite(bbox_height) AND isfinite(bbox_area) AS measurable FROM curate_labels)
GROUP BY dataset, class_name
