-- uses: accept_label_arrivals
SELECT DISTINCT
    event_id,
    notice.dataset,
    image_key,
    modified_at AS image_at,
    (epoch_us(modified_at) - epoch_us(received_at)) / 1000000 AS wait_seconds,
    bool_or(outcome = 'accepted') OVER (PARTITION BY notice.dataset, image_key) AS counted_later
FROM accept_label_arrivals AS notice
LEFT JOIN store_objects AS image
    ON image.zone = 'raw' AND image.dataset = notice.dataset AND image.object_key = image_key
QUALIFY outcome = 'no_image'
