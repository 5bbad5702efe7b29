WITH headers AS (
    SELECT dataset, file_name, regexp_extract(hex(content), '^89504E470D0A1A0A0000000D49484452(.{34})', 1) AS header
    FROM image_files
),
sizes AS (
    SELECT
        *,
        try_cast('0x' || header[1:8] AS BIGINT) AS w,
        try_cast('0x' || header[9:16] AS BIGINT) AS h,
        w BETWEEN 1 AND 2147483647 AND h BETWEEN 1 AND 2147483647 AS readable
    FROM headers
)
SELECT
    dataset,
    file_name,
    if(readable, w, NULL)::INT AS img_w,
    if(readable, h, NULL)::INT AS img_h,
    if(readable, NULL, 'unreadable_image') AS error
FROM sizes
