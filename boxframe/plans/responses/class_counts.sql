-- uses: filter_confidence
SELECT request_id, class_name, count(*) AS n FROM filter_confidence GROUP BY ALL
