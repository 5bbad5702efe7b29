-- uses: class_counts parse_requests
SELECT
    request_id,
    coalesce(sum(n), 0)::INT AS n_detections,
    printf(
        'Detectados: %s con confianza >%.1f',
        coalesce(string_agg(n || ' ' || class_name, ', ' ORDER BY class_name), '0 objetos'),
        threshold
    ) AS summary
FROM parse_requests
LEFT JOIN class_counts USING (request_id)
WHERE threshold BETWEEN 0 AND 1 AND request_id IN (SELECT request_id FROM model_responses)
GROUP BY request_id, threshold
