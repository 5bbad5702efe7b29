SELECT
    run_id,
    coalesce(metrics['metrics/precision(B)'], 0) AS precision,
    coalesce(metrics['metrics/recall(B)'], 0) AS recall,
    coalesce(metrics['metrics/mAP50(B)'], 0) AS map50,
    coalesce(metrics['metrics/mAP50-95(B)'], 0) AS map50_95,
    printf(E'precision=%.6f\nrecall=%.6f\nmAP50=%.6f\nmAP50-95=%.6f', precision, recall, map50, map50_95) AS report
FROM training_runs
WHERE metrics IS NOT NULL
