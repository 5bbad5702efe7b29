"""Input table schemas. Reading with an explicit schema skips inference and surfaces type changes early."""

SCHEMAS = {
    "label_files": "file_path string, dataset string, file_name string, content string, modified_at timestamp",
    "image_files": "file_path string, dataset string, file_name string, content binary, modified_at timestamp",
    "uploaded_images": "file_path string, dataset string, file_name string, content binary, modified_at timestamp",
    "candidate_boxes": (
        "dataset string, image_id string, model string, pos int, class_id int, confidence double, "
        "x1 float, y1 float, x2 float, y2 float"
    ),
    "store_objects": (
        "dataset string, zone string, object_key string, size bigint, modified_at timestamp, "
        "storage_class string"
    ),
    "label_arrivals": (
        "event_id bigint, ts timestamp, received_at timestamp, dataset string, object_key string, "
        "content string"
    ),
    "inbox_images": (
        "uri string, bucket string, object_key string, content_type string, content binary, "
        "created_at timestamp"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, api_key string, http_method string, url_path string, "
        "headers map<string, string>, body string, is_base64 boolean"
    ),
    "model_responses": (
        "request_id bigint, ts timestamp, endpoint string, frame_w int, frame_h int, response string"
    ),
    "training_runs": (
        "run_id string, dataset string, status string, base_model string, epochs int, started_at timestamp, "
        "ended_at timestamp, artifact_uri string, metrics map<string, double>"
    ),
    "run_events": "event_id bigint, ts timestamp, payload string",
    "run_archives": "uri string, bucket string, object_key string, content binary",
    "metric_points": (
        "ts timestamp, received_at timestamp, namespace string, metric string, resource string, "
        "value double, unit string"
    ),
}
