"""Small test cases with hand-computed results, for queries that are also checked against SQL on larger datasets."""

import json
import math
from datetime import date

import pytest

from boxframe.plans import curation, ingest, monitoring, responses, serving
from tests.odd_rows import make_metric_point, make_request
from tests.support import (
    timestamp_at,
    make_image_file,
    make_label_file,
    make_label_line,
    make_stored_object,
    values,
)

SECONDS_PER_DAY = 86_400


def make_response(request_id, content, seconds=0, **fields):
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "request_id": request_id,
        "ts": timestamp_at(seconds),
        "endpoint": "main",
        "response": text,
        **fields,
    }


def found(class_name, confidence):
    return {"class_name": class_name, "confidence": confidence}


@pytest.fixture
def answered(tables):
    detections = [
        found("Van", 0.45),
        found("Car", 0.44),
        found("Car", "0.9"),
        found("car", 1),
        found("Car", 0.5),
    ]
    return tables(
        api_requests=[
            make_request(1, {"confidence_threshold": 0.45}),
            make_request(2, {}),
            make_request(3, {}),
            make_request(4, "junk"),
        ],
        model_responses=[
            *[make_response(1, {"predictions": detections})] * 2,
            make_response(2, [{"class": 2, "score": 0.7}, {"confidence": "high"}, 7]),
            make_response(3, {"detections": [], "predictions": detections}),
            make_response(4, [found("", 0.8)]),
            make_response(5, "[{"),
        ],
    )


def test_normalize_detections(spark, answered):
    assert values(responses.normalize_detections(spark, answered), "*") == [
        (1, 0, "Van", 0.45),
        (1, 1, "Car", 0.44),
        (1, 2, "Car", 0.9),
        (1, 3, "car", 1),
        (1, 4, "Car", 0.5),
        (2, 0, "2", 0.7),
        (2, 1, "Unknown", None),
        (2, 2, "Unknown", 0),
        (4, 0, "", 0.8),
    ]


def test_filter_confidence(spark, answered):
    filtered_rows = values(
        responses.filter_confidence(spark, answered),
        "request_id",
        "pos",
        "kept_pos",
        "threshold",
    )
    assert filtered_rows == [
        (1, 0, 0, 0.45),
        (1, 2, 1, 0.45),
        (1, 3, 2, 0.45),
        (1, 4, 3, 0.45),
        (2, 0, 0, 0.7),
    ]


def test_class_counts(spark, answered):
    counts = values(responses.class_counts(spark, answered), "*")
    assert counts == [(1, "Car", 2), (1, "Van", 1), (1, "car", 1), (2, "2", 1)]


def test_summarize_detections(spark, answered):
    assert values(responses.summarize_detections(spark, answered), "*") == [
        (1, 4, "Detectados: 2 Car, 1 Van, 1 car con confianza >0.5"),
        (2, 1, "Detectados: 1 2 con confianza >0.7"),
        (3, 0, "Detectados: 0 objetos con confianza >0.7"),
    ]


def test_canonical_and_overlay_boxes(spark, tables):
    detections = [
        {**found("Car", 0.875), "bbox": [0.25, 0.5, 0.75, 1, 9]},
        {"bbox": [1, 2], "box": {"x1": 1, "y1": 2, "x2": 3, "y2": 4}},
        {"bounding_box": {"xmin": 30, "left": 99, "top": "5", "x_max": 10, "y2": 25}},
    ]
    data_dir = tables(
        model_responses=[make_response(1, detections, frame_w=200, frame_h=0)]
    )
    assert values(responses.canonical_boxes(spark, data_dir), "*") == [
        (1, 0, 0.25, 0.5, 0.75, 1),
        (1, 2, 30, 5, 10, 25),
    ]
    assert values(responses.overlay_boxes(spark, data_dir), "*") == [
        (1, 0, 50, 360, 100, 360, "Car 88%"),
        (1, 2, 30, 5, 1, 20, "Object 0%"),
    ]


def test_daily_class_mix(spark, tables):
    response_rows = [
        make_response(
            1,
            [
                found("Car", 0.75),
                found("Car", 1),
                found("Van", 0.75),
                found("Van", 0.5),
            ],
        ),
        make_response(2, [found("Car", 0.875)], SECONDS_PER_DAY - 1),
        make_response(3, [found("Car", 1), found("Truck", 1)], SECONDS_PER_DAY),
        make_response(4, [found("Car", 1)], 3 * SECONDS_PER_DAY),
    ]
    assert values(
        responses.daily_class_mix(spark, tables(model_responses=response_rows)).drop(
            "endpoint"
        ),
        "*",
    ) == [
        (date(2025, 3, 1), "Car", 3, 2, 0.875, 0.75, None),
        (date(2025, 3, 1), "Van", 1, 1, 0.75, 0.25, None),
        (date(2025, 3, 2), "Car", 1, 1, 1, 0.5, 0.75),
        (date(2025, 3, 2), "Truck", 1, 1, 1, 0.5, 0),
        (date(2025, 3, 4), "Car", 1, 1, 1, 1, None),
    ]


def test_api_traffic_metrics(spark, tables):
    missing_object_body = {"s3_bucket": "frames-raw", "s3_key": "gone"}
    data_dir = tables(
        api_requests=[
            *[make_request(1, {"image_base64": ""})] * 2,
            make_request(2, "junk", 10, api_key=None),
            make_request(3, missing_object_body, 299, api_key="app"),
            make_request(4, {"image_base64": ""}, 300),
        ],
        model_responses=[
            make_response(1, [], 0.25),
            make_response(2, [], 70),
            make_response(3, [], 298),
            make_response(4, [], 360.5),
        ],
    )
    traffic = values(serving.api_traffic_metrics(spark, data_dir), "*")
    assert traffic == [
        (timestamp_at(0), 3, 1, 1, 2, 2, 60_250),
        (timestamp_at(300), 1, 0, 0, 1, 0, 0),
    ]


def test_quota_usage(spark, tables):
    march_requests = [
        make_request(request_id, seconds=2_000 - request_id // 2)
        for request_id in range(1_002)
    ]
    other_requests = [
        make_request(2_000, seconds=31 * SECONDS_PER_DAY),
        make_request(2_001, api_key="WEB"),
        make_request(2_002, api_key=None),
    ]
    usage = serving.quota_usage(
        spark, tables(api_requests=march_requests + march_requests[:5] + other_requests)
    )
    assert values(
        usage.filter("request_id < 4 OR request_id >= 2000").drop("api_key"), "*"
    ) == [
        (0, date(2025, 3, 1), 1_001, True),
        (1, date(2025, 3, 1), 1_002, True),
        (2, date(2025, 3, 1), 999, False),
        (3, date(2025, 3, 1), 1_000, False),
        (2_000, date(2025, 4, 1), 1, False),
        (2_001, date(2025, 3, 1), 1, False),
    ]


def make_training_run(run_id, **fields):
    return {
        "run_id": run_id,
        "dataset": "town",
        "status": "Failed",
        "started_at": timestamp_at(),
        **fields,
    }


def test_latest_metrics(spark, tables):
    readings = [(0, 99), (300, 7), (599, 3), (600, math.nan)]
    points = [
        make_metric_point(seconds, value, "ProcessedImages", resource=None)
        for seconds, value in readings
    ]
    latest = monitoring.latest_metrics(
        spark, tables(metric_points=[*points, make_metric_point(900, 1, "Latency")])
    )
    assert values(latest, "*") == [
        ("Endpoint", "ProcessedImages", None, timestamp_at(300), 7)
    ]


def test_error_rate_alarm(spark, tables):
    invocations = [
        make_metric_point(0, 10, "Invocations"),
        make_metric_point(299, 10, "Invocations"),
        make_metric_point(300, 16, "Invocations"),
    ]
    errors = [
        make_metric_point(1, 1),
        make_metric_point(301, 1),
        make_metric_point(600, 4),
        make_metric_point(900, None),
        make_metric_point(0, 9, resource=None),
    ]
    assert values(
        monitoring.error_rate_alarm(spark, tables(metric_points=invocations + errors)),
        "*",
    ) == [
        ("main", timestamp_at(0), 20, 1, 0.05, "OK"),
        ("main", timestamp_at(300), 16, 1, 0.0625, "ALARM"),
        ("main", timestamp_at(600), 0, 4, None, "OK"),
    ]


def test_curation_loss_report(spark, tables):
    car_line = make_label_line()
    invalid_lines = [
        make_label_line(box=(1, 1, "x", 2)),
        make_label_line(box=(5, 5, 5, 9)),
        make_label_line(occluded="?"),
    ]
    lines = [
        car_line,
        car_line,
        " ",
        f" {car_line}",
        make_label_line("Tram"),
        *invalid_lines,
    ]
    data_dir = tables(
        label_files=[
            make_label_file("000001.txt", "\n".join(lines)),
            make_label_file("000002.txt", car_line),
        ]
    )
    assert values(
        curation.curation_loss_report(spark, data_dir).drop("dataset"), "*"
    ) == [
        ("bad_field", 1, 1),
        ("bad_geometry", 1, 1),
        ("blank", 1, 1),
        ("clean", 3, 2),
        ("empty_box", 1, 1),
        ("indented", 1, 1),
        ("other_class", 1, 1),
    ]


def test_sync_report(spark, tables):
    data_dir = tables(
        image_files=[make_image_file(f"{name}.png", bytes(2**18)) for name in "abc"],
        label_files=[make_label_file(f"{name}.txt", "x" * 2**17) for name in "abd"],
        store_objects=[
            make_stored_object("images/a.png", size=2**18),
            make_stored_object("labels/a.txt", size=1),
        ],
    )
    report = values(ingest.sync_report(spark, data_dir), "*")
    assert report == [
        ("town", False, 1, 1, 2, 0, 0.75),
        ("town", True, 2, 0, 2, 0, 0.75),
    ]
