"""Small edge-case tables. All data, including the corrupted files and strings, is synthetic test data."""

from __future__ import annotations

import base64
import gzip
import json
import math
import struct

import numpy as np

from tests.support import (
    timestamp_at,
    make_blank_png,
    make_image_file,
    make_label_file,
    make_label_line,
    make_png,
    make_stored_object,
    make_tar_gz,
)

SCORES_HEADER = (
    "epoch,metrics/precision(B),metrics/recall(B),metrics/mAP50(B),metrics/mAP50-95(B)"
)


def edge_case_rows() -> dict[str, list[dict]]:
    return {
        "label_files": _label_files(),
        "image_files": _image_files(),
        "candidate_boxes": _candidate_boxes(),
        "store_objects": _store_objects(),
        "label_arrivals": _label_arrivals(),
        "inbox_images": _inbox_images(),
        "api_requests": _api_requests(),
        "model_responses": _model_responses(),
        "training_runs": _training_runs(),
        "run_events": _run_events(),
        "run_archives": _run_archives(),
        "metric_points": _metric_points(),
    }


def make_patch_image(*colours: tuple[int, int, int]) -> bytes:
    """Build a small grey PNG with one 3 x 2 rectangle per colour."""
    pixels = np.full((6, 4 * len(colours) + 1, 3), 90, np.uint8)
    for index, colour in enumerate(colours):
        pixels[1:3, 4 * index + 1 : 4 * index + 4] = colour
    return make_png(pixels, filters=range(5))


def make_candidate(
    pos: int, box: tuple, confidence: float = 0.9, **fields: object
) -> dict:
    key = {"model": "small", "dataset": "town", "image_id": "000001", "pos": pos}
    return {
        **key,
        "class_id": 0,
        "confidence": confidence,
        **dict(zip(("x1", "y1", "x2", "y2"), box)),
        **fields,
    }


def make_arrival(event_id: int, key: str, seconds: float = 0, **fields: object) -> dict:
    return {
        "event_id": event_id,
        "ts": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
        "dataset": "town",
        "object_key": key,
        **fields,
    }


def make_bucket_object(bucket: str, key: str, content: bytes, **fields: object) -> dict:
    return {
        "uri": f"s3://{bucket}/{key}",
        "bucket": bucket,
        "object_key": key,
        "content": content,
        "created_at": timestamp_at(),
        **fields,
    }


def make_request(
    request_id: int, body: object = None, seconds: float = 0, **fields: object
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"api_key": "web", "http_method": "POST", "url_path": "/predict"}
    return {
        "request_id": request_id,
        "ts": timestamp_at(seconds),
        **defaults,
        "body": body_text,
        **fields,
    }


def make_metric_point(
    seconds: float,
    value: float | None,
    metric: str = "Invocation5XXErrors",
    **fields: object,
) -> dict:
    series_key = {"namespace": "Endpoint", "metric": metric, "resource": "main"}
    return {
        "ts": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
        **series_key,
        "value": value,
        **fields,
    }


def _label_files() -> list[dict]:
    car = make_label_line()
    van = make_label_line("Van", (0, 0, 10, 12.5), "1.7")
    return [
        make_label_file(
            "000001.txt",
            f"{car}\r\n{car}\r{van}\n\n \t\n {car}\n{make_label_line('car')}\n",
        ),
        make_label_file(
            "1000001.txt",
            make_label_line("Truck", (50, 20, 40, 20), "-.5") + "  extra\t16",
        ),
        make_label_file(
            "000002.txt",
            "Car 0.0 0\nCar\n"
            + make_label_line(box=("1,5", "1f", "0x1p3", "abc"), occluded="1e2"),
        ),
        make_label_file(
            "000003.txt",
            make_label_line(
                box=("nan", "-Infinity", "+inf", "1e3"), occluded="99999999999"
            ),
        ),
        make_label_file(
            "000004.txt",
            make_label_line("Cyclist", ("0.00", "2e-5", "-0.00", "1e-5")).replace(
                " ", "\t \x0b"
            ),
        ),
        make_label_file(
            "000005.txt",
            make_label_line("Pedestrian", (-3e30, 1, 3e37, 4e10))
            + "\n"
            + car.replace(" ", "\xa0"),
        ),
        make_label_file("000006.txt", ""),
        make_label_file("000007.txt", car + " " + van),
        make_label_file("000008.txt", car),
        make_label_file("000009.txt", car),
        make_label_file("000001.TXT", car),
        make_label_file("000001.txt\n", van),
        make_label_file("a b+%20#?.txt", car),
        make_label_file("_hidden.txt", "\n"),
        *[
            make_label_file(f"00000{n}.txt", f"{car}\n{van}", "río: 1")
            for n in range(1, 4)
        ],
        make_label_file("000001.txt", car, "single"),
        make_label_file("000001.txt", "", "labels only"),
    ]


def _image_files() -> list[dict]:
    png = make_blank_png(1280, 8)
    return [
        *[make_image_file(f"00000{n}.png", png) for n in range(1, 6)],
        make_image_file("000006.png", b""),
        make_image_file("000007.png", png[:33]),
        make_image_file("000008.png", png[:32]),
        make_image_file("000009.PNG", png),
        make_image_file(
            "000010.png", png[:16] + struct.pack(">II", 2**31, 5) + png[24:]
        ),
        make_image_file("000011.png", png[:16] + struct.pack(">II", 5, 0) + png[24:]),
        make_image_file("a b+%20#?.png", b"junk" * 20),
        make_image_file("_hidden.png", png),
        *[
            make_image_file(f"00000{n}.png", make_blank_png(), "río: 1")
            for n in range(1, 4)
        ],
        make_image_file("000001.png", png, "single"),
        make_image_file("000001.png", png, "images only"),
    ]


def _candidate_boxes() -> list[dict]:
    return [
        *[make_candidate(0, (10, 10, 30, 20))] * 3,
        make_candidate(1, (10, 10, 24, 20)),
        make_candidate(2, (10, 10, 20, 20), 0.25),
        *[make_candidate(3, (30, 20, 10, 10), 0.7)] * 2,
        make_candidate(4, (10, 10, 30, 20), math.nan),
        make_candidate(5, (math.nan, 10, 30, math.inf)),
        make_candidate(6, (0, 0, 10, 12.5), 1.0, class_id=9),
        make_candidate(7, (0, 0, 10, 12), 0.7, class_id=-1),
        make_candidate(0, (10, 10, 30, 20), dataset="unlabelled"),
        make_candidate(0, (10, 10, 30, 20), 0.2, model="timid"),
    ]


def _store_objects() -> list[dict]:
    exported_keys = [
        "images/train/1.png",
        "images/val/1.png",
        "labels/train/1.txt",
        "labels/val/2.txt",
        "dataset.yaml",
    ]
    ignored_keys = [
        "images/train/.png",
        "images/train/deep/3.png",
        "images/test/4.png",
        "labels/val/5.png",
        "Images/val/6.png",
    ]
    return [
        make_stored_object(
            "images/000001.png",
            size=len(make_blank_png(1280, 8)),
            modified_at=timestamp_at(),
        ),
        make_stored_object("labels/000001.txt", size=2**33),
        make_stored_object("images/000006.png", size=0, modified_at=timestamp_at(10.5)),
        make_stored_object("images/a b.png"),
        make_stored_object(
            "images/000002.png", "uploads", modified_at=timestamp_at(days=26)
        ),
        make_stored_object("a", modified_at=timestamp_at(days=-57)),
        make_stored_object("b", modified_at=timestamp_at(days=-57, microseconds=1)),
        make_stored_object(
            "c", modified_at=timestamp_at(days=-200), storage_class="GLACIER"
        ),
        make_stored_object("d", "logs", modified_at=timestamp_at(days=33, seconds=1)),
        make_stored_object("e", "api_logs", modified_at=timestamp_at(days=19)),
        *[
            make_stored_object(f"yolo_dataset/{key}", "curated")
            for key in exported_keys + ignored_keys
        ],
        make_stored_object("yolo_dataset/dataset.yaml", "curated", "single"),
        make_stored_object("yolo_dataset/dataset.yaml", "raw", "misplaced"),
    ]


def _label_arrivals() -> list[dict]:
    return [
        *[make_arrival(1, "labels/000001.txt", content=make_label_line("Van"))] * 2,
        make_arrival(
            2, "labels/000001.txt", -0.000001, content=make_label_line("Truck")
        ),
        *[make_arrival(3, "labels/000006.txt", 1, content=make_label_line())] * 2,
        make_arrival(4, "labels%2F000006.txt", 11),
        make_arrival(5, "labels/redo/a+b.txt.txt", content=make_label_line()),
        make_arrival(6, "labels/c%C3%A1m%2B%zz%2.txt", content=make_label_line()),
        make_arrival(7, "labels/%2525%.txt"),
        make_arrival(8, "labels/000002.txt", 5, content=make_label_line()),
        make_arrival(9, "labels/000002.txt", 5, content=""),
        make_arrival(10, "labels/000001.TXT", content=make_label_line()),
        make_arrival(11, "images/000001.png"),
    ]


def _inbox_images() -> list[dict]:
    valid_png = make_patch_image(
        (0, 255, 1),
        (50, 179, 0),
        (255, 200, 0),
        (1, 200, 9),
        (1, 200, 3),
        (0, 63, 0),
        (0, 64, 0),
    )
    return [
        make_bucket_object(
            "frames-input", "incoming/a b.png", valid_png, content_type=""
        ),
        make_bucket_object(
            "frames-input", "incoming/text.png", valid_png, content_type="text/plain"
        ),
        make_bucket_object(
            "frames-input",
            "incoming/grey.png",
            make_blank_png(),
            content_type="application/octet-stream",
        ),
        make_bucket_object("frames-input", "incoming/cut.png", valid_png[:70]),
        make_bucket_object("frames-input", "incoming/empty.png", b""),
        make_bucket_object(
            "frames-input", "Incoming/upper.png", valid_png, content_type="IMAGE/PNG"
        ),
        make_bucket_object(
            "frames-raw", "limit.png", valid_png.ljust(6_000_000, b"\0")
        ),
        make_bucket_object("frames-raw", "over.png", valid_png.ljust(6_000_001, b"\0")),
        make_bucket_object("frames-private", "incoming/private.png", valid_png),
    ]


def _api_requests() -> list[dict]:
    image_base64 = base64.b64encode(
        make_patch_image((0, 255, 1), (100, 100, 0))
    ).decode()
    s3_body = {"s3_bucket": "frames-input", "s3_key": "incoming/a b.png"}
    thresholds = [
        0,
        1,
        0.25,
        0.35,
        0.45,
        "0.5",
        "1e-1",
        True,
        False,
        None,
        "true",
        " 0.5",
        "nan",
        [0.5],
        1.5,
        -0.1,
    ]
    bodies = [
        *[{**s3_body, "confidence_threshold": threshold} for threshold in thresholds],
        *[
            {"s3_bucket": row["bucket"], "s3_key": row["object_key"]}
            for row in _inbox_images()
        ],
        *[
            {"image_base64": value}
            for value in (
                image_base64,
                "",
                "aGk=",
                "aGk",
                "aG k=",
                "aGk=\n",
                "a===",
                "aG==aGk=",
                17,
            )
        ],
        *[
            {**s3_body, "content_type": content_type}
            for content_type in ("", "text/html", "image/jpeg", 5)
        ],
        {
            "s3_bucket": "frames-input",
            "s3_key": "incoming/text.png",
            "content_type": "image/png",
        },
        {"s3_bucket": 'señal "%s"', "s3_key": "", "image_base64": image_base64},
        {"s3_bucket": "frames-raw", "s3_key": "absent.png"},
        {
            "s3_bucket": 1,
            "s3_key": "a",
            "image_base64": image_base64,
            "content_type": "",
        },
        *[
            None,
            "",
            "{",
            "[]",
            "null",
            '"text"',
            "{}",
            "{} junk",
            "{},{}",
            "{}]",
            "{'image_base64': ''}",
        ],
    ]
    binary_fields = {
        "is_base64": True,
        "headers": [("content-type", "text/plain"), ("CONTENT-TYPE", "image/x")],
    }
    return [
        *[
            make_request(request_id, body, request_id / 10)
            for request_id, body in enumerate(bodies)
        ],
        *[make_request(100, image_base64, **binary_fields)] * 3,
        make_request(101, None, **binary_fields),
        make_request(102, "{}", api_key=None, **binary_fields),
        make_request(
            103,
            image_base64,
            is_base64=True,
            headers=[("Content-Type", "image/png"), ("content-type", None)],
        ),
        make_request(104, image_base64, headers=binary_fields["headers"]),
        make_request(
            105, "A" * 8_000_004, 300, url_path="/dev/predict", **binary_fields
        ),
        make_request(106, s3_body, -0.000001, api_key="Web"),
        make_request(107, s3_body, http_method="GET"),
        make_request(108, s3_body, url_path="/predict/"),
    ]


def _model_responses() -> list[dict]:
    detections = [
        {"class_name": "Car", "confidence": 0.7, "bbox": [0.25, 0.5, 0.5, 1, 7]},
        {"class_name": "car", "confidence": "0.905", "bbox": ["10", "20", "5", "2e1"]},
        {
            "class_name": None,
            "class": 2,
            "confidence": None,
            "score": 1,
            "box": {"left": 1, "top": 2, "x2": 3, "ymax": 4},
        },
        {
            "class_name": "",
            "confidence": True,
            "score": 0.9,
            "bbox": [1, 2, 3],
            "box": {"x1": 1, "y1": 2, "x2": 3, "y2": 4},
        },
        {
            "Class": "Van",
            "score": 0.8,
            "bbox": None,
            "bounding_box": {"xmin": None, "x1": -1, "y1": 0, "x2": 0, "y2": 0},
        },
        {"class_name": "Ａ", "confidence": 0.8, "bbox": [1, None, 3, 4]},
        {
            "class_name": "\U0001f697",
            "confidence": 0.8,
            "bbox": {"xmin": "n/a", "x1": 1, "y1": 2, "x2": 3, "y2": 4},
        },
        {"class_name": "Car", "confidence": "high"},
        *[None, 5, '{"score": 1}', [1, 2, 3, 4]],
    ]
    documents = [
        *[
            detections,
            {"detections": detections * 2},
            {"detections": None, "predictions": detections},
        ]
        * 2,
        {"detections": [], "predictions": detections},
        {"detections": {"score": 1}},
        "text",
    ]
    raw_responses = [
        *map(json.dumps, documents),
        None,
        '{"detections": [{',
        '[{"score": 1}] junk',
    ]
    rows = [
        {
            "request_id": request_id,
            "ts": timestamp_at(seconds),
            "endpoint": "main",
            "frame_w": request_id % 2 * 640,
            "response": response,
        }
        for request_id, (response, seconds) in enumerate(
            zip(raw_responses, (60, 60.100001, 0.2, 0, 86_400, 3 * 86_400, *[1] * 6))
        )
    ]
    return [
        *rows,
        rows[0],
        {
            **rows[0],
            "request_id": 999,
            "ts": timestamp_at(days=-1),
            "response": '[{"class": "Tram", "score": 1}]',
        },
    ]


def _training_runs() -> list[dict]:
    def make_run(
        run_id: str, metrics: dict | None, uri: str | None = None, **fields: object
    ) -> dict:
        metric_entries = None if metrics is None else list(metrics.items())
        metadata = {
            "dataset": "town",
            "status": "Completed",
            "started_at": timestamp_at(),
            "artifact_uri": uri,
        }
        return {"run_id": run_id, **metadata, "metrics": metric_entries, **fields}

    ranking_metric = "metrics/mAP50-95(B)"
    return [
        make_run(
            "a",
            {
                "metrics/precision(B)": 0.0078125,
                "metrics/recall(B)": None,
                ranking_metric: 0.5,
            },
            "s3://model-vault/a.tar.gz",
        ),
        make_run(
            "b",
            {
                "metrics/recall(B)": -math.inf,
                "metrics/mAP50(B)": -1e-9,
                ranking_metric: math.nan,
            },
            "",
        ),
        make_run("c", {}, "s3://model-vault/a.tar.gz", ended_at=timestamp_at(1.5)),
        make_run("d", None),
        make_run("e", {ranking_metric: 0.5}, started_at=timestamp_at(-1)),
        make_run("f", {}),
        make_run("g", {ranking_metric: 0.9}, status="completed"),
    ]


def _run_events() -> list[dict]:
    uris = [
        "s3://model-vault",
        "s3:///key",
        "S3://model-vault/a.tar.gz",
        "s3://model-vault/",
        "s3://model-vault//a.tar.gz",
    ]
    payloads = [
        {"training_job_name": "a"},
        {
            "training_job_name": "",
            "TrainingJobName": 5,
            "training_job": "x",
            "detail": {"TrainingJobName": "b"},
        },
        {"model_artifact_s3_uri": "s3://model-vault/a.tar.gz"},
        *[
            {
                "TrainingJobName": " z",
                "model_artifact_s3_uri": "",
                "ModelArtifactS3Uri": uri,
            }
            for uri in uris
        ],
        *[
            {"training_job": {"TrainingJobName": "a"}, "ModelArtifactS3Uri": row["uri"]}
            for row in _run_archives()
        ],
        ["a"],
    ]
    raw_payloads = [*map(json.dumps, payloads), None, '{"training_job_name": "a"']
    rows = [
        {"event_id": event_id, "ts": timestamp_at(), "payload": payload}
        for event_id, payload in enumerate(raw_payloads)
    ]
    return rows + rows[:2]


def _run_archives() -> list[dict]:
    results_csv = (
        f"{SCORES_HEADER}\n1,.1,.2,.3,.4\n2,nan,,1e999,0.6\n"
        f"{SCORES_HEADER}\n3,1,1,1,0.6\n1,0.5\n\n1234567890,1,1,1,1\n"
    )
    reordered_csv = " metrics/mAP50(B) ,\tepoch\r\n 0.25 , 007 \r\n0.5\r\n"
    valid_archive = make_tar_gz(
        [
            ("a/results.csv", b"first"),
            ("evaluation/", None),
            ("./evaluation/results.csv", results_csv.encode()),
            ("evaluation/results.csv", b"later"),
            ("x" * 150 + "/é/results.png", b"plot"),
            ("../.results.png", b"last plot"),
        ]
    )
    archives = {
        "a.tar.gz": valid_archive,
        "loose.tar.gz": make_tar_gz(
            [
                ("results.png", b""),
                ("a/results.csv", b"first"),
                ("b/results.csv", reordered_csv.encode()),
            ]
        ),
        "no-table.tar.gz": make_tar_gz(
            [("results.png", b"plot"), ("myresults.csv", b"no"), ("results.csv", None)]
        ),
        "no-members.tar.gz": make_tar_gz([]),
        "cut.tar.gz": valid_archive[:-5],
        "cut-inside.tar.gz": gzip.compress(gzip.decompress(valid_archive)[:1100]),
        "not-a-tar.tar.gz": gzip.compress(b"words " * 200),
        "empty.tar.gz": b"",
    }
    return [
        make_bucket_object("model-vault", key, content)
        for key, content in archives.items()
    ]


def _metric_points() -> list[dict]:
    hour = 3600
    return [
        *[
            make_metric_point(seconds, value)
            for seconds, value in (
                (0, 0),
                (300, 0.5),
                (300, 0.5),
                (899.999999, 2),
                (1200, math.nan),
            )
        ],
        make_metric_point(1500, math.inf),
        make_metric_point(1500, 3, resource=None),
        make_metric_point(1500, 3, namespace="endpoint"),
        make_metric_point(20 * hour, 1),
        make_metric_point(20 * hour - 1, 1, resource="other"),
        *[
            make_metric_point(seconds, value, "Invocations")
            for seconds, value in ((300, 20), (600, 39), (6 * hour + 900, 1))
        ],
        make_metric_point(12 * hour + 900, 1, "Invocations"),
        *[
            make_metric_point(seconds, value, "Invocations", resource="other")
            for seconds, value in ((0, 0), (hour, -1), (7 * hour, 2))
        ],
        make_metric_point(0, 0, "Invocations", resource="never used"),
        *[
            make_metric_point(seconds, value, "AvgFileSize", resource=None)
            for seconds, value in ((0, 9), (300, 5), (301, 4), (600, None))
        ],
        make_metric_point(-60 * 365 * 24 * hour - 1, 7, "Latency"),
        make_metric_point(20 * hour + 299, None, "ConcurrentExecutions"),
    ]
