"""Test that images and requests are parsed consistently regardless of size."""

import hashlib
import json
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from boxframe.operators import scoring
from boxframe.plans import responses, serving
from tests.odd_rows import make_request
from tests.support import timestamp_at, values

IMAGE_SCHEMA = "content_type string, content binary"
NOT_JSON_ERROR = "Body must be JSON or binary image data"


def test_decode_images_propagates_memory_error(spark):
    def failing_decoder(content):
        raise MemoryError("no room for the pixels")

    with pytest.raises(PythonException, match="no room"):
        scoring.decode_images(
            spark.createDataFrame([(None, b"raw")], IMAGE_SCHEMA), failing_decoder
        ).collect()


def test_parses_large_and_deeply_nested_json(spark, tables):
    nested_json = "[" * 30_000 + "]" * 30_000
    expected_by_body = {
        json.dumps({"image_base64": "A" * 21_000_000, "confidence_threshold": 0.3}): (
            0.3,
            "Image is too large: 15750000 bytes. Max is 6000000 bytes.",
        ),
        f'{{"extra": {nested_json}, "image_base64": "", "confidence_threshold": 0.5{"0" * 2_000}}}': (
            0.5,
            None,
        ),
        json.dumps({"n" * 60_000: '"]', "image_base64": "AAAA" * 20_000}): (0.7, None),
        nested_json: (None, "JSON body must be an object"),
        nested_json.replace("[]", "[1,]"): (None, NOT_JSON_ERROR),
        nested_json.replace("[]", "[NaN]"): (None, NOT_JSON_ERROR),
        f"{nested_json}]": (None, NOT_JSON_ERROR),
        json.dumps({"image_base64": "AAAA" * 20_000})[:-2]: (None, NOT_JSON_ERROR),
        '{"image_base64":""},"end-of-document-7c1e4b"] junk': (None, NOT_JSON_ERROR),
    }
    response_json = (
        f'[{{"class_name": "Car", "confidence": 0.4, "extra": {nested_json}}}]'
    )
    input_dir = tables(
        api_requests=[
            make_request(request_id, body)
            for request_id, body in enumerate(expected_by_body)
        ],
        model_responses=[
            {
                "request_id": 0,
                "ts": timestamp_at(),
                "endpoint": "main",
                "response": response_json,
            }
        ],
    )
    thresholds = values(
        serving.parse_requests(spark, input_dir), "request_id", "threshold"
    )
    errors = values(serving.validate_requests(spark, input_dir), "request_id", "error")
    assert [
        (threshold, error) for (_, threshold), (_, error) in zip(thresholds, errors)
    ] == list(expected_by_body.values())
    assert values(responses.class_counts(spark, input_dir), "*") == [(0, "Car", 1)]
