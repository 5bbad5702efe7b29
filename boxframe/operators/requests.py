"""Parse and validate prediction requests and build their responses.

A request supplies its image in one of three ways: as a base64 body, as base64 inside a JSON body, or as the
bucket and key of a stored object. Rejected requests remain in the output with a status and an error.

`objects` are the stored images, with `bucket`, `object_key`, `content_type`, `size` and their bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    md5,
    nullif,
    when,
)

from boxframe.functions import documents
from boxframe.functions.numbers import parse_decimal
from boxframe.functions.text import base64_length
from boxframe.operators import scoring
from boxframe.operators.responses import DEFAULT_THRESHOLD, with_summary
from boxframe.scale.joins import skew_safe_left_join
from boxframe.session import checkpoint
from boxframe.sources.files import bytes_column, join_requested_files, with_content

OBJECT_KEY = ["bucket", "object_key"]
PARSED_COLUMNS = (
    "request_id",
    "source",
    "content_type",
    "threshold",
    "bucket",
    "object_key",
    "image_bytes",
)

# Values of the `source` column.
BINARY_BODY = "binary-body"
JSON_BASE64 = "json-base64"
STORED_OBJECT = "s3-reference"

# Client-facing error messages, in validation order.
ERROR_NOT_JSON = "Body must be JSON or binary image data"
ERROR_NOT_AN_OBJECT = "JSON body must be an object"
ERROR_THRESHOLD_NOT_A_NUMBER = "confidence_threshold must be a number"
ERROR_THRESHOLD_OUT_OF_RANGE = "confidence_threshold must be between 0 and 1"
ERROR_NO_IMAGE = "Request must include image_base64 or s3_bucket+s3_key"
ERROR_BUCKET_NOT_ALLOWED = "Bucket not allowed: %s"
ERROR_INVALID_BASE64 = "Invalid base64 image data"
ERROR_IMAGE_TOO_LARGE = "Image is too large: %d bytes. Max is %d bytes."
ERROR_PREDICTION_FAILED = "Prediction failed"

_CONFIDENT_DETECTIONS = "filter(detections, found -> found.confidence >= threshold)"


@dataclass(frozen=True)
class RequestPolicy:
    """Limits and defaults for prediction requests. An empty `allowed_buckets` allows every bucket."""

    allowed_buckets: tuple[str, ...] = ()
    default_threshold: float = DEFAULT_THRESHOLD
    max_image_bytes: int = 6_000_000

    def allows_bucket(self) -> Column:
        """Return a predicate matching rows whose `bucket` is allowed."""
        return (
            col("bucket").isin(*self.allowed_buckets)
            if self.allowed_buckets
            else lit(True)
        )


DEFAULT_POLICY = RequestPolicy()


def filter_prediction_requests(requests: DataFrame) -> DataFrame:
    """Filter a request log to prediction requests."""
    return requests.filter("http_method = 'POST' AND endswith(url_path, '/predict')")


def parse_requests(
    requests: DataFrame, policy: RequestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Parse prediction payloads and deduplicate by `request_id`. Request bodies are dropped before the shuffle."""
    return (
        _parse_payloads(requests, policy)
        .select(*PARSED_COLUMNS)
        .dropDuplicates(["request_id"])
    )


def resolve_image_refs(
    requests: DataFrame, objects: DataFrame, policy: RequestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve requests' references to stored objects. `outcome` is "found", "missing" or "not_allowed"."""
    references = checkpoint(
        parse_requests(requests, policy).filter(col("source") == STORED_OBJECT)
    )
    fetched = with_content(_select_requested_objects(objects, references, policy))
    metadata = fetched.select(
        *OBJECT_KEY, "stored_type", "stored_bytes", md5("content").alias("image_md5")
    )
    exists = col("stored_bytes").isNotNull()
    return skew_safe_left_join(references, metadata, OBJECT_KEY, "request_id").select(
        "request_id",
        *OBJECT_KEY,
        when(exists, "found")
        .when(policy.allows_bucket(), "missing")
        .otherwise("not_allowed")
        .alias("outcome"),
        when(exists, coalesce("content_type", scoring.image_type("stored_type"))).alias(
            "content_type"
        ),
        col("stored_bytes").alias("image_bytes"),
        "image_md5",
    )


def validate_requests(
    requests: DataFrame, objects: DataFrame, policy: RequestPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each prediction request's `ts`, `api_key`, `status` and first `error`, without decoding images."""
    payloads = checkpoint(
        _validate_payloads(requests, policy)
        .drop("image_base64")
        .dropDuplicates(["request_id"])
    )
    sizes = _select_requested_objects(
        objects, payloads.filter("rejection IS NULL"), policy
    ).select(*OBJECT_KEY, "stored_bytes")
    joined = skew_safe_left_join(payloads, sizes, OBJECT_KEY, "request_id")
    validated = _with_status(joined, policy, succeeded=col("image_bytes").isNotNull())
    return validated.select("request_id", "ts", "api_key", "status", "error")


def answer_requests(
    requests: DataFrame,
    objects: DataFrame,
    scorer: scoring.Scorer,
    policy: RequestPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one response per prediction request, with a `status` and either an `error` or `detections` and `summary`.

    Inline images are scored in their input partition. Each stored image is fetched and scored once, even if several
    valid requests reference it, and each request then applies its own threshold to the result.
    """
    scored_requests = checkpoint(
        score_inline(requests, scorer, policy).dropDuplicates(["request_id"])
    )
    return finalize_answers(scored_requests, objects, scorer, policy)


def score_inline(
    requests: DataFrame,
    scorer: scoring.Scorer,
    policy: RequestPolicy,
    extra_columns: Sequence[str] = (),
    brief: bool = False,
) -> DataFrame:
    """Parse payloads and score inline images without a shuffle. Duplicate requests are retained.

    `extra_columns` are passed through. If they include `scoring.WEIGHTS_COLUMN`, it selects each request's model.
    `brief` drops `ts`, `source` and the boxes, which aren't needed for the status or summary.
    """
    content_expr = "unbase64(if(rejection IS NULL, image_base64, NULL)) AS content"
    columns = *PARSED_COLUMNS, *extra_columns, "ts", "rejection", content_expr
    scored = scoring.score_contents(
        _validate_payloads(requests, policy, extra_columns).selectExpr(*columns), scorer
    )
    scored_requests = scored.drop("error").withColumn(
        "detections", expr(_CONFIDENT_DETECTIONS)
    )
    return (
        scoring.drop_boxes(scored_requests).drop("ts", "source")
        if brief
        else scored_requests
    )


def finalize_answers(
    scored_requests: DataFrame,
    objects: DataFrame,
    scorer: scoring.Scorer,
    policy: RequestPolicy,
    extra_columns: Sequence[str] = (),
    brief: bool = False,
) -> DataFrame:
    """The second half, for distinct rows of `score_inline`: score the stored images, and settle status and summary.

    The `calls` are read more than once, so they must come from a checkpoint. If they are `brief`, the answers have
    neither boxes nor the facts about the request that a log needs.
    """
    # Null join keys never match, so fill a missing model with "" to still look up the object's size.
    model_columns = [name for name in extra_columns if name == scoring.WEIGHTS_COLUMN]
    scored_requests = scored_requests.fillna("", model_columns)
    join_keys = [*OBJECT_KEY, *model_columns]
    scored_objects = _score_stored_objects(
        objects,
        scored_requests.filter("rejection IS NULL"),
        join_keys,
        scorer,
        policy,
        brief,
    )
    joined = skew_safe_left_join(
        scored_requests, scored_objects, join_keys, "request_id"
    ).withColumns(
        {
            "content_type": scoring.image_type(coalesce("content_type", "stored_type")),
            "detections": coalesce("detections", "stored_detections"),
            **{name: nullif(name, lit("")) for name in model_columns},
        }
    )
    is_scored = col("detections").isNotNull() & scoring.is_decodable(
        col("content_type")
    )
    filtered_detections = expr(f"if(status = 200, {_CONFIDENT_DETECTIONS}, NULL)")
    responses = _with_status(joined, policy, succeeded=is_scored).withColumn(
        "detections",
        scoring.to_response_records(
            filtered_detections, scorer.classes, boxes=not brief
        ),
    )
    log_columns = () if brief else ("ts", "source", "content_type", "image_bytes")
    request_columns = ("request_id", *log_columns, *extra_columns)
    return with_summary(responses).select(
        *request_columns, "status", "error", "n_detections", "detections", "summary"
    )


def prediction_log(responses: DataFrame) -> DataFrame:
    """Build one log record per response. Fields that don't apply to the event are null, so its JSON omits them."""
    return responses.selectExpr(
        "request_id",
        "CASE status WHEN 200 THEN 'INFO' WHEN 400 THEN 'WARN' ELSE 'ERROR' END AS level",
        """CASE status WHEN 200 THEN 'api_prediction_completed'
                       WHEN 400 THEN 'bad_request'
                       ELSE 'api_prediction_failed' END AS event""",
        *[
            f"if(status = 200, {name}, NULL) AS {name}"
            for name in ("source", "content_type", "image_bytes")
        ],
        "n_detections",
        "error",
    )


def _parse_payloads(
    requests: DataFrame, policy: RequestPolicy, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Extract the fields of each prediction request from any supported payload format, without deduplicating."""
    header_expr = "try_element_at(filter(map_entries(headers), header -> lower(header.key) = 'content-type'), -1).value"
    prediction_requests = (
        filter_prediction_requests(requests)
        .withColumn("header", expr(header_expr))
        .withColumn(
            "is_binary",
            expr("coalesce(is_base64 AND startswith(header, 'image/'), false)"),
        )
    )
    json = col("json")
    parsed = documents.with_parsed_json(
        prediction_requests, "json", expr("if(is_binary, NULL, body)")
    ).select(
        "*",
        documents.is_valid_json(json).alias("is_json"),
        documents.is_json_object(json).alias("is_object"),
        _parse_threshold(json, policy.default_threshold).alias("asked_threshold"),
        *[
            documents.get_string_field(json, name).alias(name)
            for name in ("s3_bucket", "s3_key", "image_base64", "content_type")
        ],
    )
    source_expr = f"""CASE WHEN is_binary THEN '{BINARY_BODY}'
                      WHEN is_object AND s3_bucket IS NOT NULL AND s3_key IS NOT NULL THEN '{STORED_OBJECT}'
                      WHEN is_object AND image_base64 IS NOT NULL THEN '{JSON_BASE64}' END"""
    payloads = parsed.withColumn("source", expr(source_expr)).selectExpr(
        "request_id",
        "ts",
        "api_key",
        *extra_columns,
        "source",
        "is_binary OR is_json AS well_formed",
        "is_binary OR is_object AS has_fields",
        f"""CASE source WHEN '{BINARY_BODY}' THEN header
                        WHEN '{STORED_OBJECT}' THEN content_type
                        WHEN '{JSON_BASE64}' THEN coalesce(content_type, '{scoring.DEFAULT_IMAGE_TYPE}')
            END AS content_type""",
        f"CASE WHEN is_binary THEN {policy.default_threshold}D WHEN is_object THEN asked_threshold END AS threshold",
        f"if(source = '{STORED_OBJECT}', s3_bucket, NULL) AS bucket",
        f"if(source = '{STORED_OBJECT}', s3_key, NULL) AS object_key",
        f"""CASE source WHEN '{BINARY_BODY}' THEN coalesce(body, '')
                        WHEN '{JSON_BASE64}' THEN image_base64 END AS image_base64""",
    )
    return payloads.withColumn("image_bytes", base64_length(col("image_base64")))


def _parse_threshold(json: Column, default: float) -> Column:
    """Parse the threshold from a number, decimal string or boolean, using `default` if the field is absent.

    Any other value, including JSON `null`, yields null.
    """
    field_name = "confidence_threshold"
    text = documents.get_field(json, field_name, "string")
    is_string = documents.get_string_field(json, field_name).isNotNull()
    return (
        when(documents.get_field(json, field_name, "variant").isNull(), float(default))
        .when(is_string, parse_decimal(text))
        .otherwise(documents.get_field(json, field_name, "double"))
    )


def _validate_payloads(
    requests: DataFrame, policy: RequestPolicy, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse payloads and set `rejection` to the first validation error that requires no stored object lookup."""
    is_stored = col("source") == STORED_OBJECT
    validation_error = (
        when(~col("well_formed"), ERROR_NOT_JSON)
        .when(~col("has_fields"), ERROR_NOT_AN_OBJECT)
        .when(col("threshold").isNull(), ERROR_THRESHOLD_NOT_A_NUMBER)
        .when(~col("threshold").between(0, 1), ERROR_THRESHOLD_OUT_OF_RANGE)
        .when(col("source").isNull(), ERROR_NO_IMAGE)
        .when(
            is_stored & ~policy.allows_bucket(),
            format_string(ERROR_BUCKET_NOT_ALLOWED, "bucket"),
        )
        .when(~is_stored & col("image_bytes").isNull(), ERROR_INVALID_BASE64)
        .otherwise(_size_limit_error(policy))
    )
    return _parse_payloads(requests, policy, extra_columns).withColumn(
        "rejection", validation_error
    )


def _size_limit_error(policy: RequestPolicy) -> Column:
    limit = lit(policy.max_image_bytes)
    return when(
        col("image_bytes") > limit,
        format_string(ERROR_IMAGE_TOO_LARGE, "image_bytes", limit),
    )


def _with_status(
    requests: DataFrame, policy: RequestPolicy, succeeded: Column
) -> DataFrame:
    """Validate stored object sizes, then add `status` and `error`: 400 for client errors, 500 for other failures."""
    is_rejected = col("rejection").isNotNull()
    return (
        requests.withColumn("image_bytes", coalesce("image_bytes", "stored_bytes"))
        .withColumn("rejection", coalesce("rejection", _size_limit_error(policy)))
        .withColumn(
            "status", when(is_rejected, 400).when(succeeded, 200).otherwise(500)
        )
        .withColumn(
            "error",
            when(col("status") == 500, ERROR_PREDICTION_FAILED).otherwise(
                col("rejection")
            ),
        )
    )


def _select_requested_objects(
    objects: DataFrame,
    requests: DataFrame,
    policy: RequestPolicy,
    keys: Sequence[str] = OBJECT_KEY,
) -> DataFrame:
    requested_keys = requests.filter("bucket IS NOT NULL").select(*keys).distinct()
    # Drop unused columns early: Spark can't prune them across the Python fetch step and would shuffle them all.
    requested = join_requested_files(
        objects.filter(policy.allows_bucket()).drop("uri", "created_at"),
        requested_keys,
        OBJECT_KEY,
    )
    renamed = requested.withColumnsRenamed(
        {"content_type": "stored_type", "size": "stored_bytes"}
    )
    return renamed.select(*keys, "stored_type", "stored_bytes", bytes_column(objects))


def _score_stored_objects(
    objects: DataFrame,
    requests: DataFrame,
    keys: Sequence[str],
    scorer: scoring.Scorer,
    policy: RequestPolicy,
    brief: bool,
) -> DataFrame:
    """Score the requested objects, adding `stored_detections`. Objects over the size limit are not read."""
    requested = _select_requested_objects(objects, requests, policy, keys)
    fetched = with_content(
        requested, only_if=col("stored_bytes") <= policy.max_image_bytes
    )
    scored = scoring.score_contents(fetched, scorer).drop("error")
    return (scoring.drop_boxes(scored) if brief else scored).withColumnRenamed(
        "detections", "stored_detections"
    )
