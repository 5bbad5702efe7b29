"""Queries for image scoring, prediction request processing, logs and API usage. Scoring uses the stub detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.jobs import scoring as scoring_jobs
from boxframe.models.colour_patches import (
    build_shifted_detector,
    load_colour_patch_detector,
)
from boxframe.operators import requests, scoring, throttling, usage
from boxframe.plans.inputs import image_source
from boxframe.session import scratch_folder
from boxframe.sources import files
from boxframe.sources.tables import load, load_stream, table_path
from boxframe.streaming.scoring import (
    ArrivalScoring,
    DeployedModelScoring,
    RequestScoring,
)
from boxframe.streaming.usage import QuotaCounters, RequestLatency

INBOX_BUCKET = "frames-input"
POLICY = requests.RequestPolicy(allowed_buckets=(INBOX_BUCKET, "frames-raw"))
STUB_SCORER = scoring.Scorer(load_colour_patch_detector)


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored image's dimensions and pixel checksum, or its decoding error."""
    return scoring.decode_images(
        _load_inbox(spark, data_dir).select("uri", "content_type", "content")
    ).drop("content_type")


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all stored images and write their detections."""
    output = scratch_folder(spark, "detections")
    return scoring_jobs.detect_objects(
        spark, table_path(data_dir, "inbox_images"), output, STUB_SCORER
    )


def score_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dataset's source images and write the candidate boxes for evaluation."""
    output = scratch_folder(spark, "candidates")
    return scoring_jobs.score_datasets(
        spark, image_source(spark, data_dir), output, STUB_SCORER, "stand-in"
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payload format and fields of each prediction request."""
    return requests.parse_requests(load(spark, data_dir, "api_requests"), POLICY)


def resolve_image_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the image references in requests to stored images."""
    return requests.resolve_image_refs(
        load(spark, data_dir, "api_requests"), _load_inbox(spark, data_dir), POLICY
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction request's status and first validation error, without decoding images."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "status", "error"
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process and log all prediction requests. Detections are formatted as "name:x1,y1,x2,y2", separated by ";"."""
    bbox_expr = "array_join(transform(found.bbox, corner -> bigint(corner)), ',')"
    detections_expr = f"array_join(transform(detections, found -> found.class_name || ':' || {bbox_expr}), ';') AS detections"
    results = _run_answer_job(spark, data_dir).results
    return results.selectExpr(
        "request_id", "status", "error", "n_detections", detections_expr, "summary"
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all prediction requests, and return the resulting prediction log."""
    return _run_answer_job(spark, data_dir).log


def api_traffic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API traffic, errors and latency per five-minute period."""
    return usage.api_traffic_metrics(
        _load_validated_requests(spark, data_dir),
        load(spark, data_dir, "model_responses"),
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each API key's running request count against its monthly quota of 1,000."""
    return usage.quota_usage(load(spark, data_dir, "api_requests"))


def throttle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per API key and day that exceed a rate limit of 2 per second with a burst of 5."""
    return throttling.throttle_audit(load(spark, data_dir, "api_requests"))


def score_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of inbox images, and return both scored and dead-letter records."""
    job = ArrivalScoring(
        scratch_folder(spark, "arrival-scoring"), STUB_SCORER, INBOX_BUCKET
    )
    job.start(load_stream(spark, data_dir, "inbox_images")).awaitTermination()
    scored = job.results.read(spark).selectExpr(
        "object_key", "'scored' AS outcome", "n_detections", "summary"
    )
    failed = job.dead_letters.read(spark).selectExpr(
        "object_key", "'dead_letter' AS outcome"
    )
    return scored.unionByName(failed, allowMissingColumns=True)


def answer_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests, processing each once, and return the results table."""
    job = RequestScoring(
        scratch_folder(spark, "answering"),
        table_path(data_dir, "inbox_images"),
        STUB_SCORER,
        POLICY,
    )
    job.start(load_stream(spark, data_dir, "api_requests")).awaitTermination()
    return job.results.read(spark).select(
        "request_id", "ts", "status", "error", "n_detections", "summary"
    )


def request_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and responses, and return each request's latency and whether it met the 60-second timeout."""
    job = RequestLatency(scratch_folder(spark, "latency"))
    logs = [
        load_stream(spark, data_dir, name)
        for name in ("api_requests", "model_responses")
    ]
    job.start(*logs).awaitTermination()
    return job.latency.read(spark)


def quota_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests, and return each API key's monthly usage counter."""
    job = QuotaCounters(scratch_folder(spark, "quota"))
    job.start(load_stream(spark, data_dir, "api_requests")).awaitTermination()
    return job.usage.read(spark)


def _load_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_stored_objects(spark, table_path(data_dir, "inbox_images"))


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(
        load(spark, data_dir, "api_requests"), _load_inbox(spark, data_dir), POLICY
    )


def _run_answer_job(
    spark: SparkSession, data_dir: str
) -> scoring_jobs.PredictionOutputs:
    requests_path = table_path(data_dir, "api_requests")
    images_path = table_path(data_dir, "inbox_images")
    return scoring_jobs.process_requests(
        spark,
        requests_path,
        images_path,
        scratch_folder(spark, "answers"),
        STUB_SCORER,
        POLICY,
    )
