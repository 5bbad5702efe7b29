"""Queries for the response logs of deployed detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.operators import responses
from boxframe.plans.serving import parse_requests
from boxframe.sources.tables import load


def normalize_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize detections from all response formats to a common schema."""
    return responses.normalize_detections(
        load(spark, data_dir, "model_responses")
    ).drop("ts", "endpoint")


def filter_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections that meet their request's confidence threshold."""
    return responses.filter_confidence(_load_filtered_detections(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections that meet the confidence threshold, per request and class."""
    return responses.class_counts(_load_filtered_detections(spark, data_dir))


def summarize_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line detection summary for each request."""
    return responses.summarize_detections(_load_filtered_detections(spark, data_dir))


def canonical_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each detection's bounding box to corner coordinates."""
    return responses.canonical_boxes(load(spark, data_dir, "model_responses"))


def overlay_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each detection to a rectangle in pixel coordinates with a caption."""
    return responses.overlay_boxes(load(spark, data_dir, "model_responses"))


def daily_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's daily distribution of detected classes and its change over time."""
    return responses.daily_class_mix(
        responses.normalize_detections(load(spark, data_dir, "model_responses"))
    )


def _load_filtered_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.filter_detections_by_threshold(
        load(spark, data_dir, "model_responses"), parse_requests(spark, data_dir)
    )
