"""Queries that format candidate boxes and evaluate detectors against the ground-truth annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.jobs import evaluation as evaluation_jobs
from boxframe.jobs import scoring as scoring_jobs
from boxframe.operators import calibration
from boxframe.plans.inputs import load_curated_rows
from boxframe.session import checkpoint, scratch_folder
from boxframe.sources.tables import load, table_path


def format_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON response per model and image, and return their detection records."""
    output = scratch_folder(spark, "responses")
    return scoring_jobs.format_detections(
        spark, table_path(data_dir, "candidate_boxes"), output
    )


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, mAP50 and mAP50-95 per detector and dataset."""
    candidates_path = table_path(data_dir, "candidate_boxes")
    curated = load_curated_rows(spark, data_dir)
    return evaluation_jobs.evaluate_detector(
        spark, candidates_path, curated, scratch_folder(spark, "scores")
    )
