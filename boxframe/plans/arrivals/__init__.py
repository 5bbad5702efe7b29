"""Queries for label file arrival events and the count-based retraining trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from boxframe.operators.labels import CORNERS
from boxframe.plans.inputs import (
    load_curated_rows,
    load_notices_and_images,
    retrain_decisions,
)
from boxframe.session import scratch_folder
from boxframe.sources.tables import load_stream, table_path
from boxframe.streaming.labels import CuratedUpserts, LabelAcceptance, RetrainTrigger


def accept_label_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the label arrival events, and return each marked as accepted or skipped."""
    job = LabelAcceptance(
        scratch_folder(spark, "acceptance"), table_path(data_dir, "store_objects")
    )
    job.start(load_stream(spark, data_dir, "label_arrivals")).awaitTermination()
    return job.notices.read(spark)


def retrain_trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the label arrival events through the retraining trigger, and return its decisions."""
    job = RetrainTrigger(
        scratch_folder(spark, "trigger"), table_path(data_dir, "store_objects")
    )
    job.start(load_stream(spark, data_dir, "label_arrivals")).awaitTermination()
    return job.decisions.read(spark)


def upsert_curated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of uploaded label files into the curated table, and return the final table's main columns."""
    job = CuratedUpserts(scratch_folder(spark, "upserts"))
    job.start(
        load_curated_rows(spark, data_dir),
        load_stream(spark, data_dir, "label_arrivals"),
    ).awaitTermination()
    curated = job.curated.read(spark)
    return curated.select(
        "dataset",
        "file_name",
        "line_no",
        "image_id",
        "class_name",
        *CORNERS,
        "bbox_area",
        "event_id",
    )
