"""Score stored images, process prediction requests and write detector responses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from boxframe import paths
from boxframe.functions.text import stem
from boxframe.jobs.errors import raise_if_any
from boxframe.operators import requests as request_ops
from boxframe.operators import scoring, suppression
from boxframe.operators.labels import CORNERS, IMAGE_KEY
from boxframe.operators.requests import DEFAULT_POLICY, RequestPolicy
from boxframe.operators.scoring import Scorer
from boxframe.operators.suppression import DEFAULT_SUPPRESSION, OUTPUT_KEY, Suppression
from boxframe.scale.tasks import repartition_if_small
from boxframe.session import checkpoint
from boxframe.sinks.tables import write_table
from boxframe.sources import files
from boxframe.sources.files import Collection
from boxframe.sources.tables import read_table


@dataclass(frozen=True)
class PredictionOutputs:
    """Tables written by `process_requests`, with one result and one log record per request."""

    results: DataFrame
    log: DataFrame


def detect_objects(
    spark: SparkSession, images: str, output: str, scorer: Scorer
) -> DataFrame:
    """Score stored images and return one row per detection.

    Writes one JSON line per decoded image to `{output}/detections`, including images with no detections. All other
    images are written to `{output}/rejected` with the reason. If the model can't be loaded, the job fails before
    modifying either output.

    Args:
        images: An `inbox_images` table, or a directory with one subdirectory per bucket.
    """
    images_df = files.with_content(files.read_stored_objects(spark, images)).select(
        "uri", "content_type", "content"
    )
    scored_df = checkpoint(scoring.detect_objects(images_df, scorer))
    records = scoring.to_response_records(col("detections"), scorer.classes).alias(
        "detections"
    )
    write_table(
        scored_df.filter("error IS NULL").select("uri", records),
        paths.join(output, "detections"),
        "json",
    )
    write_table(
        scored_df.filter("error IS NOT NULL").select("uri", "error"),
        paths.join(output, "rejected"),
    )
    return scoring.explode_detections(scored_df, ["uri"], scorer.classes)


def score_datasets(
    spark: SparkSession, images: Collection, output: str, scorer: Scorer, model: str
) -> DataFrame:
    """Run a detector on the datasets' .png images and write the detections as a `candidate_boxes` table.

    This table is the input to `evaluate_detector`, so any model can be evaluated against the annotations. Images that
    fail scoring have no rows in it, so their objects count as false negatives. They are listed with the reason in
    `{output}-rejected`. If the input is non-empty and every image fails, `PartialFailure` is raised and `output` is
    not written.
    """
    name = col("file_name")
    images_df = files.with_content(
        files.image_files(spark, images, every_core=True).filter(name.endswith(".png"))
    )
    input_df = images_df.select(
        "dataset",
        stem(name, ".png").alias("image_id"),
        lit(model).alias("model"),
        "content",
    )
    scored_df = checkpoint(scoring.score_contents(input_df, scorer))
    rejected_df = write_table(
        scored_df.filter("error IS NOT NULL").drop("detections"),
        f"{output.rstrip('/')}-rejected",
    )
    if scored_df.filter("error IS NULL").isEmpty():
        raise_if_any(rejected_df, "images were rejected, and none was scored")
    boxes_df = scoring.explode_detections(scored_df, [*IMAGE_KEY, "model"]).drop(
        "class_name"
    )
    return write_table(
        boxes_df.withColumns({corner: col(corner).cast("float") for corner in CORNERS}),
        output,
    )


def process_requests(
    spark: SparkSession,
    requests: str,
    images: str,
    output: str,
    scorer: Scorer,
    policy: RequestPolicy = DEFAULT_POLICY,
) -> PredictionOutputs:
    """Process an `api_requests` table and write `{output}/results` (Parquet) and `{output}/log` (JSON Lines)."""
    requests_df = repartition_if_small(
        read_table(spark, requests, "api_requests"), "request_id"
    )
    responses_df = request_ops.answer_requests(
        requests_df, files.read_stored_objects(spark, images), scorer, policy
    )
    results_df = write_table(responses_df, paths.join(output, "results"))
    return PredictionOutputs(
        results_df,
        write_table(
            request_ops.prediction_log(results_df), paths.join(output, "log"), "json"
        ),
    )


def format_detections(
    spark: SparkSession,
    candidates: str,
    output: str,
    rule: Suppression = DEFAULT_SUPPRESSION,
) -> DataFrame:
    """Write one JSON response per model and image in a `candidate_boxes` table and return their detections."""
    responses_df = suppression.response_documents(
        read_table(spark, candidates, "candidate_boxes"), rule
    )
    exploded_df = write_table(responses_df, output, "json").select(
        "*", posexplode("detections").alias("place", "found")
    )
    corners = [
        f"found.bbox[{index}] AS {corner}" for index, corner in enumerate(CORNERS)
    ]
    return exploded_df.selectExpr(
        *OUTPUT_KEY,
        "place",
        "found.class_id",
        "found.class_name",
        "found.confidence",
        *corners,
    )
