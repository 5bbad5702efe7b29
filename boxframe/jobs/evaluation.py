"""Evaluate detectors against the curated annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from boxframe.jobs.export import exported_files, exported_objects
from boxframe.operators.evaluation import Evaluation
from boxframe.operators.labels import IMAGE_KEY
from boxframe.operators.matching import truth_boxes
from boxframe.operators.runs import score_report
from boxframe.operators.suppression import DEFAULT_SUPPRESSION, Suppression
from boxframe.scale.joins import broadcast_if_small
from boxframe.session import checkpoint
from boxframe.sinks.tables import write_table
from boxframe.sources.files import Collection
from boxframe.sources.tables import read_curated, read_table


def evaluate_detector(
    spark: SparkSession,
    candidates: str,
    curated: str | DataFrame,
    output: str,
    *,
    val_only: Collection | None = None,
    rule: Suppression = DEFAULT_SUPPRESSION,
) -> DataFrame:
    """Evaluate each model in a `candidate_boxes` table on each dataset in the curated table.

    Writes a text report to `output` with four metrics per model and dataset, as name=value lines.
    Set `val_only` to a model's training exports to restrict predictions and ground truth to their validation split.
    """
    boxes_df, annotations_df = read_table(
        spark, candidates, "candidate_boxes"
    ), read_curated(spark, curated)
    ground_truth_df, models_df = checkpoint(
        truth_boxes(annotations_df)
    ), boxes_df.select("model")
    if val_only is not None:
        exported_df = exported_files(exported_objects(spark, val_only), "images", "png")
        val_keys_df = broadcast_if_small(
            exported_df.filter("split = 'val'").select(*IMAGE_KEY)
        )
        boxes_df, ground_truth_df = (
            df.join(val_keys_df, IMAGE_KEY, "left_semi")
            for df in (boxes_df, ground_truth_df)
        )
    scores_df = checkpoint(
        Evaluation(boxes_df, ground_truth_df, rule, models=models_df).scores()
    )
    report = format_string(
        "model=%s\ndataset=%s\n%s", "model", "dataset", score_report()
    )
    write_table(scores_df.select(report.alias("value")), output, "text")
    return scores_df
