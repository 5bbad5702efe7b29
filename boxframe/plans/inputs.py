"""Input paths and intermediate results shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe import paths
from boxframe.jobs.curation import curate_labels
from boxframe.operators import arrivals, labels, retraining
from boxframe.session import scratch_folder
from boxframe.sources import files
from boxframe.sources.tables import load, table_path


def image_source(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the `image_files` table, falling back to the `{dataset}/image_2` folders."""
    return _resolve_source_path(spark, data_dir, "image_files", "image_2")


def label_source(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the `label_files` table, falling back to the `{dataset}/label_2` folders."""
    return _resolve_source_path(spark, data_dir, "label_files", "label_2")


def load_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of all label files with their line numbers."""
    return labels.scan_label_lines(
        files.read_label_texts(spark, label_source(spark, data_dir))
    )


def load_curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated rows without materializing them, so downstream queries parse only the fields they use."""
    return labels.curate(load_label_lines(spark, data_dir))


def write_curated_table(spark: SparkSession, data_dir: str) -> str:
    """Write the curated table and return its path, for jobs that read it from storage."""
    folder = scratch_folder(spark, "curated")
    curate_labels(spark, label_source(spark, data_dir), folder)
    return folder


def load_notices_and_images(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the label arrival events and the raw images they are validated against."""
    return load(spark, data_dir, "label_arrivals"), arrivals.raw_images(
        load(spark, data_dir, "store_objects")
    )


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retraining decision for each accepted label arrival event in batch mode."""
    accepted = arrivals.accept_label_arrivals(
        *load_notices_and_images(spark, data_dir)
    ).filter("outcome = 'accepted'")
    return retraining.retrain_decisions(
        accepted.select("dataset", "event_id", "received_at", "image_key")
    )


def _resolve_source_path(
    spark: SparkSession, data_dir: str, table: str, subfolder: str
) -> str:
    path = table_path(data_dir, table)
    return (
        path
        if paths.exists(spark, path)
        else paths.join(data_dir, files.DATASET_PLACEHOLDER, subfolder)
    )
