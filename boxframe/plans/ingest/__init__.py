"""Queries for listing source files, syncing them to the raw stores and planning retention."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from boxframe import paths
from boxframe.jobs import sync
from boxframe.operators import ingest, retention
from boxframe.plans.inputs import image_source, label_source
from boxframe.session import scratch_folder
from boxframe.sources import files
from boxframe.sources.tables import load, table_path

# Snapshot time of the `store_objects` inventory.
LISTED_AT = datetime(2025, 4, 3, tzinfo=UTC)


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all source image and label files with their sizes."""
    return ingest.list_source_files(*_load_sources(spark, data_dir))


def pair_images_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source image to its label file."""
    return ingest.pair_images_labels(*_load_sources(spark, data_dir))


def unlabeled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images that a sync skips because they have no label file."""
    return ingest.unlabeled_images(*_load_sources(spark, data_dir))


def first_n_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 image-label pairs, as selected for a trial upload."""
    return ingest.first_n_pairs(pair_images_labels(spark, data_dir)).selectExpr(
        "int(place) AS place",
        "dataset",
        "stem",
        "image_size + label_size AS pair_bytes",
    )


def sync_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the paired files missing from the raw stores, and return each file's status: copied or skipped."""
    images, labels, inventory = _get_sync_paths(spark, data_dir)
    output = scratch_folder(spark, "sync")
    raw = paths.join(output, "raw")
    report = paths.join(output, "report")
    return sync.sync_raw_files(
        spark, images, labels, raw, inventory=inventory, report=report
    ).files.drop("file_name")


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a sync would copy and skip per dataset, with and without force."""
    inventory = sync.read_raw_inventory(spark, table_path(data_dir, "store_objects"))
    return ingest.sync_report(
        ingest.build_sync_plan(pair_images_labels(spark, data_dir), inventory)
    )


def merge_raw_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the post-sync inventory of the raw stores."""
    return sync.merge_raw_listing(
        spark, *_get_sync_paths(spark, data_dir), scratch_folder(spark, "listing")
    )


def retention_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """Identify the stored objects that are due to be archived, aborted or expired."""
    return retention.retention_plan(load(spark, data_dir, "store_objects"), as_of)


def _get_sync_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        image_source(spark, data_dir),
        label_source(spark, data_dir),
        table_path(data_dir, "store_objects"),
    )


def _load_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return files.image_files(spark, image_source(spark, data_dir)), files.label_files(
        spark, label_source(spark, data_dir)
    )
