"""Queries for raw label lines, the curated annotation table and its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from boxframe.operators import labels, profiles
from boxframe.plans.inputs import (
    write_curated_table,
    load_curated_rows,
    load_label_lines,
    label_source,
)
from boxframe.session import scratch_folder


def scan_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all label files with their line numbers."""
    return load_label_lines(spark, data_dir)


def curation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that curation drops, keeps with data quality issues, or keeps without issues."""
    return labels.curation_loss_report(scan_label_lines(spark, data_dir))


def box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of box width, height and area per class."""
    return profiles.box_size_quantiles(load_curated_rows(spark, data_dir))


def approx_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct curated images, overall and per class."""
    return profiles.approx_class_coverage(load_curated_rows(spark, data_dir))
