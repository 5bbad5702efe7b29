"""Queries for training run notifications, archives, histories and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from boxframe.session import scratch_folder
from boxframe.sources import files
from boxframe.sources.tables import load, table_path


def _load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_stored_objects(
        spark, table_path(data_dir, "run_archives"), "run_archives"
    )
