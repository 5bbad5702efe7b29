"""Queries that train the built-in detector, on demand or when retraining is triggered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe import paths
from boxframe.plans.inputs import (
    load_curated_rows,
    image_source,
    label_source,
    retrain_decisions,
)
from boxframe.session import scratch_folder
from boxframe.sources.tables import empty_table, table_path
