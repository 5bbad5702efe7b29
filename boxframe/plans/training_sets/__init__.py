"""Queries for training set samples, splits, label documents, exports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from boxframe.operators import profiles
from boxframe.plans.inputs import (
    write_curated_table,
    load_curated_rows,
    image_source,
    label_source,
)
from boxframe.session import scratch_folder
from boxframe.sources import files
from boxframe.sources.tables import load, table_path
