"""Checkpointed DataFrames with size statistics, used to choose a query plan without another pass over the data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import AtomicType, BinaryType, NullType, StringType, StructField

from boxframe.session import checkpoint

BROADCAST_SETTING = "spark.boxframe.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

FILES_PER_TASK_SETTING = "spark.boxframe.filesPerTask"
DEFAULT_FILES_PER_TASK = 2_000
_FILE_BYTES_PER_TASK = 512 * 1024 * 1024


@dataclass(frozen=True)
class MeasuredFrame:
    """Checkpointed `rows` with their `count`, estimated size in bytes and, for file listings, total file `size`."""

    rows: DataFrame
    count: int
    row_bytes: int
    file_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the session's broadcast threshold."""
        return self.row_bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast hint if they fit the threshold, or a shuffled hash join hint otherwise."""
        return (
            broadcast(self.rows)
            if self.fits_broadcast
            else self.rows.hint("shuffle_hash")
        )

    @property
    def file_tasks(self) -> int:
        """The number of tasks needed to keep each task and retry short, assuming one file per row."""
        files_per_task = int(
            self.rows.sparkSession.conf.get(
                FILES_PER_TASK_SETTING, str(DEFAULT_FILES_PER_TASK)
            )
        )
        return math.ceil(
            max(self.count / files_per_task, self.file_bytes / _FILE_BYTES_PER_TASK)
        )


def checkpoint_and_measure(df: DataFrame) -> MeasuredFrame:
    """Checkpoint `df` and collect its row count and size metrics in the same pass."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(0).cast("bigint"))
    file_bytes = col("size") if ("size", "bigint") in df.dtypes else lit(0)
    metric_exprs = (
        F.count("*").alias("count"),
        F.sum(row_bytes).alias("row_bytes"),
        F.sum(file_bytes).alias("file_bytes"),
    )
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *metric_exprs))
    try:
        metrics = observation.get
    except Py4JJavaError:
        metrics = {}
    # When Spark optimizes away a plan that it knows is empty, it drops the observation too.
    metrics = metrics or checkpointed_df.select(*metric_exprs).first().asDict()
    return MeasuredFrame(
        checkpointed_df, **{name: total or 0 for name, total in metrics.items()}
    )


def _estimate_field_bytes(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(column), lit(0)) + 8
    return (
        lit(8)
        if isinstance(field.dataType, AtomicType | NullType)
        else octet_length(to_json(array(column)))
    )
