"""Write dashboard time series and alarm notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.functions.times import utc_day
from boxframe.operators import monitoring
from boxframe.operators.monitoring import SERIES_KEY
from boxframe.session import checkpoint
from boxframe.sinks.tables import append_new, merge_partitions
from boxframe.sources.tables import read_table


def metric_rollup(spark: SparkSession, points: str, series: str) -> DataFrame:
    """Aggregate a `metric_points` table by period into the day-partitioned `series` table and return the rollup.

    Periods covered by the input are upserted and all others are preserved, so a run can backfill any time range.
    """
    rollup_df = checkpoint(
        monitoring.metric_rollup(read_table(spark, points, "metric_points"))
    )
    merge_partitions(
        rollup_df.withColumn("day", utc_day("period_start")),
        series,
        [*SERIES_KEY, "period_start"],
        "day",
    )
    return rollup_df


def threshold_alarm(
    spark: SparkSession, points: str, notices: str, threshold: float = 1
) -> DataFrame:
    """Return all state transitions of the server-error alarms and append new ones to the `notices` table."""
    transitions_df = checkpoint(
        monitoring.threshold_alarm(
            read_table(spark, points, "metric_points"), threshold
        )
    )
    append_new(transitions_df, notices, ["resource", "period_start", "state"])
    return transitions_df
