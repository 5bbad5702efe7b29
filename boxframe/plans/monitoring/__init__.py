"""Queries for dashboard time series and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxframe.jobs import monitoring as monitoring_jobs
from boxframe.operators import monitoring
from boxframe.session import scratch_folder
from boxframe.sources.tables import load, load_stream, table_path
from boxframe.streaming.monitoring import MetricRollup, ThresholdAlarm


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's five-minute time series."""
    return monitoring_jobs.metric_rollup(
        spark, table_path(data_dir, "metric_points"), scratch_folder(spark, "series")
    )


def threshold_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a notification for each state change of an endpoint's server-error alarm, and return the changes."""
    notifications_path = scratch_folder(spark, "notices")
    return monitoring_jobs.threshold_alarm(
        spark, table_path(data_dir, "metric_points"), notifications_path
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metric value for each single-value panel."""
    return monitoring.latest_metrics(load(spark, data_dir, "metric_points"))


def error_rate_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per endpoint and five-minute period, flagging rates above 5%."""
    return monitoring.error_rate_alarm(load(spark, data_dir, "metric_points"))


def idle_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of six hours or more in which an endpoint received no requests."""
    return monitoring.idle_alarm(load(spark, data_dir, "metric_points"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail latency of each endpoint, API and handler."""
    return monitoring.latency_percentiles(load(spark, data_dir, "metric_points"))


def metric_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points, and return the aggregated time series."""
    job = MetricRollup(scratch_folder(spark, "rollup"))
    job.start(load_stream(spark, data_dir, "metric_points")).awaitTermination()
    return job.series.read(spark)


def threshold_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric points, and return the alarm history."""
    job = ThresholdAlarm(scratch_folder(spark, "alarm"))
    job.start(load_stream(spark, data_dir, "metric_points")).awaitTermination()
    return job.history.read(spark)
