"""Compute dashboard time series and alarms from metric data points.

Points are aggregated to one row per series and five-minute period before any sort. A window partitioned by
resource therefore holds at most 288 rows per day, regardless of that resource's traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lead,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    window,
    zeroifnull,
)

from boxframe.functions.numbers import all_finite
from boxframe.functions.times import (
    MICROS,
    PERIOD_SECONDS,
    micros_between,
    period_start,
    add_seconds,
)

SERIES_KEY = ["namespace", "metric", "resource"]

# Dashboard metrics, grouped by the statistic used to aggregate them.
STATISTICS = {
    "Average": ("ExecutorRunTime", "ModelLatency", "Invocation5XXErrors"),
    "Maximum": (
        "ProcessedImages",
        "FailedImages",
        "ProcessedAnnotations",
        "AvgFileSize",
        "CuratedObjectCount",
        "YoloTrainImages",
        "YoloValImages",
    ),
    "Sum": (
        "Count",
        "Latency",
        "4XXError",
        "5XXError",
        "Invocations",
        "Errors",
        "Duration",
    ),
}
LATENCY_METRICS = ("ModelLatency", "Latency", "Duration")
INVOCATIONS = "Invocations"
SERVER_ERRORS = "Invocation5XXErrors"


def metric_rollup(points: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Aggregate each dashboard series by period using its configured statistic. Supports batch and streaming input."""
    statistic = coalesce(
        *[
            when(col("metric").isin(*metrics), name)
            for name, metrics in STATISTICS.items()
        ]
    )
    dashboard_metrics = [
        metric for metrics in STATISTICS.values() for metric in metrics
    ]
    period_stats = (
        points.filter(col("metric").isin(dashboard_metrics) & all_finite("value"))
        .groupBy(*SERIES_KEY, window("ts", f"{period} seconds"))
        .agg(
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
            count("*").alias("n_points"),
        )
    )
    return period_stats.withColumn("statistic", statistic).selectExpr(
        *SERIES_KEY,
        "window.start AS period_start",
        "statistic",
        "CASE statistic WHEN 'Average' THEN total / n_points WHEN 'Maximum' THEN peak ELSE total END AS value",
        "n_points",
    )


def latest_metrics(points: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Return the maximum value in the latest non-empty period for each single-value dashboard panel."""
    latest = F.max(
        struct(period_start("ts", period).alias("period_start"), "value")
    ).alias("latest")
    panel_points = points.filter(
        col("metric").isin(*STATISTICS["Maximum"]) & all_finite("value")
    )
    return panel_points.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "latest.*")


def latency_percentiles(points: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 for each latency series, with a relative rank error of 1/accuracy."""
    percentiles = (
        points.filter(col("metric").isin(*LATENCY_METRICS) & all_finite("value"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("points"),
        )
    )
    return percentiles.selectExpr(
        "* EXCEPT (points)", "points[0] AS p50", "points[1] AS p95", "points[2] AS p99"
    )


def threshold_alarm(
    points: DataFrame, threshold: float = 1, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Return the state transitions of each endpoint's server-error alarm. A period with no data clears the alarm."""
    states = alarm_states(
        points.filter(is_endpoint_reading(SERVER_ERRORS)), threshold, period
    )
    return states.filter(
        col("changed") & (col("period_start") <= _latest_period(points, period))
    ).drop("changed")


def alarm_states(
    errors: DataFrame, threshold: float = 1, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Compute each resource's alarm `state` and `changed` flag for every period with data and the period after it.

    A two-period sliding window compares each period with the previous one. This detects transitions without
    sorting a resource's history or filling gaps, and supports both batch and streaming input.
    """
    windowed = errors.select(
        "resource",
        "ts",
        "value",
        window("ts", f"{2 * period} seconds", f"{period} seconds"),
    )
    current_period_start = add_seconds("window.start", period)
    is_current = col("ts") >= current_period_start
    totals = windowed.groupBy("resource", "window").agg(
        F.sum(when(is_current, col("value"))).alias("errors"),
        F.sum(when(~is_current, col("value"))).alias("errors_before"),
    )
    in_alarm, was_in_alarm = (
        coalesce(col(name) >= threshold, lit(False))
        for name in ("errors", "errors_before")
    )
    return totals.select(
        "resource",
        current_period_start.alias("period_start"),
        _alarm_state_column(in_alarm),
        zeroifnull("errors").alias("errors"),
        (in_alarm != was_in_alarm).alias("changed"),
    )


def error_rate_alarm(
    points: DataFrame, max_rate: float = 0.05, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Compute error rates by endpoint and period (null without invocations), with state "ALARM" above `max_rate`."""
    totals = (
        points.filter(is_endpoint_reading(INVOCATIONS, SERVER_ERRORS))
        .groupBy("resource", period_start("ts", period).alias("period_start"))
        .agg(
            expr(f"sum(if(metric = '{INVOCATIONS}', value, 0)) AS invocations"),
            expr(f"sum(if(metric = '{SERVER_ERRORS}', value, 0)) AS errors"),
        )
    )
    rates = totals.withColumn(
        "error_rate", expr("if(invocations > 0, errors / invocations, NULL)")
    )
    return rates.select("*", _alarm_state_column(col("error_rate") > max_rate))


def idle_alarm(
    points: DataFrame, idle_seconds: int = 6 * 3600, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Find intervals of at least `idle_seconds` in which an endpoint received no requests.

    An endpoint is monitored from its first data point to the latest data point of any series. Idle intervals are
    derived from the gaps between active periods, so empty periods are never materialized.
    """
    periods = (
        points.filter(is_endpoint_reading(INVOCATIONS))
        .groupBy("resource", period_start("ts", period).alias("start"))
        .agg((F.sum("value") > 0).alias("busy"))
    )
    resource_window = Window.partitionBy("resource").orderBy("start")
    boundaries = periods.withColumn(
        "is_first", row_number().over(resource_window) == 1
    ).filter("busy OR is_first")
    gaps = boundaries.withColumn(
        "next_busy", lead("start").over(resource_window)
    ).select(
        "resource",
        when(col("busy"), add_seconds("start", period))
        .otherwise(col("start"))
        .alias("idle_start"),
        coalesce(
            "next_busy", add_seconds(_latest_period(points, period), period)
        ).alias("idle_end"),
        isnull("next_busy").alias("ongoing"),
    )
    return gaps.filter(
        micros_between("idle_start", "idle_end") >= idle_seconds * MICROS
    ).select(
        "resource",
        "idle_start",
        "idle_end",
        add_seconds("idle_start", idle_seconds).alias("alarm_at"),
        "ongoing",
    )


def is_endpoint_reading(*metrics: str) -> Column:
    """Return a predicate matching finite data points of the given metrics from a named endpoint."""
    is_endpoint = expr("namespace = 'Endpoint' AND resource IS NOT NULL")
    return is_endpoint & col("metric").isin(*metrics) & all_finite("value")


def _latest_period(points: DataFrame, period: int) -> Column:
    return points.select(period_start(F.max("ts"), period)).scalar()


def _alarm_state_column(in_alarm: Column) -> Column:
    return when(in_alarm, "ALARM").otherwise("OK").alias("state")
