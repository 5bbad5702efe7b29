"""Traffic, latency and quota metrics from the API's request and response logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from boxframe.functions.times import (
    MICROS,
    PERIOD_SECONDS,
    micros_between,
    period_start,
    utc_month,
)
from boxframe.operators.requests import filter_prediction_requests
from boxframe.scale.ordering import with_row_numbers

MONTHLY_QUOTA = 1_000
TIMEOUT_SECONDS = 60


def get_distinct_keyed_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that have an API key, regardless of route or outcome."""
    return (
        requests.filter("api_key IS NOT NULL")
        .select("request_id", "ts", "api_key")
        .distinct()
    )


def quota_usage(requests: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    """Compute a running request count per API key and UTC month, and flag requests that are `over_quota`."""
    keyed_requests = get_distinct_keyed_requests(requests).withColumn(
        "month_start", utc_month("ts")
    )
    return with_row_numbers(
        keyed_requests, ["api_key", "month_start"], ["ts", "request_id"]
    ).selectExpr(
        "request_id",
        "api_key",
        "month_start",
        "place AS used",
        f"place > {quota} AS over_quota",
    )


def quota_counters(requests: DataFrame, quota: int = MONTHLY_QUOTA) -> DataFrame:
    """Aggregate quota usage per API key and UTC month. Supports batch and streaming input."""
    monthly_counts = (
        get_distinct_keyed_requests(requests)
        .groupBy("api_key", utc_month("ts").alias("month_start"))
        .agg(count("*").alias("used"), F.max("ts").alias("last_request_at"))
    )
    return monthly_counts.selectExpr(
        "api_key",
        "month_start",
        "used",
        f"greatest({quota} - used, 0) AS remaining",
        f"used > {quota} AS over_quota",
        "last_request_at",
    )


def request_latency(
    requests: DataFrame, responses: DataFrame, timeout: int = TIMEOUT_SECONDS
) -> DataFrame:
    """Return whether each prediction request got a response within `timeout`, with its endpoint and latency.

    Supports batch and streaming input. The logs are combined with a union and an aggregation, because a
    stream-stream outer join emits unmatched requests only after the watermark passes and drops late data. The
    aggregation emits them immediately and updates them when the response arrives.
    """
    request_events = filter_prediction_requests(requests).selectExpr(
        "request_id", "ts AS requested_at"
    )
    response_events = responses.selectExpr(
        "request_id", "ts AS responded_at", "endpoint"
    )
    merged = (
        request_events.unionByName(response_events, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("requested_at", "responded_at", "endpoint")
            ]
        )
    )
    latencies = merged.filter("requested_at IS NOT NULL").withColumn(
        "delay", _latency_micros("requested_at", timeout)
    )
    return latencies.selectExpr(
        "request_id",
        "requested_at",
        "delay IS NOT NULL AS answered",
        "if(delay IS NULL, NULL, endpoint) AS endpoint",
        "delay / 1000 AS latency_ms",
    )


def api_traffic_metrics(
    validated: DataFrame,
    responses: DataFrame,
    period: int = PERIOD_SECONDS,
    timeout: int = TIMEOUT_SECONDS,
) -> DataFrame:
    """Count requests, errors, clients and on-time responses, and sum response latency, per period with traffic."""
    response_times = responses.selectExpr(
        "request_id", "ts AS responded_at"
    ).dropDuplicates(["request_id"])
    return (
        validated.join(response_times, "request_id", "left")
        .withColumn("delay", _latency_micros("ts", timeout))
        .groupBy(period_start("ts", period).alias("period_start"))
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(status = 400) AS n_4xx"),
            expr("count_if(status = 500) AS n_5xx"),
            expr("count(DISTINCT api_key) AS n_clients"),
            expr("count(delay) AS n_answered"),
            expr("coalesce(sum(delay), 0) / 1000 AS latency_ms"),
        )
    )


def _latency_micros(requested_at: str, timeout: int) -> Column:
    """Return the latency in microseconds, or null if `responded_at` is null, before the request or past the timeout."""
    latency = micros_between(requested_at, "responded_at")
    return when(latency.between(0, timeout * MICROS), latency)
