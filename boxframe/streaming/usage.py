"""Streaming jobs that compute quota usage and request latency from API logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boxframe import paths
from boxframe.operators import usage
from boxframe.scale.tasks import deduplicate_within_batches
from boxframe.streaming.tables import UpsertTable, start_foreach_batch


class QuotaCounters:
    """Upserts monthly request counts per API key into `usage`. Duplicate requests are counted once."""

    def __init__(self, output: str, quota: int = usage.MONTHLY_QUOTA) -> None:
        self.output, self.quota = output, quota
        self.usage = UpsertTable(
            paths.join(output, "usage"),
            "api_key string, month_start date, used bigint, remaining bigint, over_quota boolean, "
            "last_request_at timestamp",
            ("api_key", "month_start"),
        )

    def start(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on an `api_requests` stream. Deduplication state is unbounded without a watermark on `ts`."""
        deduped = deduplicate_within_batches(
            requests.select("request_id", "ts", "api_key"), "request_id"
        )
        return start_foreach_batch(
            usage.quota_counters(deduped, self.quota),
            self.output,
            self.usage.merge,
            "update",
            every,
        )


class RequestLatency:
    """Upserts one row per prediction request into `latency`, marked as unanswered until its response arrives."""

    def __init__(self, output: str, timeout: int = usage.TIMEOUT_SECONDS) -> None:
        self.output, self.timeout = output, timeout
        self.latency = UpsertTable(
            paths.join(output, "latency"),
            "request_id bigint, requested_at timestamp, answered boolean, endpoint string, latency_ms double",
            ("request_id",),
        )

    def start(
        self, requests: DataFrame, responses: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on `api_requests` and `model_responses` streams. Either stream may lag behind the other."""
        joined = usage.request_latency(requests, responses, self.timeout)
        return start_foreach_batch(
            joined, self.output, self.latency.merge, "update", every
        )
