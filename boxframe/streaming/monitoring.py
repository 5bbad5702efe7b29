"""Streaming jobs that compute dashboard time series and the server-error alarm from metric points.

Late data is always included. To bound the state size instead, set a watermark on `ts` and use the batch jobs to
backfill any dropped points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from boxframe import paths
from boxframe.operators import monitoring
from boxframe.operators.monitoring import SERIES_KEY, SERVER_ERRORS
from boxframe.scale.joins import null_safe_anti_join
from boxframe.session import checkpoint
from boxframe.streaming.tables import (
    BATCH_ID_COLUMN,
    TOMBSTONE_COLUMN,
    AppendTable,
    UpsertTable,
    start_foreach_batch,
)

_ALARM_SCHEMA = "resource string, period_start timestamp, state string, errors double"
_ALARM_KEY = ("resource", "period_start")


class MetricRollup:
    """Upserts five-minute metric aggregates into `series`, including periods that are still open."""

    def __init__(self, output: str) -> None:
        self.output = output
        self.series = UpsertTable(
            paths.join(output, "series"),
            "namespace string, metric string, resource string, period_start timestamp, statistic string, "
            "value double, n_points bigint",
            (*SERIES_KEY, "period_start"),
        )

    def start(self, points: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a `metric_points` stream."""
        return start_foreach_batch(
            monitoring.metric_rollup(points),
            self.output,
            self.series.merge,
            "update",
            every,
        )


class ThresholdAlarm:
    """Records server-error alarm state transitions in `history`. Late data may add, move or remove a transition.

    Event time advances with the latest point of any metric, so an endpoint that stops reporting still returns to
    "OK". Each point also affects the next period, whose rows are buffered in `upcoming` until event time reaches it.
    """

    def __init__(self, output: str, threshold: float = 1) -> None:
        self.output, self.threshold = output, threshold
        self.history = UpsertTable(
            paths.join(output, "history"), _ALARM_SCHEMA, _ALARM_KEY
        )
        self.upcoming = AppendTable(
            paths.join(output, "upcoming"), f"{_ALARM_SCHEMA}, changed boolean"
        )

    def start(self, points: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a `metric_points` stream."""
        # Keep all other points, with null resource and value, so that they still advance event time.
        is_error_metric = monitoring.is_endpoint_reading(SERVER_ERRORS)
        errors = points.select(
            "ts",
            *[
                when(is_error_metric, col(name)).alias(name)
                for name in ("resource", "value")
            ],
        )
        states = monitoring.alarm_states(errors, self.threshold)
        return start_foreach_batch(states, self.output, self._handle, "update", every)

    def _handle(self, updates: DataFrame, batch_id: int) -> None:
        updates = checkpoint(updates)
        pending = self.upcoming.read_batches(
            updates.sparkSession, [batch_id - 1] if batch_id else []
        ).drop(BATCH_ID_COLUMN)
        periods = updates.unionByName(null_safe_anti_join(pending, updates, _ALARM_KEY))
        has_started = (
            col("period_start") < periods.select(F.max("period_start")).scalar()
        )
        started_periods = periods.filter(has_started & col("resource").isNotNull())
        self.history.merge(
            started_periods.withColumn(TOMBSTONE_COLUMN, ~col("changed")).drop(
                "changed"
            ),
            batch_id,
        )
        self.upcoming.append(periods.filter(~has_started), batch_id)
