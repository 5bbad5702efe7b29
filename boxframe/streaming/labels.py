"""Streaming jobs that validate label notifications, upsert the curated table and trigger retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from boxframe import paths
from boxframe.operators import arrivals as arrival_ops
from boxframe.operators import retraining
from boxframe.operators.arrivals import FILE_KEY, IMAGE_OBJECT_KEY
from boxframe.operators.labels import CURATED_SCHEMA
from boxframe.operators.retraining import DEFAULT_RULE, RetrainRule
from boxframe.scale.joins import semi_join
from boxframe.session import checkpoint
from boxframe.sources.tables import read_table
from boxframe.streaming.tables import (
    TOMBSTONE_COLUMN,
    AppendTable,
    UpsertTable,
    start_foreach_batch,
)


class LabelAcceptance:
    """Records each label notification in `notices` as accepted or skipped. Skipped notifications are never retried.

    `inventory` is the path of a `store_objects` table. It is reloaded in each micro-batch to pick up new images.
    """

    def __init__(self, output: str, inventory: str) -> None:
        self.output, self.inventory = output, inventory
        self.notices = AppendTable(
            paths.join(output, "notices"),
            "event_id bigint, dataset string, received_at timestamp, label_key string, image_key string, "
            "outcome string",
        )

    def start(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a `label_arrivals` stream."""
        return start_foreach_batch(
            arrivals.drop("content"), self.output, self._handle, every=every
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.notices.append(
            _with_outcomes(batch_df, self.inventory).drop("image_at"), batch_id
        )


class RetrainTrigger:
    """Logs a decision for each accepted label in `decisions`, and each triggered retraining in `requests`.

    Notifications must arrive in `received_at` order across micro-batches; each batch is sorted internally. Counters
    are stored in the `state` table because Spark's keyed state would route a high-volume dataset through one task.
    """

    def __init__(
        self, output: str, inventory: str, rule: RetrainRule = DEFAULT_RULE
    ) -> None:
        self.output = output
        self.inventory = inventory
        self.rule = rule
        self.decisions = AppendTable(
            paths.join(output, "decisions"),
            "dataset string, seq bigint, event_id bigint, received_at timestamp, new_images bigint, fired boolean, "
            "execution_name string",
        )
        self.requests = AppendTable(
            paths.join(output, "requests"),
            "dataset string, execution_name string, received_at timestamp, new_images bigint",
        )
        self.state = UpsertTable(
            paths.join(output, "state"), retraining.STATE_SCHEMA, ("dataset",)
        )

    def start(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a `label_arrivals` stream."""
        return start_foreach_batch(
            arrivals.drop("content"), self.output, self._handle, every=every
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self.state.read(batch_df.sparkSession, before=batch_id)
        accepted = _with_outcomes(batch_df, self.inventory).filter(
            "outcome = 'accepted'"
        )
        decisions = retraining.retrain_decisions(
            accepted.select("dataset", "event_id", "received_at"), self.rule, state
        )
        committed_decisions = self.decisions.append(decisions, batch_id)
        self.requests.append(
            committed_decisions.filter("fired").drop("seq", "event_id", "fired"),
            batch_id,
        )
        self.state.merge(retraining.next_state(committed_decisions, state), batch_id)


class CuratedUpserts:
    """Upserts uploaded label files into `curated`, replacing all existing rows for each file.

    Uploads may arrive out of order. Each one writes a timestamped tombstone, even if it has no annotations, so a
    late-arriving older version cannot overwrite a newer one.
    """

    def __init__(self, output: str) -> None:
        self.output = output
        schema = f"{CURATED_SCHEMA}, uploaded_at timestamp, event_id bigint"
        self.curated = UpsertTable(
            paths.join(output, "curated"), schema, tuple(FILE_KEY)
        )

    def start(
        self, initial_df: DataFrame, arrivals: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a `label_arrivals` stream. `initial_df` seeds the curated table on the first run only."""
        self.curated.initialize(initial_df)
        return start_foreach_batch(arrivals, self.output, self._handle, every=every)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        uploads = checkpoint(arrival_ops.latest_uploads(batch_df))
        tombstones = self.curated.changes(
            batch_df.sparkSession, before=batch_id, only=uploads
        ).filter(TOMBSTONE_COLUMN)
        stored = tombstones.selectExpr(
            *FILE_KEY, "struct(uploaded_at, event_id) AS stored"
        )
        updates = uploads.join(stored, FILE_KEY, "left").filter(
            "stored IS NULL OR struct(uploaded_at, event_id) > stored"
        )
        new_tombstones = updates.select(
            *FILE_KEY, "uploaded_at", "event_id", lit(True).alias(TOMBSTONE_COLUMN)
        )
        changes = arrival_ops.curate_uploads(updates).unionByName(
            new_tombstones, allowMissingColumns=True
        )
        self.curated.merge(changes, batch_id)


def _with_outcomes(batch_df: DataFrame, inventory: str) -> DataFrame:
    """Add each notification's outcome, pre-filtering the much larger inventory to the batch's images for the join."""
    images = arrival_ops.raw_images(
        read_table(batch_df.sparkSession, inventory, "store_objects")
    )
    matched_images = semi_join(
        images, arrival_ops.with_image_key(batch_df), IMAGE_OBJECT_KEY
    )
    return arrival_ops.accept_label_arrivals(batch_df, matched_images)
