"""Parquet tables with exactly-once appends and upserts from micro-batches.

Spark replays interrupted micro-batches. To make retries idempotent, each batch writes to its own directory, which is
only read once Spark has committed it, and depends only on the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.streaming import StreamingQuery

from boxframe import paths
from boxframe.scale.joins import semi_join, null_safe_anti_join
from boxframe.sources.tables import empty_table

BATCH_ID_COLUMN = "batch_id"

# True for tombstone rows, which mark the existing rows for a key as deleted.
TOMBSTONE_COLUMN = "removed"


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and stores its checkpoint under `output`."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", paths.join(output, "checkpoint")
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID, compatible with any reader of Hive-style partitions."""

    path: str
    schema: str
    file_format: str = "parquet"

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless an earlier attempt already committed it, and return the committed rows."""
        if self.is_complete(df.sparkSession, batch_id):
            # Keep the committed rows, as readers may have seen them. Still evaluate the batch to update stream state.
            df.write.mode("append").format("noop").save()
        else:
            df.write.mode("overwrite").format(self.file_format).save(
                self._folder(batch_id)
            )
        return self.read_batches(df.sparkSession, [batch_id]).drop(BATCH_ID_COLUMN)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(spark, self.batch_ids(spark)).drop(BATCH_ID_COLUMN)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return committed batch IDs, oldest first. Batches run sequentially, so only the last can be incomplete."""
        partitions = [
            name.partition("=") for name in paths.list_names(spark, self.path)
        ]
        ids = sorted(
            int(value) for column, _, value in partitions if column == BATCH_ID_COLUMN
        )
        return ids if not ids or self.is_complete(spark, ids[-1]) else ids[:-1]

    def is_complete(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a batch has been committed, based on its `_SUCCESS` marker."""
        return paths.exists(spark, paths.join(self._folder(batch_id), "_SUCCESS"))

    def read_batches(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` partition column."""
        schema = f"{self.schema}, {BATCH_ID_COLUMN} bigint"
        if not batch_ids:
            return empty_table(spark, schema)
        reader = (
            spark.read.schema(schema)
            .format(self.file_format)
            .option("basePath", self.path)
        )
        return reader.load([self._folder(batch_id) for batch_id in batch_ids])

    def _folder(self, batch_id: int) -> str:
        return paths.join(self.path, f"{BATCH_ID_COLUMN}={batch_id}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each micro-batch replaces all rows for the keys it contains.

    Each batch writes only its changes, and reads resolve each key to the latest batch that contains it. Tiered
    compaction limits read amplification: every `fan_in`-th batch includes the changes since the previous compaction,
    every `fan_in`-th compaction merges those compacted batches, and so on. The initial snapshot is never rewritten.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    fan_in: int = 8

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot unless it has already been committed."""
        if not self._part("initial").is_complete(df.sparkSession, 0):
            self._part("initial").append(df, 0)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes` by key. A row with `TOMBSTONE_COLUMN` set to true deletes the existing rows for its key."""
        spark = changes.sparkSession
        changelog = self._part("changes")
        if batches_to_compact := self._covering(
            spark, self._first_covered(batch_id), batch_id - 1
        ):
            earlier_changes = changelog.read_batches(spark, batches_to_compact)
            current_changes = changes.withColumn(BATCH_ID_COLUMN, lit(batch_id))
            changes = self._newest(
                earlier_changes.unionByName(current_changes, allowMissingColumns=True)
            )
        changelog.append(changes, batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to the batch ID given in `before`."""
        df = self.changes(spark, before)
        if self._part("initial").is_complete(spark, 0):
            df = null_safe_anti_join(
                self._part("initial").read(spark), df, self.key
            ).unionByName(df)
        return df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)

    def changes(
        self,
        spark: SparkSession,
        before: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest rows for each changed key, including tombstones, optionally limited to keys in `only`."""
        last_batch_id = (
            max(self._part("changes").batch_ids(spark), default=-1)
            if before is None
            else before - 1
        )
        active_batch_ids = self._covering(spark, 0, last_batch_id)
        df = self._part("changes").read_batches(spark, active_batch_ids)
        if active_batch_ids and only is not None:
            df = semi_join(df, only, self.key)
        return (
            self._newest(df) if len(active_batch_ids) > 1 else df.drop(BATCH_ID_COLUMN)
        )

    def _part(self, name: str) -> AppendTable:
        return AppendTable(
            paths.join(self.path, name), f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        )

    def _covering(
        self, spark: SparkSession, first_batch_id: int, last_batch_id: int
    ) -> list[int]:
        """Return the batch IDs needed to read all changes in an inclusive range, accounting for compaction."""
        batch_ids = []
        while last_batch_id >= first_batch_id:
            if self._part("changes").is_complete(spark, last_batch_id):
                batch_ids.append(last_batch_id)
                last_batch_id = self._first_covered(last_batch_id)
            last_batch_id -= 1
        return batch_ids

    def _first_covered(self, batch_id: int) -> int:
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_ID_COLUMN))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", BATCH_ID_COLUMN)
        )
