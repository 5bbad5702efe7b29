"""Compressed intermediate tables, for operators whose intermediate results are as large as the corpus."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from boxframe import paths
from boxframe.llm.frames import get_shuffle_partitions
from boxframe.session import prepare, scratch_folder

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each sorted bucket is a single file here, so joins can rely on its sort order.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # With dictionary encoding disabled, the v2 writer delta-encodes sorted strings.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    # A single row can be megabytes in size, so the writer must check its buffers from the first row.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


class StoredTable:
    """A DataFrame written to a new `folder` under `root` (default: the session's checkpoint folder), read as `rows`.

    With `bucket_by`, the table is also bucketed and sorted by these columns, so that Spark joins and groups it without
    a shuffle. Spark keeps bucketing metadata in its catalog, where the table has a random name until `discard`.
    """

    def __init__(
        self,
        df: DataFrame,
        prefix: str,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
        root: str | None = None,
    ) -> None:
        self._spark = spark = prepare(df.sparkSession)
        self.folder = (
            paths.join(root, f"{prefix}-{uuid.uuid4().hex}")
            if root
            else scratch_folder(spark, prefix)
        )
        self._name = f"{prefix}_{uuid.uuid4().hex}" if bucket_by else None
        with _temporary_conf(spark, _WRITE_CONF):
            if self._name:
                buckets = buckets or get_shuffle_partitions(spark)
                writer = df.write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by)
                writer.saveAsTable(
                    self._name, "parquet", path=self.folder, **_PARQUET_OPTIONS
                )
            else:
                df.write.save(self.folder, "parquet", **_PARQUET_OPTIONS)
        self.rows = (
            spark.table(self._name)
            if self._name
            else spark.read.schema(df.schema).parquet(self.folder)
        )

    def discard(self) -> None:
        """Remove the folder and the catalog entry that this object created."""
        if self._name:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )


class ReopenedTable:
    """A `StoredTable` written by an earlier run, read as `rows` with its original bucketing."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> None:
        self.folder = folder
        self.rows = prepare(spark).read.parquet(folder)
        self._name = f"reopened_{uuid.uuid4().hex}"
        if keys := ", ".join(bucket_by):
            layout = f"USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {self._name} ({self.rows.schema.toDDL()}) {layout} LOCATION {{at}}",
                at=folder,
            )
            self.rows = spark.table(self._name)

    def discard(self) -> None:
        """Remove the catalog entry. The files are kept because this run doesn't own them."""
        self.rows.sparkSession.sql(f"DROP TABLE IF EXISTS {self._name}")


@contextlib.contextmanager
def _temporary_conf(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config values, skipping keys that are already set in the session."""
    unset_keys = [key for key in changed if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, changed[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
