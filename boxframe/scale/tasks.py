"""Helpers for repartitioning rows and applying Python functions per file or per batch of complete groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# An input row with only a file path can produce megabytes of content, so output batches are kept small.
_FILE_BATCH_SIZE = 128


def is_underpartitioned(scan_df: DataFrame) -> bool:
    """Return whether a table scan has too few partitions to keep the cluster busy.

    Pass a plain scan only: counting the partitions of a plan with shuffles would execute them.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    # A single file often has just one row group, which only one task reads regardless of how Spark splits the file.
    return 2 * num_splits <= num_cores or (
        num_splits <= num_cores and len(scan_df.inputFiles()) == 1
    )


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table's plain scan across all cores before expensive work. Large tables are unchanged."""
    return repartition_evenly(scan_df, key) if is_underpartitioned(scan_df) else scan_df


def repartition_evenly(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition rows that are slow to process, such as files to open, across all cores, or `tasks` tasks if greater.

    By default, Spark sizes partitions by bytes and would assign these rows to a handful of tasks. If the row count
    grows with the data, set `tasks` from `volume.MeasuredFrame.file_tasks`.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, tasks), *keys
    )


def map_files(
    files_df: DataFrame,
    input_cols: Sequence[str],
    result_ddl: str,
    func: Callable[..., dict],
    num_threads: int = 1,
) -> DataFrame:
    """Call `func` with each row's `input_cols` values, and replace those columns with the fields it returns.

    `result_ddl` is the schema of the returned fields; any that `func` omits are null. Other columns pass
    through as Arrow data, and the input columns, typically file contents, are never sent back to the JVM.
    For I/O-bound work against remote storage, set `num_threads` to run several threads per task.
    """

    def map_rows(*columns: list) -> list[dict]:
        with ThreadPoolExecutor(num_threads) as pool:
            return list((pool.map if num_threads > 1 else map)(func, *columns))

    return map_file_batches(files_df, input_cols, result_ddl, map_rows)


def map_file_batches(
    files_df: DataFrame,
    input_cols: Sequence[str],
    result_ddl: str,
    func: Callable[..., list[dict]],
) -> DataFrame:
    """Apply `func` like `map_files`, but per batch: it takes a list of values per input column and returns a list."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = [
        field for field in files_df.schema if field.name not in input_cols
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_type = to_arrow_type(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILE_BATCH_SIZE):
                chunk = batch.slice(start, _FILE_BATCH_SIZE)
                results = pa.array(
                    func(*(chunk[name].to_pylist() for name in input_cols)), result_type
                )
                yield pa.record_batch(
                    [*chunk.select(passthrough_cols), *results.flatten()],
                    [*passthrough_cols, *result_schema.names],
                )

    return files_df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *result_schema])
    )


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to batches of many groups, where each group is complete, contiguous and sorted by `order`.

    Unlike `applyInPandas`, this incurs Python overhead per batch rather than per group, which matters when a
    group is only a dozen boxes. The caller must ensure that every group fits in a task's memory.
    """

    def process_batches(batches: Batches) -> Batches:
        pending_group = None
        for batch in filter(len, batches):
            if pending_group is not None:
                batch = pa.concat_batches([pending_group, batch])
            last_group_start = np.flatnonzero(group_start_mask(batch, keys))[-1]
            if last_group_start:
                yield func(batch.slice(0, last_group_start))
            pending_group = batch.slice(last_group_start)
        if pending_group is not None:
            yield func(pending_group)

    # Sort by the key hash first, so most comparisons use a single integer instead of strings.
    hashed_df = df.repartition(*keys).withColumn("_hash", xxhash64(*keys))
    return (
        hashed_df.sortWithinPartitions("_hash", *keys, *order)
        .drop("_hash")
        .mapInArrow(process_batches, schema)
    )


def deduplicate_within_batches(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on a non-null integer `key` within each Arrow batch.

    Unlike batch deduplication, streaming deduplication shuffles every row, sending all duplicates of a row to one task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the rows whose keys differ from the previous row's. Keys must be non-null."""
    mask = np.zeros(batch.num_rows, dtype=bool)
    mask[:1] = True
    for key in keys:
        column = batch[key]
        mask[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return mask
