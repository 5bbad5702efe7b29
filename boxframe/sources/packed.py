"""Readers for packed Parquet tables (one row per file) that fetch selected files without shuffling their content."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from boxframe import storage
from boxframe.scale.tasks import repartition_evenly, is_underpartitioned
from boxframe.sources.tables import read_table

# A row's physical address, taken from `_metadata`: its Parquet file, input split, and row index within the file.
ADDRESS_COLUMNS = {
    "packed_file": "file_path",
    "packed_split": "file_block_start",
    "packed_row": "row_index",
}

_READ_BATCH_ROWS = 128


def is_packed(path: str) -> bool:
    """Return whether `path` refers to a Parquet table rather than folders of files."""
    return path.rstrip("/").endswith(".parquet")


def read_packed(
    spark: SparkSession, path: str, kind: str, every_core: bool = False
) -> DataFrame:
    """Read a packed table, adding each file's `size` and `ADDRESS_COLUMNS`.

    With `every_core`, an underpartitioned table is repartitioned across all cores and gets no address columns.
    """
    scan_df = read_table(spark, path, kind)
    if every_core and is_underpartitioned(scan_df):
        return repartition_evenly(_with_size(scan_df), scan_df.columns[0])
    return _with_size(
        scan_df.selectExpr(
            "*",
            *[
                f"_metadata.{field} AS {name}"
                for name, field in ADDRESS_COLUMNS.items()
            ],
        )
    )


def fetch_content(addresses_df: DataFrame, tasks: int) -> DataFrame:
    """Add binary `content` and its `size` to rows that have `ADDRESS_COLUMNS`. Each split is read by one task."""
    schema = StructType([*addresses_df.schema, StructField("content", BinaryType())])
    arrow_schema = to_arrow_schema(schema)

    def fetch_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = pa.concat_batches(list(batches)).sort_by("packed_row")
        offset = 0
        for contents in _read_rows(
            unquote(requests["packed_file"][0].as_py()),
            requests["packed_row"].to_numpy(),
        ):
            yield requests.slice(offset, len(contents)).append_column(
                "content", contents
            ).cast(arrow_schema)
            offset += len(contents)

    split_keys = ["packed_file", "packed_split"]
    return _with_size(
        repartition_evenly(addresses_df, *split_keys, tasks=tasks)
        .groupBy(*split_keys)
        .applyInArrow(fetch_split, schema)
    )


def _read_rows(uri: str, row_indices: np.ndarray) -> Iterator[pa.Array]:
    """Yield the content at `row_indices`, which must be ascending. Row groups with no requested rows are skipped."""
    with storage.open_file(uri) as source:
        parquet_file = pq.ParquetFile(source)
        group_offsets = np.cumsum(
            [
                0,
                *(
                    parquet_file.metadata.row_group(group).num_rows
                    for group in range(parquet_file.num_row_groups)
                ),
            ]
        )
        for group in np.unique(
            np.searchsorted(group_offsets, row_indices, side="right") - 1
        ).tolist():
            batch_offset = group_offsets[group]
            for batch in parquet_file.iter_batches(
                _READ_BATCH_ROWS, [group], ["content"], use_threads=False
            ):
                low, high = np.searchsorted(
                    row_indices, [batch_offset, batch_offset + batch.num_rows]
                )
                if high > low:
                    yield batch["content"].take(row_indices[low:high] - batch_offset)
                batch_offset += batch.num_rows


def _with_size(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("size", octet_length("content").cast("bigint"))
