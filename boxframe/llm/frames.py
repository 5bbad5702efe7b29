"""DataFrame helpers for document keys, Arrow-based text processing and joins on skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm.arrays import bounded_slices
from boxframe.session import prepare

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Composite key, produced by `with_doc_key`, that identifies a document.
DOC_KEY = ["doc_id", "digest"]

# Process texts in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
_BYTES_PER_ROW = 1 << 10


def text_column() -> Column:
    """Return `text` cast to string, which also handles an all-null column."""
    return col("text").cast("string")


def text_digest() -> Column:
    """Return a hash of `text`, used to distinguish rows that share an id."""
    return xxhash64(text_column())


def with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id`, the text hash `digest` and the given columns.

    A null id is replaced with a surrogate id of at least 2^62, derived only from the text.
    """
    doc_id = coalesce(
        col("doc_id").cast("bigint"), shiftrightunsigned(text_digest(), 2) + (1 << 62)
    )
    return docs.select(doc_id.alias("doc_id"), text_digest().alias("digest"), *columns)


def row_struct() -> Column:
    """Wrap all columns in a struct named `row` to avoid name collisions. Select `row.*` to unwrap them."""
    return struct("*").alias("row")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(
    columns: Columns | pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch from the columns named in `schema`, cast to its types."""
    arrays = [columns[field.name] for field in schema]
    typed_arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(arrays, schema)
    ]
    return pa.record_batch(typed_arrays, schema)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices bounded in both byte size and row count, without splitting any text."""
    return bounded_slices(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_ROW),
        max_bytes,
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns computed by applying `func` to each slice of texts. Only `text` is sent to Python workers."""
    prepare(docs.sparkSession)
    schema = arrow_schema(ddl)
    temp_col = f"_{uuid.uuid4().hex}"

    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = [
            to_record_batch(func(texts[row_slice]), schema).to_struct_array()
            for row_slice in text_slices(texts)
        ]
        return pa.concat_arrays(chunks or [pa.array([], pa.struct(schema))])

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on one of its output columns.
    columns_udf = arrow_udf(
        compute_columns, StructType.fromDDL(ddl)
    ).asNondeterministic()
    result_df = docs.withColumn(temp_col, columns_udf(make_valid_utf8(text_column())))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str, max_bytes: int
) -> DataFrame:
    """Apply `func` to slices of rows holding up to `max_bytes` of `text`, and return the rows it produces."""
    prepare(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], max_bytes):
                yield to_record_batch(func(batch[row_slice]), schema)

    return df.mapInArrow(map_batches, ddl)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    """Left-join a materialized `df` to a lookup table that is unique on `join_key`, salting by `row_id_col`.

    Neither side is broadcast, and each lookup row is replicated only for the salts that occur with its key.
    """
    num_salts = 8 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(row_id_col), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")
