"""Shared classifier utilities: deterministic sampling, feature hashing and MLlib logistic regression."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    create_map,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    sort_array,
)
from pyspark.sql.types import StructField, StructType

from boxframe.llm.frames import text_digest, text_slices
from boxframe.session import checkpoint, prepare

_EXAMPLES_PER_TASK = 5_000


def bounded_sample(
    examples: DataFrame, limit: int, by: str | None = None
) -> tuple[DataFrame, int]:
    """Sample the `limit` distinct texts with the lowest hashes per group, returning their rows and the number of texts.

    `by` names a low-cardinality, non-null string column to group by, such as a label. The sampled texts don't depend
    on row order or duplicates.
    """
    group_key = col(by) if by else lit("")
    sample_hash = shiftrightunsigned(text_digest(), 11) / 2.0**53
    hashes_df = checkpoint(
        examples.select(group_key.alias("group"), sample_hash.alias("draw")).distinct()
    )
    counts = dict(hashes_df.groupBy("group").count().collect())
    # Prefilter so that only about twice as many hashes as needed are sorted, regardless of group size.
    prefilter_threshold = _map_lookup(
        col("group"),
        {name: (2 * limit + 100) / count for name, count in counts.items()},
    )
    max_sampled_hash = array_max(F.slice(sort_array(collect_list("draw")), 1, limit))
    thresholds = dict(
        hashes_df.filter(col("draw") < prefilter_threshold)
        .groupBy("group")
        .agg(max_sampled_hash)
        .collect()
    )
    return examples.filter(sample_hash <= _map_lookup(group_key, thresholds)), sum(
        min(count, limit) for count in counts.values()
    )


def hashed_counts(
    text_indices: np.ndarray, buckets: np.ndarray, num_texts: int, dimensions: int
) -> np.ndarray:
    """Count the features in each hash bucket for each text. `buckets` has one row per feature type."""
    flat_indices = (text_indices * dimensions + buckets.astype(np.int64)).ravel()
    return (
        np.bincount(flat_indices, minlength=num_texts * dimensions)
        .reshape(num_texts, dimensions)
        .astype(np.float32)
    )


def hellinger_normalize(counts: np.ndarray) -> np.ndarray:
    """L1-normalize each row and take square roots, giving unit vectors in which no single frequent feature dominates."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def build_feature_table(
    examples: DataFrame, featurize: Callable[[pa.Array], np.ndarray], expected_rows: int
) -> DataFrame:
    """Deduplicate the examples, replace `text` with MLlib `features` and checkpoint them for iterative training."""
    prepare(examples.sparkSession)
    passthrough_fields = [field for field in examples.schema if field.name != "text"]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                vectors = _to_sparse_vectors(featurize(batch["text"][row_slice]))
                yield batch[row_slice].append_column("features", vectors).drop_columns(
                    "text"
                )

    num_partitions = max(1, math.ceil(expected_rows / _EXAMPLES_PER_TASK))
    distinct_df = examples.withColumn("text", make_valid_utf8("text")).distinct()
    sorted_df = distinct_df.coalesce(num_partitions).sortWithinPartitions(
        *examples.columns
    )
    return checkpoint(
        sorted_df.mapInArrow(
            featurize_batches,
            StructType([*passthrough_fields, StructField("features", VectorUDT())]),
        )
    )


def fit_logistic(
    examples: DataFrame, penalty: float, max_iterations: int = 25
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression of the probability `target` on `features`, returning its coefficients and intercept."""
    weighted_df = examples.selectExpr(
        "features", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=max_iterations,
    )
    model = estimator.fit(weighted_df)
    return model.coefficients.toArray(), model.intercept


def _map_lookup(key: Column, mapping: Mapping[str, float]) -> Column:
    return create_map(
        *(lit(element) for entry in mapping.items() for element in entry)
    ).cast("map<string, double>")[key]


def _to_sparse_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to the storage layout of MLlib sparse vectors."""
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(matrix), np.int8),
        "size": np.full(len(matrix), matrix.shape[1], np.int32),
        "indices": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(
            offsets, matrix[rows, columns].astype(np.float64)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
