"""Exact medians without sorting or collecting an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from boxframe.scale.joins import broadcast_if_small

# Monotonic log-scale buckets, 32 per power of two, so each holds at most 2**19 distinct 32-bit floats.
_LOG_BUCKET_EXPR = (
    "if(_value = 0, 0, signum(_value) * floor((log2(abs(_value)) + 150) * 32))"
)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a finite 32-bit float column per group. Grouping keys must be non-null.

    Spark's built-in `median` holds all distinct values of a group in one task. This makes two passes instead: the
    first counts rows per coarse bucket, and the second counts individual values in the buckets with the middle rows.
    """
    bucketed_df = df.select(
        *keys, col(value_col).cast("double").alias("_value")
    ).withColumn("_band", expr(_LOG_BUCKET_EXPR))
    bucket_keys = [*keys, "_band"]
    group_window = Window.partitionBy(*keys)
    contains_median = (
        "_through >= (_size + 1) div 2 AND _through - count < _size div 2 + 1"
    )

    median_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "_through": F.sum("count").over(group_window.orderBy("_band")),
                "_size": F.sum("count").over(group_window),
            }
        )
        .filter(contains_median)
        .selectExpr(*bucket_keys, "_through - count AS _below", "_size")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_value")
    median_values_df = (
        bucketed_df.join(broadcast_if_small(median_buckets_df), bucket_keys)
        .groupBy(*bucket_keys, "_below", "_size", "_value")
        .count()
        .withColumn("_through", col("_below") + F.sum("count").over(bucket_window))
        .filter(contains_median)
    )
    return median_values_df.groupBy(*keys).agg(avg("_value").alias("median"))
