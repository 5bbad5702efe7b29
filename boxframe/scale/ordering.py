"""Skew-safe row numbers and running totals over groups of any size.

A window partitioned by a key sends all of that key's rows to one task. This module instead range-partitions
rows by sort order into slices, so a hot key spans a number of slices proportional to its row count. Each
slice is processed independently and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from boxframe.scale.joins import broadcast_if_small
from boxframe.scale.volume import checkpoint_and_measure
from boxframe.session import checkpoint

SLICE_COLUMN = "_slice"
SLOT_COLUMN = "_slot"

# Top-N queries up to this size use a top-k heap in each task; larger ones use a distributed sort.
MAX_HEAP_ROWS = 10_000

SortOrder = Sequence[Column | str]


def ordered_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort rows into range partitions of similar size.

    `SLICE_COLUMN` numbers the partitions in sort order, and `SLOT_COLUMN` increments by one per row within each.
    Range boundaries are resampled on every execution of the plan, so the result is checkpointed to keep them stable.
    """
    # Use the source partition ID as a tiebreaker, so rows with identical sort keys are also spread across partitions.
    tagged_df = rows.withColumn(SLICE_COLUMN, spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(*order, SLICE_COLUMN).sortWithinPartitions(
        *order
    )
    return checkpoint(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                SLOT_COLUMN: monotonically_increasing_id(),
            }
        )
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and `group_size`. Without keys, all rows are one group."""
    sliced_df = _with_group_key(ordered_slices(rows, [*keys, *order]), keys)
    group_window = Window.partitionBy("_group")
    slice_stats_df = sliced_df.groupBy(SLICE_COLUMN, "_group").agg(
        count("*").alias("_rows"), F.max(SLOT_COLUMN).alias("_last_slot")
    )
    offsets_df = slice_stats_df.select(
        SLICE_COLUMN,
        "_group",
        (
            F.sum("_rows").over(group_window.orderBy(SLICE_COLUMN)) - col("_last_slot")
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = sliced_df.join(broadcast_if_small(offsets_df), [SLICE_COLUMN, "_group"])
    return joined_df.select(
        *rows.columns, expr(f"{SLOT_COLUMN} + _shift AS place"), "group_size"
    )


def top_n_rows(rows: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the global top `n` rows, with their 1-based row number in `place`."""
    if n > MAX_HEAP_ROWS:
        return (
            with_row_numbers(rows, [], order)
            .filter(col("place") <= n)
            .drop("group_size")
        )
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return rows.orderBy(*order).limit(n).withColumn("place", row_number)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: Sequence[str],
    groups: int = 0,
    keep_slice: bool = False,
) -> DataFrame:
    """Add `total_{name}` for each column in `values`: its cumulative sum within the group, including the current row.

    Rows that differ only in `values` get the same total. In sliced groups, they are pre-aggregated and returned as one
    row to prevent skew. If the known group count, `groups`, is high, groups no larger than a slice are not split and
    are shuffled only once. `keep_slice` adds `SLICE_COLUMN`; grouping by it and the keys needs no further shuffle.
    """
    small_groups_df, large_groups_df = _split_by_group_size(rows, keys, groups)
    aggregated_df = large_groups_df.groupBy(*rows.drop(*values).columns).agg(
        *[F.sum(name).alias(name) for name in values]
    )
    sliced_df = ordered_slices(aggregated_df, [*keys, *order]).drop(SLOT_COLUMN)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Prepend one offset row per group to each slice, holding the group's totals from the preceding slices.
    offsets_df = (
        sliced_df.groupBy(SLICE_COLUMN, *keys)
        .agg(
            *[F.sum(F.sum(name)).over(preceding_window).alias(name) for name in values]
        )
        .withColumn("_carried", lit(True))
    )
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(
        desc_nulls_last("_carried"), *order
    )
    totals = {f"total_{name}": F.sum(name).over(slice_window) for name in values}
    totals_df = (
        small_groups_df.unionByName(sliced_df)
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(totals)
    )
    output_cols = [*rows.columns, SLICE_COLUMN] if keep_slice else rows.columns
    return totals_df.filter("_carried IS NULL").select(*output_cols, *totals)


def _split_by_group_size(
    rows: DataFrame, keys: Sequence[str], groups: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into small groups, which fit an average partition and get `SLICE_COLUMN` 0, and large groups.

    With fewer `groups` than partitions, most rows are in large groups, so checkpointing and counting isn't worthwhile.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if groups < num_partitions:
        return rows.limit(0).withColumn(SLICE_COLUMN, lit(0)), rows
    measured = checkpoint_and_measure(rows)
    keyed_df = _with_group_key(measured.rows.withColumn(SLICE_COLUMN, lit(0)), keys)
    # Safe to broadcast: regardless of row count, there are fewer large groups than partitions.
    large_keys_df = checkpoint(
        keyed_df.groupBy("_group")
        .count()
        .filter(col("count") > measured.count // num_partitions)
    )
    return tuple(
        keyed_df.join(broadcast(large_keys_df), "_group", join_type).drop("_group")
        for join_type in ("left_anti", "left_semi")
    )


def _with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine the keys into one struct column, which also makes joins on them null-safe."""
    return rows.withColumn("_group", struct(*keys) if keys else col(SLICE_COLUMN) >= 0)
