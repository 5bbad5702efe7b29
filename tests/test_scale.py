"""Skew-handling operators match their plain Spark equivalents and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    median,
    row_number,
    spark_partition_id,
)

from boxframe.scale import ordering, repeats
from boxframe.scale.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    null_safe_anti_join,
)
from boxframe.scale.median import exact_median
from boxframe.scale.tasks import deduplicate_within_batches
from boxframe.scale.volume import BROADCAST_SETTING, checkpoint_and_measure
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    spark_jobs,
    values,
)


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame in which half of the rows have key 0 and some have a null key."""
    return spark.range(4000, numPartitions=5).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 37, 5)) AS key",
        "hash(id) % 50 AS value",
        "id % 3 AS weight",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_row_numbers(skewed, keys):
    order = [desc("value"), "id"]
    window = Window.partitionBy(*keys)
    expected = skewed.withColumns(
        {
            "place": row_number().over(window.orderBy(*order)),
            "group_size": count("*").over(window),
        }
    )
    assert_same_rows(
        ordering.with_row_numbers(skewed, keys, order), collect_rows(expected)
    )


def test_running_totals(skewed):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.withColumns(
        {f"total_{name}": F.sum(name).over(window) for name in ("value", "weight")}
    )
    assert_same_rows(
        ordering.with_running_totals(skewed, ["key"], ["id"], ["value", "weight"]),
        collect_rows(expected),
    )


@pytest.mark.parametrize(("keys", "groups"), [(["key"], 37), (["key"], 0), ([], 1)])
@pytest.mark.parametrize(
    "key", ["key", "nullif(key, 0)"], ids=["rare null", "common null"]
)
def test_running_totals_include_all_tied_rows(skewed, keys, groups, key):
    df = skewed.withColumn("key", expr(key)).select(*keys, "value", "weight")
    expected = df.withColumn(
        "total_weight", F.sum("weight").over(Window.partitionBy(*keys).orderBy("value"))
    )
    totals = ordering.with_running_totals(df, keys, ["value"], ["weight"], groups)
    assert_same_rows(
        totals.drop("weight").distinct(),
        collect_rows(expected.drop("weight").distinct()),
    )


def test_running_totals_slice_only_large_groups_and_preaggregate_ties(
    skewed, monkeypatch
):
    sliced_rows = []
    original_ordered_slices = ordering.ordered_slices

    def spy_ordered_slices(df, order):
        sliced_rows.extend(values(df, "key", "weight"))
        return original_ordered_slices(df, order)

    monkeypatch.setattr(ordering, "ordered_slices", spy_ordered_slices)
    totals = ordering.with_running_totals(
        skewed.drop("id"), ["key"], ["weight"], ["value"], groups=37
    )
    assert (
        sliced_rows
        == values(totals.filter("key = 0"), "key", "weight")
        == [(0, 0), (0, 1), (0, 2)]
    )


def test_running_totals_distribute_hot_key(skewed):
    totals = ordering.with_running_totals(
        skewed, ["key"], ["id"], ["value"], groups=37, keep_slice=True
    )
    assert (
        max(values(totals.groupBy(ordering.SLICE_COLUMN, "key").count(), "count"))[0]
        <= 4000 / 8
    )


@pytest.mark.parametrize(
    "order", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_ordered_slices_split_hot_key(skewed, order):
    sizes = values(
        ordering.ordered_slices(skewed, order).groupBy(ordering.SLICE_COLUMN).count(),
        "count",
    )
    assert max(sizes)[0] <= 4000 / 4


@pytest.mark.parametrize("n", [0, 3, ordering.MAX_HEAP_ROWS + 1])
def test_top_n_rows(spark, n):
    top_df = ordering.top_n_rows(spark.range(12_000), [desc("id")], n)
    assert values(top_df, "place", "id") == [
        (rank, 12_000 - rank) for rank in range(1, n + 1)
    ]


def test_exact_median(skewed):
    numbers_df = skewed.filter("key IS NOT NULL").selectExpr(
        "key", "float(value * pow(3, weight * key % 40 - 20)) AS number"
    )
    extremes_df = skewed.sparkSession.sql(
        "VALUES (99, float(-3e38)), (99, float(1e-45))"
    )
    df = numbers_df.union(extremes_df)
    expected = df.groupBy("key").agg(
        median(col("number").cast("double")).alias("median")
    )
    assert_same_rows(exact_median(df, ["key"], "number"), collect_rows(expected))


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [("100000", "BroadcastHashJoin"), ("100", "ShuffledHashJoin")],
)
def test_broadcasts_only_below_threshold(spark, skewed, limit, strategy):
    with settings(spark, {BROADCAST_SETTING: limit}):
        assert strategy in physical_plan(
            skewed.join(broadcast_if_small(spark.range(100)), "id")
        )


def test_salted_join_distributes_hot_key_without_aqe(spark, skewed):
    lookup_df = spark.range(30).selectExpr("id AS key", "'key ' || id AS name")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = skew_safe_left_join(skewed, lookup_df, ["key"], "id")
        assert_same_rows(joined, collect_rows(skewed.join(lookup_df, "key", "left")))
        assert (
            max(values(joined.groupBy(spark_partition_id()).count(), "count"))[0]
            <= 4000 / 4
        )


def test_salted_join_shuffles_each_side_once(spark, skewed):
    lookup_df = spark.range(30).selectExpr("id AS key", "'key ' || id AS name")
    assert (
        len(
            re.findall(
                r"\) Exchange\n",
                physical_plan(skew_safe_left_join(skewed, lookup_df, ["key"], "id")),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "key", ["key", "int(key)", "nullif(key, 0)", "if(key = 0, 0, id)"]
)
def test_salted_join_matches_left_join_on_edge_cases(spark, skewed, key):
    df = skewed.selectExpr(f"{key} AS key", "nullif(id % 1000, 8) AS id")
    lookup_df = spark.range(30).selectExpr(
        "nullif(id, 7) AS key", "'key ' || id AS name"
    )
    for left, right in (
        (df, lookup_df),
        (df.limit(0), lookup_df),
        (df, lookup_df.limit(0)),
    ):
        joined = skew_safe_left_join(left, right, ["key"], "id")
        expected = left.join(right, "key", "left")
        assert joined.dtypes == expected.dtypes
        assert_same_rows(joined, collect_rows(expected))


def test_deduplicates_within_batches_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("if(id % 3 = 0, 0, id) AS key")
    expected = [(0, 3), *[(key, 1) for key in range(9000) if key % 3]]
    assert (
        values(deduplicate_within_batches(df, "key").groupBy("key").count(), "*")
        == expected
    )


@pytest.mark.parametrize("buckets", [1, 50, repeats._BUCKETS])
def test_deduplicate_by_key_keeps_first_row_per_key(spark, monkeypatch, buckets):
    monkeypatch.setattr(repeats, "_BUCKETS", buckets)
    key_expr = (
        "CASE WHEN id % 5 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 190 END AS key"
    )
    df = spark.range(200, numPartitions=1).selectExpr("id", key_expr)
    assert_same_rows(
        repeats.deduplicate_by_key(df, "key"), collect_rows(df.dropDuplicates(["key"]))
    )
    assert repeats.deduplicate_by_key(df.limit(0), "key").isEmpty()


def test_rows_with_unique_keys_are_not_shuffled(spark, as_if_large):
    df = spark.range(4000, numPartitions=5).selectExpr(
        "id % 3990 AS key", "spark_partition_id() AS origin"
    )
    partition_ids = values(
        repeats.deduplicate_by_key(df, "key").withColumn("now", spark_partition_id()),
        "origin",
        "now",
    )
    assert (
        len(partition_ids) == 3990
        and sum(before != after for before, after in partition_ids) < 20
    )


def test_null_safe_anti_join_matches_null_keys(spark):
    df = spark.sql("VALUES (1, NULL), (1, 'a'), (2, NULL) AS rows(a, b)")
    assert values(
        null_safe_anti_join(df, df.filter("a = 1 AND b IS NULL"), ["a", "b"]), "a", "b"
    ) == [(1, "a"), (2, None)]


def test_checkpoints_and_measures_size_in_single_job(spark):
    df = spark.range(5_000).selectExpr(
        "'abc' AS name", "1000000L AS size", "array(7) AS nested"
    )
    with spark_jobs(spark) as jobs:
        measured = checkpoint_and_measure(df)
    assert len(jobs) == 1
    assert (measured.count, measured.row_bytes, measured.file_tasks) == (
        5_000,
        5_000 * (11 + 8 + 5),
        10,
    )
    assert (
        checkpoint_and_measure(df.drop("size")).file_tasks == 3
        and checkpoint_and_measure(df.limit(0)).file_tasks == 0
    )
