"""Profiling statistics for object detection training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from boxframe.functions.numbers import all_finite
from boxframe.operators.labels import IMAGE_KEY
from boxframe.scale.median import exact_median

SIZE_MEASURES = ("bbox_width", "bbox_height", "bbox_area")


def class_profile(curated: DataFrame) -> DataFrame:
    """Compute counts, share of boxes, occlusion and box size statistics per dataset and class.

    Size statistics include only boxes with a finite width, height and area. The median is exact.
    """
    keys = ["dataset", "class_name"]
    has_finite_size = all_finite(*SIZE_MEASURES)
    class_stats = curated.groupBy(*keys).agg(
        count("*").alias("n_boxes"),
        count_distinct("image_id").alias("n_images"),
        count_if(col("occluded") > 0).alias("n_occluded"),
        avg(when(has_finite_size, col("bbox_width"))).alias("mean_width"),
        avg(when(has_finite_size, col("bbox_height"))).alias("mean_height"),
    )
    return class_stats.join(
        exact_median(curated.filter(has_finite_size), keys, "bbox_area"), keys, "left"
    ).select(
        *keys,
        "n_boxes",
        "n_images",
        (col("n_boxes") / F.sum("n_boxes").over(Window.partitionBy("dataset"))).alias(
            "share"
        ),
        "n_occluded",
        "mean_width",
        "mean_height",
        col("median").alias("median_area"),
    )


def box_histograms(normalized_boxes: DataFrame, bins: int = 50) -> DataFrame:
    """Compute 2D histograms of box centers and sizes per class. Outliers are clamped to the edge bins."""

    def bin_expr(name: str) -> str:
        return f"int(least(greatest({bins} * {name}, 0), {bins - 1}))"

    binned = normalized_boxes.selectExpr(
        "class_id",
        f"""stack(2,
            'center', {bin_expr("cx")}, {bin_expr("cy")},
            'size', {bin_expr("w")}, {bin_expr("h")}
        ) AS (plane, bin_x, bin_y)""",
    )
    return binned.groupBy(*binned.columns).agg(count("*").alias("n_boxes"))


def box_size_quantiles(curated: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p05, p50 and p95 of finite widths, heights and areas per class (relative rank error 1/accuracy)."""
    values = curated.unpivot(
        "class_name", list(SIZE_MEASURES), "measure", "value"
    ).filter(all_finite("value"))
    quantiles = values.groupBy("class_name", "measure").agg(
        count("*").alias("n_boxes"),
        percentile_approx(
            col("value").cast("double"), [0.05, 0.5, 0.95], accuracy
        ).alias("points"),
    )
    return quantiles.selectExpr(
        "* EXCEPT (points)", "points[0] AS p05", "points[1] AS p50", "points[2] AS p95"
    )


def approx_class_coverage(curated: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute exact box counts and approximate image counts (about 1% error by default) per class and for "all".

    The "all" row merges the per-class HyperLogLog sketches, so the annotations are scanned only once.
    """
    class_sketches = curated.groupBy("class_name").agg(
        count("*").alias("n_boxes"),
        hll_sketch_agg(xxhash64(*IMAGE_KEY), precision_bits).alias("sketch"),
    )
    return (
        class_sketches.withColumn(
            "class_name", expr("explode(array(class_name, 'all'))")
        )
        .groupBy("class_name")
        .agg(
            F.sum("n_boxes").alias("n_boxes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_images"),
        )
    )
