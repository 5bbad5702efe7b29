"""Parse logged detector responses with varying schemas, and build detection summaries and overlays.

Each response is kept as one row with an array of detections for as long as possible, so indexing, filtering and
counting within a response use array expressions and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    floor,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from boxframe.functions import documents
from boxframe.functions.numbers import format_fixed_point, parse_decimal
from boxframe.functions.times import utc_day
from boxframe.operators.labels import CORNERS
from boxframe.scale.filters import filter_without_pushdown

DEFAULT_THRESHOLD = 0.7
DEFAULT_FRAME = (1280, 720)

# Client-facing summary text. It shows ">" even though the confidence threshold is inclusive.
SUMMARY_PREFIX = "Detectados: "
SUMMARY_NO_DETECTIONS = "0 objetos"
SUMMARY_THRESHOLD = " con confianza >"

# Accepted field names for each coordinate of a box object, in order of precedence.
CORNER_FIELDS = {
    "x1": ("xmin", "x_min", "left", "x1"),
    "y1": ("ymin", "y_min", "top", "y1"),
    "x2": ("xmax", "x_max", "right", "x2"),
    "y2": ("ymax", "y_max", "bottom", "y2"),
}

_LABEL_FIELDS = "confidence: string, score: string, class_name: string, class: string"
_BOX_FIELDS = ("bbox", "box", "bounding_box")


def normalize_detections(responses: DataFrame) -> DataFrame:
    """Return one row per logged detection, with its response metadata, `pos`, `class_name` and `confidence`."""
    element = col("element")
    return _explode_elements(responses, _LABEL_FIELDS).select(
        "request_id",
        "ts",
        "endpoint",
        "pos",
        _class_name(element, "Unknown").alias("class_name"),
        _confidence(element).alias("confidence"),
    )


def filter_detections_by_threshold(
    responses: DataFrame, parsed_requests: DataFrame
) -> DataFrame:
    """Filter each response's `detections` to those at or above the request's `threshold`, preserving order.

    Responses are dropped unless they match a request with a valid threshold.
    """
    thresholds = parsed_requests.filter("threshold BETWEEN 0 AND 1").select(
        "request_id", "threshold"
    )
    detections = transform(
        "elements",
        lambda element, pos: struct(
            pos.alias("pos"),
            _class_name(element, "Unknown").alias("class_name"),
            _confidence(element).alias("confidence"),
        ),
    )
    filtered_detections = F.filter(
        detections, lambda detection: detection["confidence"] >= col("threshold")
    )
    joined = _with_elements(
        _deduplicate_responses(responses).join(thresholds, "request_id"), _LABEL_FIELDS
    )
    return joined.select(
        "request_id", "threshold", filtered_detections.alias("detections")
    )


def filter_confidence(filtered_responses: DataFrame) -> DataFrame:
    """Explode filtered detections into rows, with `kept_pos` as the zero-based index within each request."""
    exploded = _posexplode_without_pushdown(
        filtered_responses, "detections", "kept_pos", "found"
    )
    return exploded.select(
        "request_id",
        "found.pos",
        "kept_pos",
        "found.class_name",
        "found.confidence",
        "threshold",
    )


def class_counts(filtered_responses: DataFrame) -> DataFrame:
    """Count each request's filtered detections by exact class name."""
    return (
        filter_confidence(filtered_responses)
        .groupBy("request_id", "class_name")
        .agg(count("*").alias("n"))
    )


def summarize_detections(filtered_responses: DataFrame) -> DataFrame:
    """Return a one-line summary for each request, including those with no remaining detections."""
    return with_summary(filtered_responses).select(
        "request_id", "n_detections", "summary"
    )


def with_summary(df: DataFrame) -> DataFrame:
    """Add `n_detections` and `summary` from `detections` and `threshold`. Both are null if `detections` is null."""
    # Run-length encode the sorted names: a class's count is the next run's start index minus its own.
    run_starts = "array_compact(transform(_names, (name, at) -> if(name = get(_names, at - 1), NULL, at)))"
    run_length = "coalesce(get(_starts, run + 1), size(_names)) - at"
    counts = f"transform(_starts, (at, run) -> ({run_length}) || ' ' || _names[at])"
    counts_text = when(array_size("_names") == 0, SUMMARY_NO_DETECTIONS).otherwise(
        array_join(expr(counts), ", ")
    )
    summary = concat(
        lit(SUMMARY_PREFIX),
        counts_text,
        lit(SUMMARY_THRESHOLD),
        format_fixed_point("threshold", 1),
    )
    return (
        df.withColumn("_names", sort_array("detections.class_name"))
        .withColumn("_starts", expr(run_starts))
        .select(
            *df.columns,
            array_size("_names").alias("n_detections"),
            summary.alias("summary"),
        )
    )


def canonical_boxes(responses: DataFrame) -> DataFrame:
    """Return the corner coordinates of each logged detection with a valid box, without scaling or reordering."""
    return _extract_boxes(responses).select("request_id", "pos", *CORNERS)


def overlay_boxes(
    responses: DataFrame, default_frame: tuple[int, int] = DEFAULT_FRAME
) -> DataFrame:
    """Return pixel rectangles with captions. Normalized boxes (all coordinates in [-1, 1]) are scaled to the frame."""
    element = col("element")
    percent = floor(coalesce(_confidence(element), lit(0.0)) * 100 + 0.5)
    caption = concat(
        _class_name(element, "Object"), lit(" "), percent.cast("string"), lit("%")
    )
    is_normalized = "greatest(abs(x1), abs(y1), abs(x2), abs(y2)) <= 1"
    scales = {
        f"{axis}_scale": expr(
            f"if({is_normalized}, coalesce(nullifzero({size_column}), {default}), 1)"
        )
        for axis, size_column, default in zip(
            "xy", ("frame_w", "frame_h"), default_frame
        )
    }
    return (
        _extract_boxes(responses, _LABEL_FIELDS)
        .withColumns({**scales, "caption": caption})
        .selectExpr(
            "request_id",
            "pos",
            "x1 * x_scale AS x",
            "y1 * y_scale AS y",
            "greatest(1, x2 * x_scale - x1 * x_scale) AS width",
            "greatest(1, y2 * y_scale - y1 * y_scale) AS height",
            "caption",
        )
    )


def daily_class_mix(
    detections: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count detections at or above `threshold` by endpoint, UTC day and class, with current and previous-day shares.

    `previous_share` is 0 if the previous day has only other classes, and null if it has no detections.
    """
    keys = ["endpoint", "day", "class_name"]
    daily_stats = (
        filter_without_pushdown(detections, col("confidence") >= threshold)
        .withColumn("day", utc_day("ts"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            count_distinct("request_id").alias("requests"),
            avg("confidence").alias("mean"),
        )
    )
    # Emit each count for the next day too, so one aggregation combines both days and avoids a self-join.
    stacked = daily_stats.selectExpr(
        "endpoint",
        "class_name",
        "stack(2, day, n, requests, mean, 0L, day + 1, 0L, 0L, NULL, n) AS (day, n, requests, mean, n_before)",
    )
    day_over_day = stacked.groupBy(*keys).agg(
        F.max("n").alias("n_detections"),
        F.max("requests").alias("n_requests"),
        F.max("mean").alias("mean_confidence"),
        F.max("n_before").alias("n_before"),
    )
    day_window = Window.partitionBy("endpoint", "day")
    shares = {
        "share": try_divide("n_detections", F.sum("n_detections").over(day_window)),
        "previous_share": try_divide("n_before", F.sum("n_before").over(day_window)),
    }
    return day_over_day.withColumns(shares).filter("n_detections > 0").drop("n_before")


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["request_id"])


def _with_elements(responses: DataFrame, element_schema: str) -> DataFrame:
    """Parse each response's detection array into `elements` with the given schema, defaulting to an empty array."""
    json = col("_json")
    array_type = f"array<struct<{element_schema}>>"
    first_array = coalesce(
        *[
            documents.get_field(json, path, array_type)
            for path in ("", "detections", "predictions")
        ]
    )
    elements = coalesce(when(documents.is_valid_json(json), first_array), array())
    return documents.with_parsed_json(responses, "_json", col("response")).withColumn(
        "elements", elements
    )


def _explode_elements(responses: DataFrame, element_schema: str) -> DataFrame:
    return _posexplode_without_pushdown(
        _with_elements(_deduplicate_responses(responses), element_schema),
        "elements",
        "pos",
        "element",
    )


def _extract_boxes(responses: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the detections whose box has four numeric coordinates.

    A `bbox` array with at least four values takes precedence over any box object.
    """
    element_schema = ", ".join(
        [*(f"{name}: variant" for name in _BOX_FIELDS), *extra_fields]
    )
    box_schema = ", ".join(
        f"`{name}`: string" for aliases in CORNER_FIELDS.values() for name in aliases
    )
    box_candidates = ", ".join(
        f"if(is_variant_null(element.{name}), NULL, element.{name})"
        for name in _BOX_FIELDS
    )
    parsed = _explode_elements(responses, element_schema).selectExpr(
        "*",
        "try_cast(element.bbox AS array<string>) AS listed",
        f"try_cast(coalesce({box_candidates}) AS struct<{box_schema}>) AS named",
    )
    corners = {}
    for index, (corner, aliases) in enumerate(CORNER_FIELDS.items()):
        field_refs = ", ".join(f"named.`{name}`" for name in aliases)
        corners[corner] = parse_decimal(
            expr(
                f"if(array_size(listed) >= 4, listed[{index}], coalesce({field_refs}))"
            )
        )
    return filter_without_pushdown(
        parsed.withColumns(corners),
        expr(" AND ".join(f"{name} IS NOT NULL" for name in CORNERS)),
    )


def _confidence(element: Column) -> Column:
    return parse_decimal(coalesce(element["confidence"], element["score"], lit("0")))


def _class_name(element: Column, default: str) -> Column:
    return coalesce(element["class_name"], element["class"], lit(default))


def _posexplode_without_pushdown(
    df: DataFrame, array_column: str, pos_alias: str, element_alias: str
) -> DataFrame:
    """Emulate `posexplode` without its inferred non-empty filter, which would be pushed down and reparse responses."""
    return df.select(
        "*", posexplode_outer(array_column).alias(pos_alias, element_alias)
    ).filter(f"{pos_alias} IS NOT NULL")
