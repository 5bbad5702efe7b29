"""Parse label files into the curated annotation table and report on retained and dropped lines.

A label line describes one object: its class, followed by the values in `NUMBER_FIELDS`. Parsing runs in a single
stage of built-in expressions with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    when,
)

from boxframe.functions.classes import CLASS_NAMES
from boxframe.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    all_finite,
    split_numeric_tokens,
    parse_truncated_int,
)
from boxframe.functions.text import split_lines

# Numeric fields of a label line, in order. x1 to y2 are pixel corners; the last seven describe the object in 3D.
NUMBER_FIELDS = (
    "truncated",
    "occluded",
    "alpha",
    "x1",
    "y1",
    "x2",
    "y2",
    "height",
    "width",
    "length",
    "x",
    "y",
    "z",
    "rotation_y",
)
CORNERS = ("x1", "y1", "x2", "y2")
IMAGE_KEY = ["dataset", "image_id"]

# The image ID is the last six digits of a label file's stem. Widen this for datasets with over a million images.
IMAGE_ID_PATTERN = r"([0-9]{6})\.txt\z"

CURATED_SCHEMA = (
    "dataset string, file_name string, line_no int, image_id string, class_name string, truncated float, "
    "occluded int, alpha float, x1 float, y1 float, x2 float, y2 float, height float, width float, length float, "
    "x float, y float, z float, rotation_y float, bbox_width float, bbox_height float, bbox_area float, "
    "center_x_pixels double, center_y_pixels double"
)
CURATION_NAMESPACE = "DataEngineering"


def scan_label_lines(
    files: DataFrame,
    id_pattern: str = IMAGE_ID_PATTERN,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode files into one row per line, numbered from 0, with the file's `image_id` ('' if its name has none).

    `extra_columns` lists additional file columns to pass through to each line.
    """
    files_with_id = files.withColumn(
        "image_id", regexp_extract("file_name", id_pattern, 1)
    )
    lines = files_with_id.select(
        "*", posexplode(split_lines(col("content"))).alias("line_no", "value")
    )
    return lines.select(
        "dataset", "file_name", "line_no", "image_id", *extra_columns, "value"
    )


def parse_labels(lines: DataFrame) -> DataFrame:
    """Parse each line into `class_name` and typed numeric columns. Missing or non-numeric tokens become null.

    Lines aren't trimmed, so an indented line has an empty class name.
    """
    numeric_columns = {
        name: expr(f"try_cast(get(tokens, {i}) AS float)")
        for i, name in enumerate(NUMBER_FIELDS, start=1)
    }
    numeric_columns["occluded"] = parse_truncated_int(
        get("tokens", 1 + NUMBER_FIELDS.index("occluded"))
    )
    # Extract the class separately so that class filters can be pushed down ahead of tokenization.
    lines_with_class = lines.withColumn(
        "class_name", regexp_extract("value", r"^\S*", 0)
    )
    return (
        lines_with_class.withColumn("tokens", split_numeric_tokens(col("value")))
        .withColumns(numeric_columns)
        .drop("tokens")
    )


def filter_classes(
    annotations: DataFrame, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Filter annotations to the given classes (case-sensitive)."""
    return annotations.filter(col("class_name").isin(*classes))


def bbox_geometry(annotations: DataFrame) -> DataFrame:
    """Add each box's size and area as 32-bit floats and its center as doubles. Inverted boxes get negative sizes."""
    return annotations.selectExpr(
        "*", "x2 - x1 AS bbox_width", "y2 - y1 AS bbox_height"
    ).selectExpr(
        "*",
        "bbox_width * bbox_height AS bbox_area",
        "double(x1) + double(bbox_width) / 2 AS center_x_pixels",
        "double(y1) + double(bbox_height) / 2 AS center_y_pixels",
    )


def curate(lines: DataFrame, classes: Sequence[str] = CLASS_NAMES) -> DataFrame:
    """Build the curated table: parse lines, filter to `classes` and add box geometry. Duplicates are retained."""
    return bbox_geometry(filter_classes(parse_labels(lines), classes)).drop("value")


def curation_metrics(
    files: DataFrame, lines: DataFrame, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Compute the four metrics of a successful curation run for each dataset in `files`, even if it has no lines.

    `AvgFileSize` is actually the mean raw line length; the name is kept for dashboard compatibility.
    """
    line_stats = parse_labels(lines).select(
        "dataset",
        when(col("class_name").isin(*classes), col("image_id")).alias("kept_image"),
        length("value").alias("line_length"),
    )
    totals = (
        line_stats.unionByName(files.select("dataset"), allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            count_distinct("kept_image").alias("images"),
            count("kept_image").alias("annotations"),
            coalesce(avg("line_length"), lit(0.0)).alias("line_length"),
        )
    )
    return curation_readings(totals.withColumn("failed", lit(0)))


def curation_readings(totals: DataFrame) -> DataFrame:
    """Unpivot `images`, `failed`, `annotations` and `line_length` into one row per `dataset` and metric."""
    metrics = totals.selectExpr(
        "dataset",
        f"'{CURATION_NAMESPACE}' AS namespace",
        """stack(4,
            'ProcessedImages', double(images), 'Count',
            'FailedImages', double(failed), 'Count',
            'ProcessedAnnotations', double(annotations), 'Count',
            'AvgFileSize', double(line_length), 'Bytes'
        ) AS (metric, value, unit)""",
    )
    return metrics.select("dataset", "metric", "namespace", "value", "unit")


def curation_loss_report(
    lines: DataFrame, classes: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Count raw lines and their files by dataset and curation outcome (`fate`), using the first matching outcome."""
    outcome = (
        when(col("value").rlike(r"^\s*+\z"), "blank")
        .when(col("class_name") == "", "indented")
        .when(~col("class_name").isin(*classes), "other_class")
        .when(~all_finite(*CORNERS), "bad_geometry")
        .when(expr("bbox_width <= 0 OR bbox_height <= 0"), "empty_box")
        .when(~all_finite(*NUMBER_FIELDS), "bad_field")
        .otherwise("clean")
    )
    return (
        bbox_geometry(parse_labels(lines))
        .groupBy("dataset", "file_name", outcome.alias("fate"))
        .count()
        .groupBy("dataset", "fate")
        .agg(F.sum("count").alias("n_lines"), count("*").alias("n_files"))
    )


def raw_tokens(lines: DataFrame) -> DataFrame:
    """Split every non-blank line into non-empty `tokens`, regardless of class or indentation."""
    return lines.filter(col("value").rlike(r"\S")).select(
        regexp_extract_all("value", lit(r"\S++"), 0).alias("tokens")
    )


def column_name(position: int) -> str:
    """Return the column name that `infer_columns` assigns to a token position."""
    return (
        ("class_name", *NUMBER_FIELDS)[position]
        if position <= len(NUMBER_FIELDS)
        else f"extra_{position}"
    )


def infer_columns(tokens: DataFrame) -> DataFrame:
    """Infer the raw label schema, choosing the narrowest type that fits all values at each token position."""
    token = col("token")
    known_names = lit(["class_name", *NUMBER_FIELDS])
    counts = (
        tokens.select(posexplode_outer("tokens").alias("position", "token"))
        .groupBy("position")
        .agg(
            count("*").alias("n_values"),
            count_if(token.rlike(INTEGER_PATTERN)).alias("n_integers"),
            count_if(token.rlike(DECIMAL_PATTERN)).alias("n_numbers"),
        )
    )
    return counts.select(
        "position",
        coalesce(get(known_names, "position"), expr("'extra_' || position")).alias(
            "column_name"
        ),
        expr(
            "CASE n_values WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double' ELSE 'string' END data_type"
        ),
        "n_values",
        "n_integers",
        "n_numbers",
    )
