"""A filter that blocks predicate pushdown for columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but without predicate pushdown. Intended for columns that were just parsed from text.

    Spark pushes a plain filter below the projection by inlining it, which re-parses the text for every column
    reference. A filter on generator output is not pushed down, and still runs in the same codegen stage.
    """
    return (
        df.withColumn("_passes", explode(array(condition)))
        .filter("_passes")
        .drop("_passes")
    )
