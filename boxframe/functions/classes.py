"""Object classes and the mapping between class names and IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, nullifzero

# Classes the detector is trained on. Each class ID is its index in this tuple.
CLASS_NAMES = ("Car", "Pedestrian", "Cyclist", "Van", "Truck")


def encode_class(class_name: Column, classes: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a class name to its ID, or to null if the name is unknown."""
    position = array_position(lit(list(classes)), class_name)
    return (nullifzero(position) - 1).cast("int")


def decode_class(class_id: Column, classes: Sequence[str] = CLASS_NAMES) -> Column:
    """Map a class ID to its name. Unknown IDs are cast to strings."""
    return coalesce(get(lit(list(classes)), class_id), class_id.cast("string"))
