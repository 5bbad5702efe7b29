"""Report which stored objects are due for a retention action based on their age. Nothing is moved or deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from boxframe.functions.times import DAY_SECONDS, MICROS, micros_between


@dataclass(frozen=True)
class RetentionRule:
    """Lifecycle rule that assigns `action` to objects in `zone` that are at least `age_days` old.

    Objects already in the storage class `done_class` are excluded.
    """

    zone: str
    age_days: int
    action: str
    done_class: str | None = None

    def applies(self) -> Column:
        """Return a predicate on `zone`, `age_days` and `storage_class` that matches objects due for this action."""
        is_due = (col("zone") == self.zone) & (col("age_days") >= self.age_days)
        return (
            is_due & ~col("storage_class").eqNullSafe(self.done_class)
            if self.done_class
            else is_due
        )


# Default lifecycle policy: archive raw data to cold storage, abort incomplete uploads and expire logs.
DEFAULT_RULES = (
    RetentionRule("raw", 90, "archive", done_class="GLACIER"),
    RetentionRule("uploads", 7, "abort"),
    RetentionRule("logs", 7, "expire"),
    RetentionRule("api_logs", 14, "expire"),
)


def retention_plan(
    objects: DataFrame, as_of: datetime, rules: Sequence[RetentionRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each object's age in whole days at `as_of` and the first matching rule's `action`, or "keep" if none."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    age_days = floor(
        micros_between("modified_at", lit(as_of)) / (DAY_SECONDS * MICROS)
    ).cast("int")
    action = coalesce(
        *[when(rule.applies(), rule.action) for rule in rules], lit("keep")
    )
    return objects.withColumn("age_days", age_days).select(
        "dataset", "zone", "object_key", "size", "age_days", action.alias("action")
    )
