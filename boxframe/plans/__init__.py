"""Named queries that run each job and report with default settings, using the signature `(spark, data_dir)`.

`data_dir` contains the input tables as `{name}.parquet`; `boxframe.sources.schemas` lists them. Queries write any
output to a new folder under the session's checkpoint folder. To customize output paths and settings, call
`boxframe.jobs`, `boxframe.streaming` or `boxframe.operators` directly.

Queries that can be expressed in SQL have a DuckDB reference implementation alongside them, in a file of the same
name. The tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxframe.plans import (
    arrivals,
    curation,
    evaluation,
    ingest,
    monitoring,
    responses,
    runs,
    serving,
    training,
    training_sets,
)

QUERY_MODULES = (
    ingest,
    curation,
    training_sets,
    training,
    serving,
    responses,
    evaluation,
    runs,
    monitoring,
    arrivals,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
