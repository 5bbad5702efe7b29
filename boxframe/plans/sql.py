"""Load the reference SQL statements that define the expected results of the named queries."""

from __future__ import annotations

import functools
import re
from graphlib import TopologicalSorter
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement for `name`, including its transitive "-- uses:" dependencies as CTEs."""
    deps, pending = {}, [name]
    while pending:
        current = pending.pop()
        deps[current] = " ".join(
            re.findall(r"^-- uses:(.*)", _load_sql_files()[current], re.MULTILINE)
        ).split()
        pending += deps[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@functools.cache
def _load_sql_files() -> dict[str, str]:
    query_dirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    files = (
        file
        for query_dir in query_dirs
        for file in query_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
