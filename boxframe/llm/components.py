"""Connected components by iterative local contraction.

Each task runs union-find on a bounded number of edges in memory and picks one root per component. If a node gets
different roots in different tasks, those roots are connected by new edges, which the next level contracts. Roots are
chosen at random, so even long chains shrink geometrically. Each task emits a node only once, so high-degree nodes
don't become hot keys.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxframe.llm.arrays import mix64
from boxframe.llm.frames import salted_left_join
from boxframe.session import checkpoint, prepare


def min_by_component(edges_df: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each `node` with the minimum `least` value over all edges in its connected component.

    `edges_df` has columns `a` and `b` (integer node IDs) and `least` (the edge's value).
    """
    prepare(edges_df.sparkSession)
    levels = []
    edges_df = checkpoint(edges_df.select("a", "b", "least"))
    for level in itertools.count():
        edge_count = edges_df.count()
        if levels and not edge_count:
            break
        partitioned_df = edges_df.repartition(
            max(1, math.ceil(edge_count / edges_per_task))
        )
        roots_df = partitioned_df.mapInArrow(
            partial(_contract_edges, level=level),
            "node bigint, root bigint, least bigint",
        )
        nodes_df = checkpoint(
            roots_df.groupBy("node").agg(
                expr("sort_array(collect_set(struct(least, root))) AS of")
            )
        )
        levels.append(
            nodes_df.selectExpr("node", "of[0].root AS root", "of[0].least AS least")
        )
        edges_df = nodes_df.selectExpr(
            "explode(slice(of.root, 2, size(of))) AS a",
            "of[0].root AS b",
            "of[0].least AS least",
        )

    resolved_df = levels.pop().select("node", "least")
    for nodes_df in reversed(levels):
        joined_df = salted_left_join(
            nodes_df, resolved_df.toDF("root", "settled"), "root", "node"
        )
        resolved_df = checkpoint(
            joined_df.selectExpr("node", "coalesce(settled, least) AS least")
        )
    return resolved_df


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by each (`src`, `dst`) edge and return the updated roots.

    `roots` maps each node to the smallest node in its component.
    """
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    src, dst, edge_values = (
        column.to_numpy() for column in pa.Table.from_batches(buffered_batches).columns
    )
    endpoints = np.concatenate([src, dst])
    _, indices, inverse = np.unique(
        mix64(mix64(endpoints) + level), return_index=True, return_inverse=True
    )
    nodes = endpoints[indices]
    roots = union_components(
        np.arange(len(indices)), inverse[: len(src)], inverse[len(src) :]
    )
    min_values = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_values, roots[inverse[: len(src)]], edge_values)
    yield pa.record_batch(
        {"node": nodes, "root": nodes[roots], "least": min_values[roots]}
    )
