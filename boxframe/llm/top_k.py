"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are partitioned into shards and queries into blocks, both of bounded size. For each (shard, block) pair, a task
sorts the shard by every dimension and scans each list from its highest-scoring end. A query terminates early once the
values at the current depth show that no unseen vector can reach its k-th score. Spark then merges the shard results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, transform, when

from boxframe.llm.arrays import sizes_to_group_ids, concat_ranges
from boxframe.session import checkpoint, prepare

_QUERIES_PER_BATCH = 128
_NO_SCORE = np.iinfo(np.int64).min


class Matches(NamedTuple):
    """Parallel arrays of query row indices, vector row indices and scores."""

    query: np.ndarray
    vector: np.ndarray
    score: np.ndarray


def quantize(embedding: Column | str, scale: float) -> Column:
    """Convert each component x to the integer floor(scale * x), or null if it is null, non-finite or overflows."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_size: int = 16_384,
    block_size: int = 4_096,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id, rank, vec_id, score`.

    Both inputs need an integer `vec_id` and an integer array `vector` (see `quantize`). If `exclude_self` is set, a
    query never matches the vector with the same id. Ties are broken by ascending `vec_id`, and a query with fewer than
    `k` candidates returns all of them. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. A row is dropped if its id, its vector or any component is null, or if its
    squared norm exceeds 2^62, since its scores could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare(vectors.sparkSession)
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    num_shards = max(1, math.ceil(vectors.count() / shard_size))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vector_ids = shard["vec_id"].to_numpy()
        index = SortedLists(_to_matrix(shard["vector"]))
        matches = index.search(
            _to_matrix(block["vector"], index.dimensions), k + exclude_self
        )
        return pa.table(
            {
                "query_id": query_ids[matches.query],
                "vec_id": vector_ids[matches.vector],
                "score": matches.score,
            }
        )

    candidates_df = (
        _replicate_for_block_join(queries, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _replicate_for_block_join(
                vectors, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score bigint")
    )
    if exclude_self:
        candidates_df = candidates_df.filter("query_id != vec_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class SortedLists:
    """An index over one shard's vectors, with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.size, self.dimensions = vectors.shape
        self.scored = 0
        self._vectors = vectors
        self._order = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._order, axis=0)

    def search(self, queries: np.ndarray, k: int) -> Matches:
        """Return each query's top `k` vectors, breaking ties by lowest row index. `scored` counts inner products."""
        results = [Matches(*np.empty((3, 0), np.int64))]
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            matches = self._descend(queries[start : start + _QUERIES_PER_BATCH], k)
            results.append(matches._replace(query=matches.query + start))
        return Matches(*map(np.concatenate, zip(*results)))

    def _descend(self, queries: np.ndarray, k: int) -> Matches:
        """Run the threshold algorithm on a batch of queries that share sorted accesses but terminate independently."""
        top_k = Matches(*np.empty((3, 0), np.int64))
        kth_scores = np.full(len(queries), _NO_SCORE)
        active = np.arange(len(queries))
        seen = np.zeros(self.size, dtype=bool)
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            next_depth = min(2 * depth + 1, self.size)
            top_indices = self._order[::-1][
                depth:next_depth, (weights >= 0).any(axis=0)
            ]
            bottom_indices = self._order[depth:next_depth, (weights < 0).any(axis=0)]
            accessed = np.zeros_like(seen)
            accessed[top_indices] = accessed[bottom_indices] = True
            new_indices = np.flatnonzero(accessed & ~seen)
            depth = next_depth
            seen |= accessed

            scores = _inner_products(weights, self._vectors[new_indices])
            self.scored += scores.size
            row, column = np.nonzero(scores >= kth_scores[active, None])
            merged = Matches(
                *map(
                    np.concatenate,
                    zip(top_k, (active[row], new_indices[column], scores[row, column])),
                )
            )
            order = np.lexsort((merged.vector, -merged.score, merged.query))
            rank = np.arange(len(order)) - np.searchsorted(
                merged.query[order], merged.query[order]
            )
            top_k = Matches(*(values[order[rank < k]] for values in merged))
            kth_scores[merged.query[order[rank == k - 1]]] = merged.score[
                order[rank == k - 1]
            ]

            # Keep scanning on equality: an unseen vector that ties the k-th score may still win the tie-break on id.
            terms = weights * np.where(
                weights >= 0, self._values[-depth], self._values[depth - 1]
            ).astype(float)
            threshold = terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
            active = active[threshold >= kth_scores[active]]
        return top_k


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) <= pow(2, 62)"
    )
    return checkpoint(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _replicate_for_block_join(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition by id, and replicate it for every partition on the other side of the join."""
    return df.selectExpr(
        "vec_id",
        "vector",
        f"int(pmod(xxhash64(vec_id), {num_partitions})) AS {partition_col}",
        f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components past `dimensions` would multiply zeros, so are dropped."""
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    matrix = np.zeros(
        (len(sizes), max(sizes.max(initial=1), dimensions or 0)), np.int64
    )
    matrix[sizes_to_group_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster floating-point matmul when every sum fits in 53 bits."""
    if (
        float(np.abs(queries).sum(axis=1).max()) * float(np.abs(vectors).max(initial=0))
        < 2.0**53
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T
