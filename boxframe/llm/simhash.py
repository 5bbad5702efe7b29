"""Near-duplicate document detection with SimHash (Charikar, 2002) and pivot distance tables.

A pivot table holds each distinct fingerprint's Hamming distances to a set of reference fingerprints, the pivots. By the
triangle inequality, two fingerprints are at least as far apart as the largest difference between their rows of that
table, so nearly all pairs are pruned without being compared, and the remaining candidate pairs are verified.

A table for the whole corpus would not fit in one task, so the fingerprints are partitioned into cells of bounded size.
The bits are split into segments; close fingerprints must agree on all but `max_distance` of them, and therefore share
at least one cell.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from boxframe.llm.arrays import mix64, sizes_to_group_ids, concat_ranges
from boxframe.llm.components import min_by_component, union_components
from boxframe.llm.frames import (
    DOC_KEY,
    Columns,
    with_doc_key,
    salted_left_join,
    row_struct,
    with_text_columns,
)
from boxframe.llm.words import split_words
from boxframe.scale.joins import broadcast_if_small
from boxframe.session import checkpoint

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_PROBES_PER_BATCH = 256


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add each text's 64-bit SimHash `fingerprint`.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in over half of the XXH64
    hashes of the text's shingles, including duplicates. Text with fewer than `shingle_words` words forms one shingle;
    text that is null or has no words gets fingerprint 0.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, **options: int
) -> DataFrame:
    """Return each row's `doc_id`, text `digest`, `fingerprint` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the minimum id in
    the document's connected component. Texts without words share fingerprint 0 and are linked like any others.
    Duplicate rows are preserved, and a null id gets the fallback id from `frames.with_doc_key`. `options` are passed to
    `link_fingerprints` and don't affect the result.
    """
    hashed_docs = checkpoint(
        with_fingerprints(with_doc_key(docs, "text"), shingle_words).drop("text")
    )
    vertices = checkpoint(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    )
    min_ids = min_by_component(
        link_fingerprints(vertices, max_distance, **options)
    ).toDF("fingerprint", "least")
    components = (
        vertices.union(min_ids)
        .groupBy("fingerprint")
        .agg(F.min("least").alias("component_id"))
    )
    return salted_left_join(hashed_docs, components, "fingerprint", "doc_id").select(
        *DOC_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each `near_duplicate_classes` component, with its columns unchanged.

    Exactly one row per component is kept, even if several rows share that id.
    """
    representatives = near_duplicate_classes(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    representative_keys = representatives.groupBy("doc_id").agg(
        F.min("digest").alias("digest")
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows don't cause skew.
    other_columns = col("row").withField("text", lit(0)).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(other_columns)
    )
    deduplicated = (
        with_doc_key(docs, row_struct())
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.join(representative_keys.hint("merge"), DOC_KEY).select("row.*")


def link_fingerprints(
    vertices: DataFrame, max_distance: int, pivots: int = 32, cell_size: int = 2_048
) -> DataFrame:
    """Return edges `a, b, least` that connect exactly the fingerprints in the same near-duplicate component.

    `vertices` holds materialized `fingerprint, least` rows, one per distinct fingerprint. A cell skewed by many similar
    fingerprints is split into parts, and each pair of parts is processed as one group. Each group returns a spanning
    forest of its edges, which avoids emitting every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_cells = max(1, math.ceil(vertices.count() / cell_size))
    cell_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_cells))
        + mask_index * num_cells
        for mask_index, mask in enumerate(segment_masks(max_distance, num_cells))
    ]
    cell_rows = vertices.withColumn("cell", explode(array(*cell_ids)))
    hot_cells = (
        cell_rows.groupBy("cell")
        .agg(ceil(count("*") / (2 * cell_size)).alias("parts"))
        .filter("parts > 1")
    )
    salted_rows = (
        cell_rows.join(broadcast_if_small(hot_cells), "cell", "left")
        .withColumn(
            "part", expr("pmod(xxhash64(fingerprint, cell), coalesce(parts, 1))")
        )
        .withColumn("partner", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
    )

    def build_edges(group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy()
        min_ids = group["least"].to_numpy()
        pivot_table = PivotTable(fingerprints.view(np.uint64), pivots, max_distance)
        roots = np.arange(len(group))
        for start in range(0, len(group), _PROBES_PER_BATCH):
            a, b = pivot_table.survivors(start, start + _PROBES_PER_BATCH)
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = union_components(roots, a[is_match], b[is_match])
        a = np.flatnonzero(roots != np.arange(len(group)))
        b = roots[a]
        return pa.table(
            {
                "a": fingerprints[a],
                "b": fingerprints[b],
                "least": np.minimum(min_ids[a], min_ids[b]),
            }
        )

    return salted_rows.groupBy("cell", "low", "high").applyInArrow(
        build_edges, "a bigint, b bigint, least bigint"
    )


def segment_masks(max_distance: int, num_cells: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` are equal under at least one mask.

    Each mask has enough bits to distribute fingerprints evenly across `num_cells` cells.
    """
    if num_cells == 1:
        return [0]
    for num_segments in range(max_distance + 1, 65):
        if (
            64 // num_segments * (num_segments - max_distance)
            >= math.log2(num_cells) + 2
        ):
            break
    segment_bits = [
        sum(1 << bit for bit in range(first_bit, 64, num_segments))
        for first_bit in range(num_segments)
    ]
    masks = map(sum, itertools.combinations(segment_bits, num_segments - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


class PivotTable:
    """Fingerprint-to-pivot distances, indexed to find rows that differ by at most `max_distance` for every pivot."""

    def __init__(
        self, fingerprints: np.ndarray, pivots: int, max_distance: int
    ) -> None:
        self.distances = np.bitwise_count(
            mix64(np.arange(pivots))[:, None] ^ fingerprints
        ).astype(np.int8)
        # For each pivot and each possible distance, a bitset of the rows whose distance is within `max_distance` of it.
        all_distances = np.arange(65, dtype=np.int8)[:, None]
        self._near = [
            np.packbits(np.abs(column - all_distances) <= max_distance, axis=1)
            for column in self.distances
        ]

    def survivors(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass the pivot filter, pairing rows in [start, end) with earlier rows."""
        byte_range = slice(0, math.ceil(end / 8))
        candidates = self._near[0][self.distances[0, start:end], byte_range]
        for bitsets, column in zip(self._near[1:], self.distances[1:]):
            candidates &= bitsets[column[start:end], byte_range]
        rows, byte_indices = np.nonzero(candidates)
        match_indices, bit_indices = np.nonzero(
            np.unpackbits(candidates[rows, byte_indices][:, None], axis=1)
        )
        a = rows[match_indices] + start
        b = 8 * byte_indices[match_indices] + bit_indices
        return a[b < a], b[b < a]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = split_words(texts)
    widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(widths > 0, words.sizes - widths + 1, 0)
    first_words = concat_ranges(words.firsts, shingle_counts)
    text_ids = sizes_to_group_ids(shingle_counts)
    spans = zip(
        memoryview(words.starts[first_words]),
        memoryview(words.starts[first_words + widths[text_ids]] - 1),
    )
    data = words.data.tobytes()
    hash_func = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_func(data[start:end], _HASH_SEED) for start, end in spans], np.uint64
    )

    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            256 * text_ids + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes[:, byte_index] = np.packbits(
            2 * (byte_counts @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
    return {"fingerprint": fingerprint_bytes.view(np.int64).ravel()}
