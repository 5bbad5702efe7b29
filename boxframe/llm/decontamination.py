"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its k-grams, where k is half the window size. Adjacent
windows usually share a fingerprint, and identical windows always do, so joining documents and benchmark items on
fingerprint yields no false negatives. Each candidate match is then expanded to its windows, which are compared word
for word.

The corpus is scanned once and its texts are never shuffled: a fixed-size bitset of benchmark fingerprints filters out
nearly all document fingerprints on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, inline, lit, split

from boxframe.llm.arrays import (
    combine_hashes,
    build_struct_lists,
    mix64,
    concat_ranges,
    find_run_starts,
    sliding_minimum,
)
from boxframe.llm.frames import (
    DOC_KEY,
    Columns,
    with_doc_key,
    row_struct,
    with_text_columns,
)
from boxframe.llm.words import PUNCTUATION_TRANSLATION, Words, split_words
from boxframe.scale.joins import broadcast_if_small, skew_safe_left_join
from boxframe.session import checkpoint

_WINNOWED_SCHEMA = "n_words bigint, prints array<struct<fingerprint bigint, width int, start bigint, passage string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, filter_bits: int = 26
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_hit`, matched benchmark `items` and matched word `spans`.

    `benchmark` must have `item_id` and `text` columns. A-Z are lowercased, and words are split on non-alphanumeric
    ASCII characters. A word counts as a hit if it is part of a match of `window` consecutive words of an item, or of
    an entire shorter item. Spans are zero-based, end-exclusive word offsets.

    A null text has no words, and an item without words matches nothing. An item with a null id produces hits but is
    omitted from `items`. Documents and items are deduplicated by id and text; a null `doc_id` gets a surrogate id from
    `frames.with_doc_key`. The bitset has 2^`filter_bits` bits; its size only affects performance.
    """
    winnowed_docs, matches = _find_benchmark_matches(
        docs, benchmark, window, filter_bits
    )
    hit_ends_sql = "transform(hit, word -> word + 1)"
    return (
        winnowed_docs.select(*DOC_KEY, "n_words")
        .distinct()
        .join(_aggregate_by_document(matches), DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(hit, array()) AS hit",
            "coalesce(items, array()) AS items",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(hit)) AS n_hit",
            "items",
            f"zip_with(array_except(hit, {hit_ends_sql}), array_except({hit_ends_sql}, hit),"
            " (first, last) -> named_struct('start', first, 'end', last)) AS spans",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, filter_bits: int = 26
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no hits, preserving duplicates and the input columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window, filter_bits)
    contaminated_keys = broadcast_if_small(matches.select(*DOC_KEY).distinct())
    return (
        with_doc_key(docs, row_struct())
        .join(contaminated_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def winnow(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of all `width`-word windows, each with its first window's position and window count."""
    k = (width + 1) // 2
    kgram_hashes = mix64(words.hashes + np.uint64(width))
    for offset in range(1, k):
        kgram_hashes = combine_hashes(kgram_hashes[:-1], words.hashes[offset:])
    window_starts = concat_ranges(words.firsts, np.maximum(words.sizes - width + 1, 0))
    min_hashes = sliding_minimum(kgram_hashes, width - k + 1)[window_starts]
    run_starts = find_run_starts(min_hashes, words.owners[window_starts])
    return (
        min_hashes[run_starts].view(np.int64),
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, filter_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents and every occurrence of a benchmark window in them."""
    if window < 1:
        raise ValueError("window must be at least 1")
    winnowed_items = with_text_columns(
        benchmark.select("item_id", "text"),
        partial(_winnow_items, window=window),
        _WINNOWED_SCHEMA,
    )
    item_fingerprints = checkpoint(winnowed_items.select("item_id", inline("prints")))
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]
    winnow_batch = partial(
        _winnow_documents,
        widths=widths,
        bit_set=_build_bitset(item_fingerprints, filter_bits),
    )
    winnowed_docs = checkpoint(
        with_text_columns(
            with_doc_key(docs, "text"), winnow_batch, _WINNOWED_SCHEMA
        ).drop("text")
    )

    known_fingerprints = item_fingerprints.select(
        "fingerprint", lit(True).alias("known")
    ).distinct()
    candidates = skew_safe_left_join(
        winnowed_docs.select(*DOC_KEY, inline("prints")),
        known_fingerprints,
        ["fingerprint"],
        "doc_id",
    ).filter("known")
    item_windows = (
        _expand_to_windows(item_fingerprints)
        .groupBy("fingerprint", "words")
        .agg(collect_set("item_id").alias("items"))
    )
    matches = skew_safe_left_join(
        _expand_to_windows(candidates), item_windows, ["fingerprint", "words"], "doc_id"
    ).filter("items IS NOT NULL")
    return winnowed_docs, matches


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with its `words` and its offset `shift` from the first window."""
    tokenized = fingerprints.withColumn("passage", split("passage", " "))
    windows_sql = "transform(sequence(0, size(passage) - width), n -> concat_ws(' ', slice(passage, n + 1, width)))"
    return tokenized.selectExpr(
        "*", f"posexplode({windows_sql}) AS (shift, words)"
    ).drop("passage")


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    def sorted_union_sql(array_sql: str) -> str:
        return f"sort_array(array_distinct(flatten(collect_set({array_sql}))))"

    hit_positions_sql = sorted_union_sql(
        "sequence(start + shift, start + shift + width - 1)"
    )
    return matches.groupBy(*DOC_KEY).agg(
        expr(f"{hit_positions_sql} AS hit"),
        expr(f"{sorted_union_sql('items')} AS items"),
    )


def _build_bitset(fingerprints: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitset indexed by the lowest `filter_bits` bits of each fingerprint, stored as 64-bit words."""
    bit_set = np.zeros(max(1, (1 << filter_bits) // 64), np.int64)
    grouped = fingerprints.groupBy(
        expr(f"shiftright(fingerprint, 6) & {len(bit_set) - 1} AS place")
    )
    nonzero_words = grouped.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS word")
    ).toArrow()
    bit_set[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bit_set


def _winnow_items(texts: pa.Array, window: int) -> Columns:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    item_widths = np.minimum(words.sizes, window)
    fingerprints_by_width = {}
    for width in np.unique(item_widths[item_widths > 0]).tolist():
        fingerprints = np.stack(winnow(words, width))
        fingerprints_by_width[width] = fingerprints[
            :, item_widths[words.owners[fingerprints[1]]] == width
        ]
    return _with_passages(words, fingerprints_by_width)


def _winnow_documents(
    texts: pa.Array, widths: Sequence[int], bit_set: np.ndarray
) -> Columns:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    fingerprints_by_width = {}
    for width in widths:
        fingerprints = np.stack(winnow(words, width))
        bitset_indices = (fingerprints[0] >> 6) & (len(bit_set) - 1)
        bit_offsets = fingerprints[0] & 63
        fingerprints_by_width[width] = fingerprints[
            :, ((bit_set[bitset_indices] >> bit_offsets) & 1).astype(bool)
        ]
    return _with_passages(words, fingerprints_by_width)


def _with_passages(
    words: Words, fingerprints_by_width: dict[int, np.ndarray]
) -> Columns:
    """Group the selected fingerprints of all widths by text, attaching the passage that each one's windows cover."""
    with_widths = [
        np.vstack([selected, np.full(selected.shape[1], width)])
        for width, selected in fingerprints_by_width.items()
    ]
    combined = np.hstack([np.empty((4, 0), np.int64), *with_widths])
    fingerprints, starts, window_counts, widths = combined.take(
        np.argsort(combined[1], kind="stable"), axis=1
    )
    text_indices = words.owners[starts]
    fingerprint_lists = build_struct_lists(
        text_indices,
        len(words.sizes),
        fingerprint=fingerprints,
        width=widths,
        start=starts - words.firsts[text_indices],
        passage=words.passages(starts, window_counts + widths - 1),
    )
    return {"n_words": words.sizes, "prints": fingerprint_lists}
