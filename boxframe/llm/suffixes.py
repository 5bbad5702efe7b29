"""Byte-level kernels for `suffix_index` that sample suffixes, compare windows and remove spans in bounded batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxframe.llm.arrays import (
    bounded_slices,
    strings_to_buffers,
    build_struct_lists,
    mix64,
    factorize,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
    sliding_minimum,
    buffers_to_strings,
    substrings,
)
from boxframe.llm.frames import DOC_KEY, Columns, to_record_batch, text_slices

# Labels for a run of windows: confirmed duplicates; duplicates unless also labelled FIRST; first occurrences.
REPEAT, COMMON, FIRST = range(3)

_HASH_BATCH_SIZE = 1 << 16
_WINDOWS_PER_BATCH = 50_000


def sample_suffixes(docs: pa.RecordBatch, length: int, depth: int) -> Columns:
    """Sample suffixes. Each prefix's first occurrence gets salt 0; the rest are salted across buckets to avoid skew."""
    chunks = text_slices(docs["text"], _HASH_BATCH_SIZE)
    sampled = pa.concat_batches(
        [_select_minimizers(docs[chunk], length, depth) for chunk in chunks]
    )
    codes, is_first = factorize(sampled["prefix"])
    salts = (
        mix64(
            mix64(sampled["doc_id"].to_numpy())
            + sampled["start"].to_numpy().astype(np.uint64)
        )
        >> 49
    )
    return {
        **dict(zip(sampled.column_names, sampled.columns)),
        "salt": np.where(is_first, 0, salts.astype(np.int32) + 1),
        "repeated": pc.or_(sampled["repeated"], np.bincount(codes)[codes] > 1),
    }


def repeated_windows(
    passages: pa.RecordBatch, length: int, schema: pa.Schema
) -> pa.RecordBatch:
    """Return runs of windows that duplicate earlier ones. Each prefix group must be complete and in corpus order."""
    # Duplicate input rows yield the same passage at the same location, which must not count as a repeat.
    dedup_keys = (
        passages[name].to_numpy() for name in ("prefix", *DOC_KEY, "start", "windows")
    )
    passages = passages.take(find_run_starts(*dedup_keys))
    is_first = factorize(passages["passage"])[1]
    duplicate_batches, passages = [
        to_record_batch(passages.filter(~is_first), schema)
    ], passages.filter(is_first)

    group_offsets = np.append(
        find_run_starts(passages["prefix"].to_numpy()), len(passages)
    )
    for chunk in bounded_slices(
        np.diff(sizes_to_offsets(passages["windows"].to_numpy())[group_offsets]),
        _WINDOWS_PER_BATCH,
    ):
        batch = passages[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        (data, offsets), window_counts = (
            strings_to_buffers(batch["passage"]),
            batch["windows"].to_numpy(),
        )
        passage_indices, window_starts = sizes_to_group_ids(
            window_counts
        ), concat_ranges(offsets[:-1], window_counts)
        duplicate_indices = np.flatnonzero(
            ~factorize(substrings(data, window_starts, length))[1]
        )
        run_starts = find_run_starts(
            passage_indices[duplicate_indices],
            duplicate_indices - np.arange(len(duplicate_indices)),
        )
        passage_indices, window_starts = (
            passage_indices[duplicate_indices[run_starts]],
            window_starts[duplicate_indices[run_starts]],
        )
        run_columns = {
            **{name: batch[name].take(passage_indices) for name in DOC_KEY},
            "start": batch["start"].to_numpy()[passage_indices]
            + window_starts
            - offsets[passage_indices],
            "windows": np.diff(run_starts, append=len(duplicate_indices)),
        }
        duplicate_batches.append(to_record_batch(run_columns, schema))
    return pa.concat_batches(duplicate_batches)


def cut_repeats(docs: pa.RecordBatch, length: int) -> Columns:
    """Remove the bytes covered by each document's `runs` of duplicate windows from its `text`."""
    data, offsets = strings_to_buffers(docs["text"])
    doc_indices = sizes_to_group_ids(
        docs["runs"].value_lengths().fill_null(0).to_numpy()
    )
    starts, window_counts, kinds = (
        column.to_numpy() for column in docs["runs"].flatten().flatten()
    )
    is_duplicate = np.zeros(len(data) + 1, dtype=bool)
    for kind in (COMMON, FIRST, REPEAT):
        mask = kinds == kind
        is_duplicate[
            concat_ranges(
                offsets[doc_indices[mask]] + starts[mask], window_counts[mask]
            )
        ] = (kind != FIRST)

    # Convert runs of duplicate windows to byte spans, merging adjacent or overlapping spans within each document.
    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + length - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    keep_mask = np.ones(len(data), dtype=bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    remaining_sizes = np.diff(offsets) - np.bincount(
        doc_indices, ends - starts, len(docs)
    ).astype(np.int64)
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": build_struct_lists(
            doc_indices,
            len(docs),
            start=starts - offsets[doc_indices],
            end=ends - offsets[doc_indices],
        ),
        "kept": buffers_to_strings(
            data[keep_mask], sizes_to_offsets(remaining_sizes), pa.large_binary()
        ),
    }


def _select_minimizers(docs: pa.RecordBatch, length: int, depth: int) -> pa.RecordBatch:
    """For each window, select the leftmost minimum-hash suffix among those whose first `depth` bytes fit inside it."""
    data, offsets = strings_to_buffers(docs["text"])
    byte_ngrams = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    sort_keys = mix64(byte_ngrams) << 32 | np.arange(len(byte_ngrams), dtype=np.uint64)
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    minimizers = sliding_minimum(sort_keys, length - depth + 1)[window_starts]
    run_starts = find_run_starts(minimizers)
    prefixes = substrings(
        data, (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64), depth
    )
    doc_indices = np.searchsorted(offsets, window_starts[run_starts], "right") - 1

    # In periodic text, consecutive suffixes share a prefix. Keep only the first to represent all their windows.
    is_first = np.ones(len(run_starts), dtype=bool)
    is_first[1:] = (doc_indices[1:] != doc_indices[:-1]) | pc.not_equal(
        prefixes[1:], prefixes[:-1]
    ).to_numpy(zero_copy_only=False)
    run_starts, doc_indices = run_starts[is_first], doc_indices[is_first]
    return pa.record_batch(
        {
            "prefix": prefixes.filter(is_first),
            **{name: docs[name].to_numpy()[doc_indices] for name in DOC_KEY},
            "start": window_starts[run_starts] - offsets[doc_indices],
            "windows": np.diff(run_starts, append=len(window_starts)),
            "repeated": np.diff(np.flatnonzero(is_first), append=len(is_first)) > 1,
        }
    )
