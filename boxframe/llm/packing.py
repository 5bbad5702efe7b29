"""Pack tokenized documents into training sequences of several allowed lengths, using variable-size best-fit bin packing.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). Pieces are placed longest first,
each in the open sequence with the tightest fit, regardless of that sequence's length. If none has room, a sequence is
opened at the length with the lowest cost per token. Finally, each sequence shrinks to the cheapest length that holds
its contents (Crainic et al., 2011).

Pieces are packed in random shards of bounded size, which wastes only a few sequences per shard. Each text is tokenized
once, on the map side, and the only shuffle moves its tokens, in the narrowest integer type that fits the vocabulary.
"""

from __future__ import annotations

import base64
import bisect
import functools
import math
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, octet_length, pmod, xxhash64

from boxframe.llm.arrays import (
    bounded_slices,
    strings_to_buffers,
    build_struct_lists,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    buffers_to_strings,
)
from boxframe.llm.frames import (
    DOC_KEY,
    Columns,
    arrow_schema,
    to_record_batch,
    with_doc_key,
    get_shuffle_partitions,
    text_column,
    text_slices,
)
from boxframe.session import prepare

CAPACITIES = (512, 1024, 2048, 4096)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in word length, so runs much longer than this are encoded in chunks.
_MAX_RUN_LENGTH = 4_096
_LONG_RUN_PATTERN = re.compile(rf"\s{{{_MAX_RUN_LENGTH}}}|\S{{{_MAX_RUN_LENGTH}}}")

_PIECE_KEY = [*DOC_KEY, "token_start"]
_PIECE_SCHEMA = "doc_id bigint, digest bigint, token_start bigint, n_tokens int"
_SEQUENCE_SCHEMA = f"bin_id bigint, capacity int, n_tokens int, pieces array<struct<{_PIECE_SCHEMA}, bin_offset int>>, tokens array<int>"
# Memory overhead per piece, excluding its tokens. Counting it also bounds the size of shards of very short texts.
_BYTES_PER_PIECE = 256
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Its vocabulary is serialized with the tasks, so executors don't need the file."""

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a file of base64 tokens and ranks. Defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            ).read_bytes()
        )

    @property
    def token_type(self) -> np.dtype:
        """The narrowest integer dtype that fits every token id, including the end-of-text token."""
        return np.min_scalar_type(max(map(int, self.ranks.split()[1::2])) + 1)

    def encode(self, texts: pa.Array) -> list[list[int]]:
        """Tokenize each text and append the end-of-text token (the first unused id). Null or empty texts get no tokens."""
        encoding = _build_encoding(self.ranks, self.pattern)

        def encode_text(text: str) -> list[int]:
            split_points = [
                end
                for end in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
                if _LONG_RUN_PATTERN.match(text, end - _MAX_RUN_LENGTH)
            ]
            tokens = []
            for start, end in zip([0, *split_points], [*split_points, len(text)]):
                tokens += encoding.encode_ordinary(text[start:end])
            return [*tokens, encoding.n_vocab]

        return [encode_text(text) if text else [] for text in texts.to_pylist()]


def training_costs(
    capacities: Sequence[int] = CAPACITIES, overhead: int = 32, hidden_size: int = 4_096
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of each sequence length for a transformer with the given `hidden_size`.

    Padding costs the same as any other token, attention adds a term that is quadratic in the length (Kaplan et al.,
    2020), and every sequence has a fixed `overhead`.
    """
    return {
        capacity: overhead + capacity + capacity**2 / (12 * hidden_size)
        for capacity in capacities
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    pad_token_id: int = -1,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per packed training sequence: `bin_id`, its length `capacity`, `n_tokens`, `pieces` and `tokens`.

    `costs` maps each allowed length to its cost (default: `training_costs()`). `tokens` is padded with `pad_token_id`
    after the first `n_tokens`. Each piece records that `n_tokens` tokens of the document (`doc_id`, text hash `digest`),
    starting at `token_start`, are stored at `bin_offset`. A shard holds the pieces of about `shard_bytes` of text.

    Null or empty texts produce no tokens or pieces. Rows are deduplicated by id and text, and a null id gets a
    surrogate id from `frames.with_doc_key`. Pieces of equal length are placed in id order, so the result doesn't depend
    on input order or partitioning. Other columns are ignored.
    """
    costs = dict(costs or training_costs())
    if min(costs) < 1:
        raise ValueError("Every permitted length must be at least 1")
    spark = prepare(docs.sparkSession)
    token_type = tokenizer.token_type
    piece_schema = arrow_schema(f"{_PIECE_SCHEMA}, tokens binary")
    sequence_schema = arrow_schema(_SEQUENCE_SCHEMA)
    docs = docs.filter(text_column() != "")
    total_bytes = docs.select(
        F.sum(octet_length(text_column()).cast("bigint") + _BYTES_PER_PIECE)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_batches(batches, DOC_KEY):
            for row_slice in text_slices(batch["text"]):
                yield to_record_batch(
                    _tokenize_into_pieces(
                        batch[row_slice], tokenizer, token_type, max(costs)
                    ),
                    piece_schema,
                )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(_deduplicate_batches(batches, _PIECE_KEY)))
        for sequences in _build_sequences(shard, costs, token_type, pad_token_id):
            bin_ids = sequences["bin"] * num_shards + shard["shard"][0].as_py()
            yield to_record_batch({"bin_id": bin_ids, **sequences}, sequence_schema)

    return (
        with_doc_key(docs, make_valid_utf8(text_column()).alias("text"))
        .mapInArrow(tokenize_batches, f"{_PIECE_SCHEMA}, tokens binary")
        .withColumn("shard", pmod(xxhash64(*_PIECE_KEY), lit(num_shards)).cast("int"))
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack pieces sorted by descending size. Return each piece's bin and offset, and each bin's load and final capacity."""

    @functools.cache
    def choose_initial_capacity(size: int) -> int:
        # The next pieces are of similar length, so compare capacities by their cost per piece of this size.
        return min(
            (cost / (capacity // size), capacity)
            for capacity, cost in costs.items()
            if capacity >= size
        )[1]

    @functools.cache
    def choose_final_capacity(load: int) -> int:
        return min(
            (cost, capacity) for capacity, cost in costs.items() if capacity >= load
        )[1]

    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = choose_initial_capacity(size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, loads, list(map(choose_final_capacity, loads))


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate by key across batches, so a heavily duplicated row is shuffled once per task and held once by its shard."""
    seen_keys = set()
    for batch in batches:
        new_row_indices = {
            key: index
            for index, key in enumerate(
                zip(*batch.select(key_cols).to_pydict().values())
            )
            if key not in seen_keys
        }
        seen_keys.update(new_row_indices)
        yield (
            batch
            if len(new_row_indices) == len(batch)
            else batch.take(pa.array(new_row_indices.values(), pa.int64()))
        )


def _tokenize_into_pieces(
    docs: pa.RecordBatch, tokenizer: Tokenizer, token_type: np.dtype, max_length: int
) -> Columns:
    """Tokenize documents and split them into pieces of at most `max_length` tokens, serialized as bytes."""
    encoded = pa.array(
        tokenizer.encode(docs["text"]), pa.large_list(pa.from_numpy_dtype(token_type))
    )
    token_counts = encoded.value_lengths().to_numpy()
    piece_counts = -(-token_counts // max_length)
    doc_indices = sizes_to_group_ids(piece_counts)
    starts = max_length * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    sizes = np.minimum(token_counts[doc_indices] - starts, max_length)
    tokens = buffers_to_strings(
        encoded.values.to_numpy(),
        token_type.itemsize * sizes_to_offsets(sizes),
        pa.large_binary(),
    )
    keys = {name: docs[name].take(doc_indices) for name in DOC_KEY}
    return {**keys, "token_start": starts, "n_tokens": sizes, "tokens": tokens}


def _build_sequences(
    shard: pa.RecordBatch,
    costs: Mapping[int, float],
    token_type: np.dtype,
    pad_token_id: int,
) -> Iterator[Columns]:
    """Bin-pack a shard's pieces and yield the padded sequences in batches with a bounded token count."""
    shard = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
    )
    bins, offsets, loads, capacities = map(
        np.array, best_fit_decreasing(shard["n_tokens"].to_pylist(), costs)
    )
    piece_order = np.argsort(bins, kind="stable")
    bin_bounds = sizes_to_offsets(np.bincount(bins))
    for bin_slice in bounded_slices(capacities, _TOKENS_PER_BATCH):
        row_indices = piece_order[
            bin_bounds[bin_slice.start] : bin_bounds[bin_slice.stop]
        ]
        pieces, bin_ids = shard.take(row_indices), np.arange(
            bin_slice.start, bin_slice.stop
        )
        pad_positions = np.repeat(
            np.cumsum(loads[bin_slice]), capacities[bin_slice] - loads[bin_slice]
        )
        tokens = np.insert(
            strings_to_buffers(pieces["tokens"])[0].view(token_type).astype(np.int32),
            pad_positions,
            pad_token_id,
        )
        fields = {name: pieces[name] for name in (*_PIECE_KEY, "n_tokens")}
        yield {
            "bin": bin_ids,
            "capacity": capacities[bin_slice],
            "n_tokens": loads[bin_slice],
            "pieces": build_struct_lists(
                bins[row_indices] - bin_slice.start,
                len(bin_ids),
                **fields,
                bin_offset=offsets[row_indices],
            ),
            "tokens": pa.LargeListArray.from_arrays(
                sizes_to_offsets(capacities[bin_slice]), tokens
            ),
        }


@functools.lru_cache(maxsize=1)
def _build_encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=pattern,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
