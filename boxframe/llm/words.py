"""Vectorised tokenisation of text batches, with words stored as offsets into a single buffer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxframe.llm.arrays import (
    strings_to_buffers,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    buffers_to_strings,
)

_SPACE = ord(" ")


def _build_lowercase_translation(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


WHITESPACE_TRANSLATION = _build_lowercase_translation(b"\t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_lowercase_translation(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Tokenised texts: `data` holds space-terminated words, `starts` their offsets, `sizes` each text's word count."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return sizes_to_offsets(self.sizes)[:-1]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_group_ids(self.sizes)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Each word's length in bytes."""
        return np.diff(self.starts) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def read_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return uint64_view[positions] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            ).astype(np.uint64)

        hashes = mix64(
            read_blocks(self.starts[:-1], self.lengths)
        ) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            word_ids,
            mix64(
                read_blocks(
                    self.starts[word_ids] + offsets, self.lengths[word_ids] - offsets
                )
                ^ mix64(offsets)
            ),
        )
        return mix64(hashes)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index into them."""
        encoded = buffers_to_strings(self.data, self.starts).dictionary_encode()
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()

    def passages(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return `counts` consecutive words from each start index, joined by spaces."""
        lengths = self.starts[start_indices + counts] - self.starts[start_indices] - 1
        return buffers_to_strings(
            self.data[concat_ranges(self.starts[start_indices], lengths)],
            sizes_to_offsets(lengths),
        )


def split_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Apply a byte translation table to the texts and split on spaces. Null texts produce no words."""
    raw, offsets = strings_to_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(raw.tobytes().translate(translation), np.uint8)
    keep_mask = data != _SPACE
    ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[ends] = True
    data = data[keep_mask]
    starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    return Words(data, starts, np.diff(np.searchsorted(ends, offsets)))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    cleaned_texts = pc.replace_substring_regex(
        texts, r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )
    return split_words(pc.utf8_lower(cleaned_texts), PUNCTUATION_TRANSLATION)
