"""Shuffle arrays between numbered shards as compressed blocks.

A language model has about as many n-grams as its corpus has words. As rows, they would make every shuffle several
times larger than the corpus. Sorted, batched by destination and compressed, they are about the size of the corpus text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from boxframe.llm.arrays import (
    distinct_hashes,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from boxframe.llm.frames import arrow_schema

Arrays = dict[str, np.ndarray]
# Maps each topic to the columns of all entries a shard received, plus their `sender`, sorted by sender.
Inbox = dict[str, Arrays]

BLOCK_SCHEMA = "origin bigint, shard bigint, topic string, payload binary"
OUTBOX_TYPE = f"array<struct<{BLOCK_SCHEMA}>>"

# A block holds concatenated messages. These arrays have one value per message; all others have one per entry.
_ENVELOPE_FIELDS = ("sender", "target", "size")


@dataclass(frozen=True)
class Route:
    """A shuffle plan for routing messages between a given number of senders and targets.

    With all-to-all routing, blocks would shrink to single entries as the corpus grows. Each task therefore writes to
    at most `fan_out` destinations. Beyond that, blocks go to groups of targets and are split by additional shuffles.
    """

    senders: int
    targets: int
    fan_out: int

    def outbox(
        self, topic: str, sender: int, targets: np.ndarray, **columns: np.ndarray
    ) -> list[dict]:
        """Build blocks that route each entry of `columns` to its target. Entries for a target must be contiguous."""
        starts = find_run_starts(targets)
        envelope = (
            np.full(len(starts), sender),
            targets[starts],
            np.diff(starts, append=len(targets)),
        )
        return self._blocks(
            sender,
            topic,
            {**dict(zip(_ENVELOPE_FIELDS, envelope)), **columns},
            self.fan_out,
        )

    def carry(self, senders_df: DataFrame, outbox_col: str = "outbox") -> DataFrame:
        """Explode an outbox column into blocks, then shuffle and split them until each has a single target."""
        blocks = senders_df.select(inline(outbox_col))
        num_groups = self.fan_out
        while num_groups < self.targets:
            # Each relay receives one group's data from `num_groups` senders, or about one sender's total volume.
            blocks = blocks.withColumn(
                "origin", col("origin") % math.ceil(max(self.senders, 1) / num_groups)
            )
            num_groups *= self.fan_out
            blocks = blocks.groupBy("origin", "shard").applyInArrow(
                self._relay(num_groups), BLOCK_SCHEMA
            )
        return blocks

    def _relay(self, num_groups: int) -> Callable[[pa.Table], pa.Table]:
        def split_blocks(received: pa.Table) -> pa.Table:
            origin = received["origin"][0].as_py()
            messages_by_topic = _opened(received)
            blocks = [
                block
                for topic, messages in messages_by_topic.items()
                for block in self._blocks(origin, topic, messages, num_groups)
            ]
            return pa.Table.from_pylist(blocks, received.schema)

        return split_blocks

    def _blocks(
        self, origin: int, topic: str, messages: Arrays, num_groups: int
    ) -> list[dict]:
        shard_ids = (
            messages["target"] % num_groups
            if num_groups < self.targets
            else messages["target"]
        )
        order = np.argsort(shard_ids, kind="stable")
        starts = find_run_starts(shard_ids[order])
        return [
            {
                "origin": origin,
                "shard": shard_id,
                "topic": topic,
                "payload": pack(**_select_messages(messages, message_indices)),
            }
            for shard_id, message_indices in zip(
                shard_ids[order[starts]].tolist(), np.split(order, starts[1:])
            )
        ]


def deliver(
    states: DataFrame,
    blocks: DataFrame,
    func: Callable[[int, list[dict], Inbox], Mapping[str, object]],
    ddl: str,
) -> DataFrame:
    """Call `func` with each shard's id, its rows of `states` and its inbox. Each call produces one row keyed by `shard`."""
    schema = arrow_schema(f"shard bigint, {ddl}")

    def process_shard(
        key: tuple[pa.Scalar], state: pa.Table, received: pa.Table
    ) -> pa.Table:
        shard_id = key[0].as_py()
        inbox = _opened(received)
        for topic in inbox:
            inbox[topic] = messages = _select_messages(
                inbox[topic], np.argsort(inbox[topic]["sender"])
            )
            messages["sender"] = np.repeat(messages["sender"], messages["size"])
        return pa.Table.from_pylist(
            [{"shard": shard_id, **func(shard_id, state.to_pylist(), inbox)}], schema
        )

    return (
        states.groupBy("shard")
        .cogroup(blocks.groupBy("shard"))
        .applyInArrow(process_shard, f"shard bigint, {ddl}")
    )


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard by partitioning the hash space into equal, ordered ranges."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def pack(**arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays of floats, non-negative integers or unsigned 64-bit hashes.

    1-D hash arrays are delta-encoded, which is compact if they are sorted. Multidimensional ones are dictionary-encoded.
    """
    layout, byte_planes = [], []
    for name, values in arrays.items():
        parts = [values]
        if values.dtype == np.uint64 and values.ndim > 1:
            dictionary, _, indices = distinct_hashes(values.ravel())
            parts = [dictionary, indices.reshape(values.shape)]
        for part in parts:
            encoded = (
                np.diff(part, prepend=np.uint64(0)) if part.dtype == np.uint64 else part
            )
            if encoded.dtype.kind in "iu":
                encoded = encoded.astype(
                    np.min_scalar_type(encoded.max(initial=0)), copy=False
                )
            layout.append([name, part.shape, part.dtype.str, encoded.dtype.str])
            byte_planes += [
                plane.copy()
                for plane in encoded.ravel()
                .view(np.uint8)
                .reshape(-1, encoded.itemsize)
                .T
            ]
    # Compress each byte plane (all first bytes, all second bytes, ...) as its own block, since their distributions differ.
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in (json.dumps(layout).encode() + b"\n", *byte_planes)
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(payload: bytes) -> Arrays:
    """Decompress and deserialize a payload produced by `pack`."""
    header, _, body = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload)
        .partition(b"\n")
    )
    arrays, offset = {}, 0
    for name, shape, dtype, encoded_dtype in json.loads(header):
        itemsize = np.dtype(encoded_dtype).itemsize
        byte_planes = np.frombuffer(
            body, np.uint8, itemsize * math.prod(shape), offset
        ).reshape(itemsize, -1)
        values = (
            np.stack(byte_planes, axis=1)
            .view(encoded_dtype)
            .reshape(shape)
            .astype(dtype, copy=False)
        )
        values = np.cumsum(values) if values.dtype == np.uint64 else values
        arrays[name] = arrays[name][values] if name in arrays else values
        offset += byte_planes.size
    return arrays


def _opened(blocks: pa.Table) -> dict[str, Arrays]:
    """Unpack all blocks and concatenate their messages by topic."""
    chunks_by_topic: dict[str, list[Arrays]] = {}
    for topic, payload in zip(blocks["topic"].to_pylist(), blocks["payload"]):
        chunks_by_topic.setdefault(topic, []).append(unpack(payload.as_py()))
    return {
        topic: {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }
        for topic, chunks in chunks_by_topic.items()
    }


def _select_messages(messages: Arrays, message_indices: np.ndarray) -> Arrays:
    entry_indices = concat_ranges(
        sizes_to_offsets(messages["size"])[message_indices],
        messages["size"][message_indices],
    )
    return {
        name: values.take(
            message_indices if name in _ENVELOPE_FIELDS else entry_indices, axis=0
        )
        for name, values in messages.items()
    }
