"""Run an exact token-bucket rate limit audit of a request log, splitting skewed API keys across tasks.

Whether a request is throttled depends on all earlier requests with the same key. That history reduces to a single
state value, `full_at`: the time at which the bucket would be full again. The log is therefore partitioned into
sorted slices and processed in three steps:

1. Compute each slice's state transition function, which maps an incoming `full_at` to an outgoing one. It is
   piecewise linear, with few segments.
2. Chain these functions, at most two small rows per slice, to get each slice's exact initial state.
3. Replay each slice's requests from its initial state.

Time is measured in ticks of 1/rate microseconds, so the refill interval of one token is an integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, unix_micros

from boxframe.functions.times import MICROS, utc_day
from boxframe.operators.usage import get_distinct_keyed_requests
from boxframe.scale.ordering import SLICE_COLUMN, SLOT_COLUMN, ordered_slices
from boxframe.scale.tasks import Batches, group_start_mask

_UNITS_PER_TOKEN = MICROS
_LONG_AGO, _FAR_AHEAD = -(2**63) + 1, 2**63 - 1


class LinearSegment(NamedTuple):
    """Maps states above the previous segment's bound, up to and including `last`, to `slope * state + offset`."""

    last: int
    slope: int
    offset: int


IDENTITY = (LinearSegment(_FAR_AHEAD, 1, 0),)


@dataclass(frozen=True)
class RateLimit:
    """A token bucket of capacity `burst`, refilled at `rate` per second. A request consumes a token or is throttled."""

    rate: int = 2
    burst: int = 5

    def __post_init__(self) -> None:
        if not (1 <= self.rate <= 2_000 and self.burst >= 1):
            raise ValueError(
                "rate must be from 1 to 2000 per second, and burst at least 1"
            )

    @property
    def slack(self) -> int:
        """The maximum number of ticks that `full_at` can be in the future with a whole token still available."""
        return (self.burst - 1) * _UNITS_PER_TOKEN

    def replay(self, ticks: np.ndarray, full_at: int) -> tuple[list[bool], int]:
        """Replay requests from state `full_at`, returning a throttled flag per request and the final state."""
        throttled, slack = [], self.slack
        for tick in ticks.tolist():
            is_throttled = full_at - tick > slack
            throttled.append(is_throttled)
            if not is_throttled:
                full_at = (full_at if full_at > tick else tick) + _UNITS_PER_TOKEN
        return throttled, full_at

    def extend(
        self, segments: Sequence[LinearSegment], ticks: np.ndarray
    ) -> Sequence[LinearSegment]:
        """Return the state transition function extended with the requests at `ticks`."""
        idle_gaps = np.flatnonzero(np.diff(ticks) >= self.burst * _UNITS_PER_TOKEN)
        if idle_gaps.size:
            # A gap this long refills the bucket completely, regardless of the earlier state.
            return [
                LinearSegment(
                    _FAR_AHEAD, 0, self.replay(ticks[idle_gaps[-1] + 1 :], _LONG_AGO)[1]
                )
            ]
        for tick in self._decisive(ticks).tolist():
            updated = self._after_request(segments, tick)
            segments = [
                max(collinear) for _, collinear in groupby(updated, itemgetter(1, 2))
            ]
        return segments

    def _after_request(
        self, segments: Sequence[LinearSegment], tick: int
    ) -> Iterator[LinearSegment]:
        """Apply one request, splitting segments into ranges where the bucket is full, has a token, or has none."""
        lower_bound = _LONG_AGO
        for last, slope, offset in segments:
            if slope:
                splits = (
                    LinearSegment(min(last, tick - offset), 0, tick + _UNITS_PER_TOKEN),
                    LinearSegment(
                        min(last, tick + self.slack - offset),
                        1,
                        offset + _UNITS_PER_TOKEN,
                    ),
                    LinearSegment(last, 1, offset),
                )
            else:
                splits = (
                    LinearSegment(
                        last,
                        0,
                        (
                            offset
                            if offset - tick > self.slack
                            else max(offset, tick) + _UNITS_PER_TOKEN
                        ),
                    ),
                )
            for segment in splits:
                if segment.last >= lower_bound:
                    yield segment
                    lower_bound = segment.last + 1

    def _decisive(self, ticks: np.ndarray) -> np.ndarray:
        """Prune requests that can't affect the state: only the first `burst` and the last per refill interval can."""
        if self.burst == 1:
            return ticks
        interval = ticks // _UNITS_PER_TOKEN
        is_within_burst = (
            np.arange(len(ticks)) - np.searchsorted(interval, interval) < self.burst
        )
        return ticks[
            is_within_burst | (np.diff(interval, append=interval[-1] + 1) != 0)
        ]


DEFAULT_LIMIT = RateLimit()


def throttle_audit(requests: DataFrame, limit: RateLimit = DEFAULT_LIMIT) -> DataFrame:
    """Count total and throttled requests per API key and UTC day. Bucket state is not reset at midnight."""
    return (
        flag_throttled_requests(requests, limit)
        .groupBy("api_key", utc_day("ts").alias("day"))
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(throttled) AS n_throttled"),
            expr("min(ts) FILTER (WHERE throttled) AS first_throttled_at"),
        )
    )


def flag_throttled_requests(
    requests: DataFrame, limit: RateLimit = DEFAULT_LIMIT
) -> DataFrame:
    """Return the distinct requests that have an API key, flagged as `throttled` if they exceed the rate limit."""
    keyed_requests = get_distinct_keyed_requests(requests)
    sliced = ordered_slices(keyed_requests, ["api_key", "ts", "request_id"]).withColumn(
        "tick", unix_micros("ts") * limit.rate
    )

    def compute_boundary_transitions(batches: Batches) -> Batches:
        """Yield the transition functions of the slice's first and last key, the only keys that can span slices."""
        transitions: list[dict] = []
        for key_batch in _split_batches_by_key(batches):
            key = key_batch["api_key"][0].as_py()
            if not transitions or transitions[-1]["api_key"] != key:
                transitions[1:] = [
                    {
                        SLICE_COLUMN: key_batch[SLICE_COLUMN][0].as_py(),
                        "api_key": key,
                        "pieces": IDENTITY,
                    }
                ]
            transitions[-1]["pieces"] = limit.extend(
                transitions[-1]["pieces"], key_batch["tick"].to_numpy()
            )
        if transitions:
            yield pa.RecordBatch.from_pylist(transitions)

    def compute_initial_states(transitions: pa.Table) -> pa.Table:
        transitions = transitions.sort_by(SLICE_COLUMN)
        states = [_LONG_AGO]
        for segments in transitions["pieces"].to_pylist():
            states.append(
                next(
                    slope * states[-1] + offset
                    for last, slope, offset in segments
                    if last >= states[-1]
                )
            )
        return transitions.drop_columns("pieces").append_column(
            "full_at", pa.array(states[:-1])
        )

    def replay_slice(batches: Batches) -> Batches:
        key = full_at = None
        for batch in batches:
            throttled = []
            for key_batch in _split_batches_by_key([batch]):
                if key_batch["api_key"][0] != key:
                    key = key_batch["api_key"][0]
                    full_at = key_batch["full_at"][0].as_py()
                flags, full_at = limit.replay(key_batch["tick"].to_numpy(), full_at)
                throttled += flags
            yield batch.select(columns).append_column(
                "throttled", pa.array(throttled, pa.bool_())
            )

    columns = keyed_requests.columns
    initial_states = (
        sliced.select(SLICE_COLUMN, "api_key", "tick")
        .mapInArrow(
            compute_boundary_transitions,
            f"{SLICE_COLUMN} bigint, api_key string, pieces array<array<bigint>>",
        )
        .groupBy("api_key")
        .applyInArrow(
            compute_initial_states,
            f"{SLICE_COLUMN} bigint, api_key string, full_at bigint",
        )
    )
    # The broadcast is bounded at two rows per partition. A broadcast join also preserves the slices' sort order.
    with_state = sliced.join(
        broadcast(initial_states), [SLICE_COLUMN, "api_key"], "left"
    ).fillna({"full_at": _LONG_AGO})
    schema = keyed_requests.withColumn("throttled", lit(False)).schema
    return with_state.drop(SLICE_COLUMN, SLOT_COLUMN).mapInArrow(replay_slice, schema)


def _split_batches_by_key(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split sorted batches at API key boundaries."""
    for batch in batches:
        bounds = [
            *np.flatnonzero(group_start_mask(batch, ["api_key"])).tolist(),
            batch.num_rows,
        ]
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)
