"""Compare the partitioned token bucket with a sequential reference implementation that uses exact fractions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxframe.operators import throttling
from boxframe.operators.throttling import IDENTITY, RateLimit
from boxframe.plans import serving
from boxframe.sources.tables import load
from tests import brute_force
from tests.brute_force import group_by, deduplicate
from tests.odd_rows import make_request
from tests.support import assert_same_rows, read_table_rows, values


def expected_audit(data_dir, rate=2, burst=5):
    requests = [
        row
        for row in deduplicate(read_table_rows(data_dir, "api_requests"), "request_id")
        if row["api_key"] is not None
    ]
    for (api_key,), rows in group_by(requests, "api_key").items():
        timestamps = sorted(row["ts"] for row in rows)
        decisions = zip(
            timestamps, brute_force.simulate_throttling(timestamps, rate, burst)
        )
        flagged_rows = [
            {"day": ts.date(), "ts": ts, "refused": is_throttled}
            for ts, is_throttled in decisions
        ]
        for (day,), daily_rows in group_by(flagged_rows, "day").items():
            throttled_timestamps = [row["ts"] for row in daily_rows if row["refused"]]
            counts = {
                "n_requests": len(daily_rows),
                "n_throttled": len(throttled_timestamps),
            }
            yield {
                "api_key": api_key,
                "day": day,
                **counts,
                "first_throttled_at": min(throttled_timestamps, default=None),
            }


def test_throttle_audit(spark, data_dir):
    assert_same_rows(serving.throttle_audit(spark, data_dir), expected_audit(data_dir))


def test_token_refills_after_exactly_half_a_second(spark, tables):
    requests = [
        make_request(request_id, seconds=seconds)
        for request_id, seconds in enumerate([0] * 6 + [0.499999, 0.5, 0.5])
    ]
    flagged_df = throttling.flag_throttled_requests(
        load(spark, tables(api_requests=requests), "api_requests")
    )
    assert values(flagged_df.filter("throttled"), "request_id") == [(5,), (6,), (8,)]


@pytest.mark.parametrize(
    ("rate", "burst", "per_second"),
    [(2, 5, 2), (2, 5, 3), (2, 5, 400), (3, 1, 10), (7, 2, 40)],
)
def test_bucket_state_propagates_across_slices_under_continuous_traffic(
    spark, tables, as_if_large, rate, burst, per_second
):
    rng = random.Random(per_second)
    arrival_times = (
        np.cumsum([rng.uniform(0, 2 / per_second) for _ in range(3000)])
        - 1500 / per_second
    )
    requests = [
        make_request(
            n, seconds=t, api_key=rng.choices(["a", "hot", "z"], [1, 20, 1])[0]
        )
        for n, t in enumerate(arrival_times)
    ]
    data_dir = tables(api_requests=requests + requests[:100])
    audit = throttling.throttle_audit(
        load(spark, data_dir, "api_requests"), RateLimit(rate, burst)
    )
    assert_same_rows(audit, expected_audit(data_dir, rate, burst))


@settings(deadline=None, database=None, max_examples=400)
@given(
    burst=st.integers(1, 6),
    gaps=st.lists(
        st.sampled_from([0, 1, 250_000, 1_000_000]) | st.integers(0, 2_500_000),
        min_size=1,
        max_size=60,
    ),
    incoming=st.integers(-1_000_000, 6_000_000),
)
def test_state_transition_function_matches_sequential_replay(burst, gaps, incoming):
    limit = RateLimit(burst=burst)
    ticks = np.cumsum(gaps)
    incoming = min(incoming, burst * 1_000_000)
    segment = next(
        segment for segment in limit.extend(IDENTITY, ticks) if segment.last >= incoming
    )
    assert segment.slope * incoming + segment.offset == limit.replay(ticks, incoming)[1]
