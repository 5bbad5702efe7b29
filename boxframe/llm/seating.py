"""Gibbs sampling of per-dish table counts in the Pitman-Yor Chinese restaurant process.

With discount d and strength s, a seating with t tables for the c customers of each dish has a probability proportional
to s (s + d) ... (s + (T - 1) d) times the product of S(c, t) p^t over the dishes (Teh, 2006). T is the total table
count, p is the dish's parent probability, and the generalised Stirling number S is the weighted count of arrangements.

The first factor is the T-th moment of d x, with x drawn from Gamma(s / d). Given an auxiliary variable x from
Gamma(s / d + T), a restaurant's dishes are therefore independent and can be resampled in parallel tasks.
"""

from __future__ import annotations

import functools

import numpy as np
from numpy.random import Generator

# Largest per-dish customer count for which Stirling numbers are precomputed.
MAX_TABULATED_CUSTOMERS = 1_024


def sample_new_table_weights(
    tables: np.ndarray | int, discount: float, strength: float, rng: Generator
) -> np.ndarray:
    """Sample each restaurant's new-table weight, the auxiliary variable d x, given its table count."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample each dish's table count t in proportion to S(c, t) w^t, with w = new-table weight * parent probability."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-100)
    exact_indices = np.flatnonzero(
        (customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS)
    )
    exact_indices = exact_indices[np.argsort(customers[exact_indices], kind="stable")]
    counts, starts = np.unique(customers[exact_indices], return_index=True)
    for count, indices in zip(counts, np.split(exact_indices, starts[1:])):
        logits = log_stirling(discount)[count, 1 : count + 1] + np.log(
            weights[indices, None]
        ) * np.arange(1, count + 1)
        tables[indices] = 1 + (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    needs_approx = customers > MAX_TABULATED_CUSTOMERS
    tables[needs_approx] = _sample_table_counts_approx(
        customers[needs_approx], weights[needs_approx], discount, rng
    )
    return tables


@functools.lru_cache(maxsize=2)
def log_stirling(discount: float, size: int = MAX_TABULATED_CUSTOMERS) -> np.ndarray:
    """Tabulate ln S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - t d) S(c, t)."""
    log_s = np.full((size + 1, size + 1), -np.inf)
    log_s[1, 1] = 0
    for count in range(1, size):
        existing_table_term = log_s[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_s[count + 1, 1 : count + 2] = np.logaddexp(
            log_s[count, : count + 1], np.append(existing_table_term, -np.inf)
        )
    return log_s


def _sample_table_counts_approx(
    customers: np.ndarray, weights: np.ndarray, discount: float, rng: Generator
) -> np.ndarray:
    """Sample t for large customer counts, drawing t - 1 from a binomial with the saddle-point mean and variance.

    The number of tables other than the first customer's is Poisson, with table sizes exponentially tilted by 1 - gap.
    The gap is found by bisection so that the expected customer count over all tables matches `customers`.
    """
    low = np.full(len(customers), -60.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        log_gap = (low + high) / 2
        gap = np.exp(log_gap)
        expected_first = (1 - discount) * (1 - gap) / gap
        expected_others = weights * (1 - gap) * gap ** (discount - 1)
        exceeds_target = expected_first + expected_others > customers - 1
        low = np.where(exceeds_target, log_gap, low)
        high = np.where(exceeds_target, high, log_gap)
    mean = weights * -np.expm1(discount * log_gap) / discount
    explained_variance = expected_others**2 / (
        expected_first / gap + expected_others * (1 + expected_first)
    )
    trials = np.clip(np.ceil(mean**2 / explained_variance), 1, 2.0**50)
    return np.minimum(
        1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1)),
        customers,
    )
