"""Platt scaling: fit a per-detector mapping from confidence to the probability that a detection is correct.

All models are fitted together, from histograms instead of rows. Each pass buckets the detections into a few
thousand bins by their current log-odds and computes the exact loss. The logistic loss is convex, so replacing
each detection with its bin's mean can only lower it: the minimum loss on the histogram is a lower bound on the
minimum loss on the rows. Fitting stops when the exact loss is within a tolerance of that bound, usually in two passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxframe.scale.joins import broadcast_if_small
from boxframe.session import checkpoint

_MAX_LOG_ODDS = 32
_BINS_PER_LOG_ODDS = 32
_MAX_PASSES = 50
_NEWTON_STEPS = 200
_SCHEMA = "model string, n_detections bigint, n_hits bigint, intercept double, slope double, log_loss double, settled boolean"


def calibrate_confidence(hits: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Fit `1 / (1 + exp(-(intercept + slope * confidence)))` to `is_hit` for each model with both hits and misses.

    `log_loss` is the exact mean loss of the returned coefficients, and is within `tolerance` of the minimum.
    """
    outcome_counts = checkpoint(hits.groupBy("model", "is_hit", "confidence").count())
    # The initial coefficients only need to spread confidences in [0, 1] across all bins.
    with_coefficients = outcome_counts.selectExpr(
        "*", f"{-_MAX_LOG_ODDS}D AS intercept", f"{2 * _MAX_LOG_ODDS}D AS slope"
    )

    def refit(bins: pd.DataFrame) -> pd.DataFrame:
        return _refit(bins, tolerance)

    for _ in range(_MAX_PASSES):
        fits = broadcast_if_small(
            _build_histogram(with_coefficients)
            .groupBy("model")
            .applyInPandas(refit, _SCHEMA)
        )
        if fits.where("NOT settled").isEmpty():
            return fits.drop("settled")
        with_coefficients = outcome_counts.join(
            fits.select("model", "intercept", "slope"), "model"
        )
    raise ArithmeticError(f"The calibration did not settle in {_MAX_PASSES} passes")


def _build_histogram(outcome_counts: DataFrame) -> DataFrame:
    log_odds = "(intercept + slope * confidence)"
    loss = f"greatest(if(is_hit, -1, 1) * {log_odds}, 0) + log1p(exp(-abs({log_odds})))"
    clipped = f"least(greatest({log_odds}, {-_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
    binned = outcome_counts.withColumn(
        "bin", expr(f"floor({clipped} * {_BINS_PER_LOG_ODDS})")
    )
    return binned.groupBy("model", "intercept", "slope", "is_hit", "bin").agg(
        expr("sum(count) AS n"),
        expr("sum(count * confidence) / sum(count) AS confidence"),
        expr(f"sum(count * ({loss})) AS loss"),
    )


def _refit(bins: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """Keep the coefficients if their loss is within `tolerance` of the lower bound, otherwise use the histogram fit."""
    n_detections = bins.n.sum()
    n_hits = bins.n[bins.is_hit].sum()
    if n_hits in (0, n_detections):
        return pd.DataFrame()
    confidence = bins.confidence.to_numpy()
    is_hit = bins.is_hit.to_numpy()
    weights = bins.n.to_numpy() / n_detections
    intercept, slope, lower_bound = _fit_logistic(
        confidence, is_hit, weights, tolerance / 100
    )
    fit = bins.loc[:0, ["model", "intercept", "slope"]].assign(
        n_detections=n_detections, n_hits=n_hits
    )
    exact_loss = bins.loss.sum() / n_detections
    if exact_loss - lower_bound <= tolerance:
        return fit.assign(log_loss=exact_loss, settled=True)
    return fit.assign(
        intercept=intercept, slope=slope, log_loss=lower_bound, settled=False
    )


def _fit_logistic(
    x: np.ndarray, is_hit: np.ndarray, weights: np.ndarray, target_loss: float
) -> tuple[float, float, float]:
    """Return (intercept, slope, loss) by Newton's method. Stops at `target_loss`, as separable data has no optimum."""
    # Floating-point rounding can make equal confidences differ slightly; avoid fitting to that noise.
    centre = weights @ x
    scale = np.ptp(x) if np.ptp(x) > 1e-14 else np.inf
    signed_features = np.where(is_hit, 1.0, -1.0)[:, None] * np.column_stack(
        [np.ones_like(x), (x - centre) / scale]
    )

    def compute_loss(coefficients: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -signed_features @ coefficients)

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        loss = compute_loss(params)
        error_probs = np.exp(-np.logaddexp(0, signed_features @ params))
        hessian = (
            signed_features.T
            * (weights * error_probs * (1 - error_probs))
            @ signed_features
        )
        step = np.linalg.lstsq(hessian, signed_features.T @ (weights * error_probs))[0]
        candidates = (params + step / 2**halvings for halvings in range(30))
        next_params = next(
            (candidate for candidate in candidates if compute_loss(candidate) < loss),
            None,
        )
        if next_params is None or loss <= target_loss:
            break
        params = next_params
    slope = params[1] / scale
    return params[0] - slope * centre, slope, compute_loss(params)
