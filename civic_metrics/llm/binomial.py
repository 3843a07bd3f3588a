"""Exact binomial confidence bounds."""

from __future__ import annotations

import numpy as np

BISECTION_STEPS = 50


def clopper_pearson_upper_bound(
    failures: int, trials: int, significance: float
) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which P(X <= `failures`) equals `significance`."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(significance) else (low, rate)
    return high
