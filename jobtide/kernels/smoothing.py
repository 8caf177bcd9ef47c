"""Additive Holt-Winters exponential smoothing (Winters, 1960), in error-correction form."""

from itertools import product

import numpy as np

from jobtide.kernels.arma import SEASONAL_PERIOD
from jobtide.kernels.panel import Panel
from jobtide.kernels.search import SearchLimits, minimise

SMOOTHING_PARAMETERS = ("alpha", "beta", "gamma")
START_GRID = np.array(
    list(product((0.1, 0.3, 0.5, 0.7, 0.9), repeat=len(SMOOTHING_PARAMETERS)))
)
NEGLIGIBLE_ERROR = 1e-12


def fit_and_predict(
    panel: Panel, horizon: int, limits: SearchLimits = SearchLimits()
) -> dict:
    """Fit the smoothing parameters by minimising one-step SSE from the best grid point, then forecast."""
    offset = panel.values[0]
    panel = Panel(panel.values - offset, panel.lengths)

    def cost_fn(series_indices: np.ndarray, params: np.ndarray) -> np.ndarray:
        sse = _run_holt_winters(
            panel.take(series_indices), *np.ascontiguousarray(params.T)
        )[0]
        return panel.lengths[series_indices] * np.log(sse + NEGLIGIBLE_ERROR)

    n_series = len(panel.lengths)
    best_params, converged = minimise(
        cost_fn,
        np.broadcast_to(START_GRID, (n_series, *START_GRID.shape)),
        0.0,
        1.0,
        limits,
    )
    sse, level, trend, seasonal = _run_holt_winters(panel, *best_params.T)
    steps_ahead = np.arange(1, horizon + 1)[:, None]
    mean = (
        level
        + steps_ahead * trend
        + seasonal[
            (panel.lengths + steps_ahead - 1) % SEASONAL_PERIOD, np.arange(n_series)
        ]
    )
    return {
        **dict(zip(SMOOTHING_PARAMETERS, best_params.T)),
        "sse": sse,
        "mean": list((offset + mean).T),
        "converged": converged,
    }


def _run_holt_winters(
    panel: Panel, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the SSE and the final level, trend and seasonal components, initialised from the first two years."""
    level = sum(panel.values[:SEASONAL_PERIOD]) / SEASONAL_PERIOD
    trend = (
        sum(panel.values[SEASONAL_PERIOD : 2 * SEASONAL_PERIOD]) / SEASONAL_PERIOD
        - level
    ) / SEASONAL_PERIOD
    seasonal = panel.values[:SEASONAL_PERIOD] - level
    sse = np.zeros_like(level)
    for month in range(SEASONAL_PERIOD, len(panel.values)):
        is_observed = month < panel.lengths
        level += trend * is_observed
        error = (
            panel.values[month] - level - seasonal[month % SEASONAL_PERIOD]
        ) * is_observed
        correction = alpha * error
        level += correction
        trend += beta * correction
        seasonal[month % SEASONAL_PERIOD] += gamma * error
        sse += error * error
    return sse, level, trend, seasonal
