"""Sample autocorrelations, centred on the full-series mean and normalised by the total sum of squares."""

import numpy as np

from jobtide.kernels.panel import Panel

SCHEMA = "coefficients array<double>, variance_factors array<double>"


def autocorrelations(panel: Panel, max_lags: np.ndarray) -> dict:
    """Return each series' ACF from lag 0 and the variance factors from Bartlett's formula (1946)."""
    acf = _autocorrelations(panel, max_lags)
    prior_sum_squares = np.cumsum(acf * acf, axis=0) - acf * acf
    return {
        "coefficients": Panel(acf, max_lags + 1).unpadded(),
        "variance_factors": Panel(2 * prior_sum_squares - 1, max_lags + 1).unpadded(),
    }


def partial_autocorrelations(panel: Panel, max_lags: np.ndarray) -> dict:
    """Return each series' PACF from lag 0, solving the Yule-Walker equations with Durbin's recursion (1960)."""
    acf = _autocorrelations(panel, max_lags)
    pacf = [acf[0]]
    ar_coefs = acf[:0]
    variance = acf[0]
    for lag in range(1, len(acf)):
        reflection = (acf[lag] - sum(ar_coefs * acf[lag - 1 : 0 : -1])) / variance
        ar_coefs = np.vstack([ar_coefs - reflection * ar_coefs[::-1], reflection])
        variance = variance * (1 - reflection * reflection)
        pacf.append(reflection)
    return {"coefficients": Panel(np.array(pacf), max_lags + 1).unpadded()}


def _autocorrelations(panel: Panel, max_lags: np.ndarray) -> np.ndarray:
    acfs = []
    for values, max_lag in zip(panel.unpadded(), max_lags):
        # Subtract the first value to keep the mean precise when the level is far larger than the variation.
        centred = values - values[0]
        centred -= centred.mean()
        lagged_products = np.correlate(
            np.concatenate([centred, np.zeros(int(max_lag))]), centred
        )
        acfs.append(lagged_products / lagged_products[0])
    return Panel.of(acfs).values
