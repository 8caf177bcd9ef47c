"""The seasonal ARMA process (1 - ar B)(1 - sar B^12) w = (1 + ma B)(1 + sma B^12) e.

Each series is differenced into `w` upstream in Spark. Likelihoods and predictions are exact: they use the
fast Kalman filter for stationary processes (Morf, Sidhu and Kailath, 1974), which runs in time linear in
the series length.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from jobtide.kernels.panel import Panel
from jobtide.kernels.search import SearchLimits, minimise

SEASONAL_PERIOD = 12
MAX_MODEL_LAG = SEASONAL_PERIOD + 1
COEFFICIENT_NAMES = ("ar", "ma", "sar", "sma")
INITIAL_COEFFICIENTS = np.array([0.1, -0.7, 0.0, -0.8])


def fit(panel: Panel, limits: SearchLimits = SearchLimits()) -> dict:
    """Return the four maximum-likelihood coefficients of each series, with the log-likelihood and noise variance."""

    def negative_loglik(series_indices: np.ndarray, points: np.ndarray) -> np.ndarray:
        return -likelihood(panel.take(series_indices), *points.T)[0]

    initial_points = np.broadcast_to(
        INITIAL_COEFFICIENTS, (len(panel.lengths), 1, len(COEFFICIENT_NAMES))
    )
    best_params, converged = minimise(
        negative_loglik, initial_points, -limits.bound, limits.bound, limits
    )
    loglik, sigma2 = likelihood(panel, *best_params.T)
    return {
        **dict(zip(COEFFICIENT_NAMES, best_params.T)),
        "sigma2": sigma2,
        "loglik": loglik,
        "converged": converged,
    }


def fit_submodels(panel: Panel, limits: SearchLimits = SearchLimits()) -> dict:
    """Fit one model for each subset of the four terms.

    Each model is warm-started from its best nested submodel, so adding a term never lowers the likelihood.
    """
    n_series = len(panel.lengths)
    terms = range(len(COEFFICIENT_NAMES))
    fits = {(): np.zeros((n_series, len(terms)))}
    converged = np.ones(n_series, bool)
    for n_terms in range(1, len(terms) + 1):
        subset_fits, subsets_converged = _fit_subsets(
            panel, list(combinations(terms, n_terms)), fits, limits
        )
        fits = fits | subset_fits
        converged = converged & subsets_converged
    models = [[] for _ in range(n_series)]
    for subset, best_params in fits.items():
        orders = [int(term in subset) for term in terms]
        for series_models, params, loglik in zip(
            models, best_params, likelihood(panel, *best_params.T)[0]
        ):
            series_models.append(
                {
                    "orders": orders,
                    **dict(zip(COEFFICIENT_NAMES, params)),
                    "loglik": loglik,
                }
            )
    return {"models": models, "converged": converged}


def likelihood(
    panel: Panel, *coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concentrated Gaussian log-likelihood and the maximum-likelihood noise variance."""
    sum_squares, log_determinant = np.zeros((2, len(panel.lengths)))
    for month, (_, error, variance, _) in enumerate(
        _kalman_filter(panel, len(panel.values), *coefficients)
    ):
        sum_squares += error * error / variance
        log_determinant += np.where(month < panel.lengths, np.log(variance), 0)
    sigma2 = sum_squares / panel.lengths
    return (
        -(panel.lengths * (np.log(2 * np.pi * sigma2) + 1) + log_determinant) / 2,
        sigma2,
    )


def residuals(panel: Panel, *coefficients: np.ndarray) -> dict:
    """Return the standardised one-step-ahead prediction errors."""
    sigma2 = likelihood(panel, *coefficients)[1]
    steps = _kalman_filter(panel, len(panel.values), *coefficients)
    standardised = np.array(
        [error / np.sqrt(variance * sigma2) for _, error, variance, _ in steps]
    )
    return {"residuals": Panel(standardised, panel.lengths).unpadded()}


def predict(
    panel: Panel, recent: np.ndarray, horizons: np.ndarray, *coefficients: np.ndarray
) -> dict:
    """Return the forecast mean and standard error of each undifferenced series.

    `recent` holds each series' last 13 undifferenced values, which are used to invert the differencing.
    """
    horizons = horizons.astype(int)
    max_horizon = horizons.max()
    series_indices = np.arange(len(horizons))
    steps = _kalman_filter(panel, len(panel.values) + max_horizon, *coefficients)
    history = [
        (prediction, variance, gain.T / variance[:, None])
        for prediction, _, variance, gain in steps
    ]
    forecast_months = panel.lengths + np.arange(max_horizon)[:, None]
    prediction, variance, gain = (
        np.array(output)[forecast_months, series_indices] for output in zip(*history)
    )

    # Impulse response: response[t, s] is the effect of the innovation in forecast month s on month t.
    ar, _, sar, _ = coefficients
    response = np.zeros((max_horizon + MAX_MODEL_LAG, max_horizon, len(series_indices)))
    for month in range(max_horizon):
        _propagate_ar_terms(response, month, ar, sar)
        response[month + 1 : month + 1 + MAX_MODEL_LAG, month] += gain[month].T
        response[month, month] = 1
    response = _undifference(
        response[:max_horizon], np.zeros((MAX_MODEL_LAG, *response.shape[1:]))
    )
    forecast_variance = sum(
        response[:, month] ** 2 * variance[month] for month in range(max_horizon)
    )
    return {
        "mean": Panel(
            _undifference(prediction, np.stack(recent, axis=1)), horizons
        ).unpadded(),
        "std_error": Panel(
            np.sqrt(forecast_variance * likelihood(panel, *coefficients)[1]), horizons
        ).unpadded(),
    }


def _fit_subsets(
    panel: Panel,
    subsets: list[tuple[int, ...]],
    submodel_fits: dict,
    limits: SearchLimits,
) -> tuple[dict, np.ndarray]:
    """Fit models with the same number of terms in one batch, and flag the series for which all of them converged."""
    n_series = len(panel.lengths)
    n_terms = len(subsets[0])
    free_terms = np.repeat(subsets, n_series, axis=0)

    def expand_coefficients(problem_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        coefficients = np.zeros((len(points), len(COEFFICIENT_NAMES)))
        np.put_along_axis(coefficients, free_terms[problem_ids], points, axis=1)
        return coefficients

    def negative_loglik(problem_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        return -likelihood(
            panel.take(problem_ids % n_series),
            *expand_coefficients(problem_ids, points).T
        )[0]

    def build_initial_points(subset: tuple[int, ...]) -> np.ndarray:
        nested_fits = [
            submodel_fits[terms] for terms in combinations(subset, n_terms - 1)
        ]
        return np.stack(
            [*nested_fits, np.tile(INITIAL_COEFFICIENTS, (n_series, 1))], axis=1
        )[:, :, subset]

    initial_points = np.concatenate(
        [build_initial_points(subset) for subset in subsets]
    )
    best_params, converged = minimise(
        negative_loglik, initial_points, -limits.bound, limits.bound, limits
    )
    fits = dict(
        zip(
            subsets,
            np.split(
                expand_coefficients(np.arange(len(best_params)), best_params),
                len(subsets),
            ),
        )
    )
    return fits, converged.reshape(len(subsets), n_series).all(axis=0)


def _kalman_filter(
    panel: Panel, n_months: int, *coefficients: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each month's prediction, prediction error, error variance (for unit noise variance) and filter gain.

    The error is zero past the end of a series, so later predictions are out-of-sample forecasts.
    """
    ar, ma, sar, sma = (
        np.ascontiguousarray(values, dtype=float) for values in coefficients
    )
    covariance = _autocovariances(ar, ma, sar, sma)
    variance = covariance[0]
    gain = covariance[1:].copy()
    gain[1:] -= ar * covariance[1:-1]
    gain[SEASONAL_PERIOD] -= sar * covariance[1]
    state, cov_update_factor = np.zeros((2, n_months + MAX_MODEL_LAG, len(ar)))
    cov_update_factor[:MAX_MODEL_LAG] = gain
    for month in range(n_months):
        observed = panel.values[month] if month < len(panel.values) else 0
        error = np.where(month < panel.lengths, observed - state[month], 0)
        yield state[month], error, variance, gain
        next_months = slice(month + 1, month + 1 + MAX_MODEL_LAG)
        reflection = cov_update_factor[month] / variance
        _propagate_ar_terms(state, month, ar, sar)
        _propagate_ar_terms(cov_update_factor, month, ar, sar)
        state[next_months] += gain * (error / variance)
        next_gain = gain - reflection * cov_update_factor[next_months]
        cov_update_factor[next_months] -= reflection * gain
        variance = variance - reflection * cov_update_factor[month]
        gain = next_gain


def _propagate_ar_terms(
    values: np.ndarray, month: int, ar: np.ndarray, sar: np.ndarray
) -> None:
    """Add the autoregressive contribution of `month` to later months, in place."""
    ar_term = ar * values[month]
    values[month + 1] += ar_term
    values[month + SEASONAL_PERIOD] += sar * values[month]
    values[month + MAX_MODEL_LAG] -= sar * ar_term


def _autocovariances(
    ar: np.ndarray, ma: np.ndarray, sar: np.ndarray, sma: np.ndarray
) -> np.ndarray:
    """Compute autocovariances at lags 0 to 13 for unit noise variance by applying both MA filters to the AR part."""
    powers = np.cumprod([np.ones_like(ar), *[ar] * SEASONAL_PERIOD], axis=0)
    ar_autocov = list(
        (powers + sar * powers[::-1])
        / ((1 - ar * ar) * (1 - sar * sar) * (1 - sar * powers[-1]))
    )
    for _ in range(MAX_MODEL_LAG + 1):
        ar_autocov.append(
            ar * ar_autocov[-1]
            + sar * (ar_autocov[-SEASONAL_PERIOD] - ar * ar_autocov[-MAX_MODEL_LAG])
        )
    covariance = np.array(ar_autocov)
    for ma_coef, ma_lag in ((ma, 1), (sma, SEASONAL_PERIOD)):
        lag = np.arange(len(covariance) - ma_lag)
        cross_terms = covariance[abs(lag - ma_lag)] + covariance[lag + ma_lag]
        covariance = (1 + ma_coef * ma_coef) * covariance[lag] + ma_coef * cross_terms
    return covariance


def _undifference(differences: np.ndarray, recent: np.ndarray) -> np.ndarray:
    levels = np.concatenate([recent - recent[0], differences])
    for month in range(MAX_MODEL_LAG, len(levels)):
        levels[month] += (
            levels[month - 1]
            + levels[month - SEASONAL_PERIOD]
            - levels[month - MAX_MODEL_LAG]
        )
    return levels[MAX_MODEL_LAG:] + recent[0]
