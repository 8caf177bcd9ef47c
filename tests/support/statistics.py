"""Reference implementations of the statistics using dense matrices and plain loops, independent of the library."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from tests.support.frames import read_table_rows

COEFFICIENTS = ("ar", "ma", "sar", "sma")
Z_95 = 1.959964


def add_months(day: date, months: int) -> date:
    index = day.year * 12 + day.month - 1 + months
    return day.replace(year=index // 12, month=index % 12 + 1)


class Series(NamedTuple):
    dates: list[date]
    y: np.ndarray

    @property
    def is_regular(self) -> bool:
        return all(
            day.replace(day=1) == self.month(i) for i, day in enumerate(self.dates)
        )

    @property
    def status(self) -> str:
        if not self.is_regular:
            return "irregular"
        return (
            "short"
            if len(self.y) < 40
            else "ok" if seasonal_and_first_difference(self.y).any() else "flat"
        )

    def month(self, position: int) -> date:
        return add_months(self.dates[0].replace(day=1), position)


def load_segments(data_dir: str) -> dict[int, Series]:
    points_by_segment = defaultdict(list)
    for row in read_table_rows(data_dir, "segment_months"):
        point = (row["data_movimentacao"], row["saldo"])
        points_by_segment[row["segment_id"]] += [] if None in point else [point]
    return {
        segment_id: Series(
            [day for day, _ in sorted(points)],
            np.array([value for _, value in sorted(points)], float),
        )
        for segment_id, points in points_by_segment.items()
    }


def build_monthly_series(changes) -> dict[object, Series]:
    """Sum (key, date, change) tuples by key and month, zero-filling each series over the month range of all keys."""
    sums = defaultdict(Counter)
    for key, day, change in changes:
        sums[key][day.replace(day=1)] += change
    months = sorted({month for series in sums.values() for month in series})
    span = (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month
    calendar = [add_months(months[0], i) for i in range(span + 1)]
    return {
        key: Series(calendar, np.array([series[month] for month in calendar], float))
        for key, series in sums.items()
    }


def autocorrelations(y, max_lag: int) -> list[float]:
    centred = y - y[0] - np.mean(y - y[0])
    return [
        float(centred[lag:] @ centred[: len(y) - lag] / (centred @ centred))
        for lag in range(max_lag + 1)
    ]


def toeplitz(values, size: int) -> np.ndarray:
    return np.asarray(values)[abs(np.subtract.outer(np.arange(size), np.arange(size)))]


def reference_correlograms(y) -> dict[str, list[tuple]]:
    """Return (lag, sample size, coefficient, 95% confidence band) for each point of the three correlograms."""
    correlograms = {"autocorrelation": [], "acf": [], "pacf": []}
    tail = y[13:]
    n, m = len(y), len(tail)
    if len(set(y)) > 1:
        correlograms["autocorrelation"] = [
            (k, n, r, Z_95 / n**0.5)
            for k, r in enumerate(autocorrelations(y, n - 1))
            if k
        ]
    if len(set(tail)) > 1:
        r = autocorrelations(tail, min(40, m - 1))
        correlograms["acf"], correlograms["pacf"] = [(0, m, 1.0, 0.0)], [
            (0, m, 1.0, 0.0)
        ]
        for k in range(1, len(r)):
            correlograms["acf"].append(
                (k, m, r[k], Z_95 * math.sqrt((1 + 2 * sum(x * x for x in r[1:k])) / m))
            )
            if 2 * k < m:
                correlograms["pacf"].append(
                    (
                        k,
                        m,
                        float(np.linalg.solve(toeplitz(r, k), r[1 : k + 1])[-1]),
                        Z_95 / m**0.5,
                    )
                )
    return correlograms


def fit_adf_regression(y, lags: int, start: int) -> tuple[float, float] | None:
    """Fit the ADF regression from index `start`. Return the lagged level's t-statistic and the AIC, or None if degenerate."""
    y = y - y[0]
    design = np.array(
        [
            [1, y[t - 1], *(y[t - j] - y[t - j - 1] for j in range(1, lags + 1))]
            for t in range(start, len(y))
        ]
    )
    target = np.diff(y)[start - 1 :]
    num_obs, num_params = design.shape
    if np.linalg.matrix_rank(np.column_stack([design, target])) <= num_params:
        return None
    pseudoinverse = np.linalg.pinv(design)
    sse = np.sum((target - design @ pseudoinverse @ target) ** 2)
    t_statistic = (
        pseudoinverse[1]
        @ target
        / math.sqrt(sse / (num_obs - num_params) * pseudoinverse[1] @ pseudoinverse[1])
    )
    return float(t_statistic), num_obs * math.log(sse / num_obs) + 2 * num_params


def augmented_dickey_fuller(series: Series) -> tuple:
    """Run the ADF test and return (status, n, statistic, p-value, lags, observations, is_stationary)."""
    y, n = series.y, len(series.y)
    if series.status in ("irregular", "short"):
        return series.status, n, *[None] * 5
    max_lag = math.ceil(12 * (n / 100) ** 0.25)
    fits = [fit_adf_regression(y, lags, max_lag + 1) for lags in range(max_lag + 1)]
    if None in fits:
        return "flat", n, *[None] * 5
    lags = min(range(max_lag + 1), key=lambda num_lags: fits[num_lags][1])
    statistic = fit_adf_regression(y, lags, lags + 1)[0]
    quantile = np.polyval(
        (
            [0.038269, 1.4412, 2.1659]
            if statistic <= -1.61
            else [-0.010368, -0.12745, 0.93202, 1.7339]
        ),
        statistic,
    )
    p_value = (
        0.0
        if statistic < -18.83
        else 1.0 if statistic > 2.74 else NormalDist().cdf(quantile)
    )
    return "ok", n, statistic, p_value, lags, n - 1 - lags, p_value <= 0.05


def seasonal_and_first_difference(y) -> np.ndarray:
    return np.diff(y[12:] - y[:-12], axis=0)


def get_coefficients(row) -> np.ndarray:
    return np.array([row[name] for name in COEFFICIENTS])


def covariance_matrix(coefficients, size: int) -> np.ndarray:
    """Compute the covariance of `size` differenced values from the stationary state covariance, with unit noise variance."""
    ar, ma, sar, sma = coefficients
    transition = np.eye(14, k=1)
    transition[[0, 11, 12], 0] = ar, sar, -ar * sar
    ma_polynomial = np.convolve([1, ma], [1, *[0] * 11, sma])
    state_cov = np.outer(ma_polynomial, ma_polynomial)
    transition_power = transition
    for _ in range(30):
        state_cov = state_cov + transition_power @ state_cov @ transition_power.T
        transition_power = transition_power @ transition_power
    lagged_cov, autocovariances = state_cov[:, 0], []
    for _ in range(size):
        autocovariances.append(lagged_cov[0])
        lagged_cov = transition @ lagged_cov
    return toeplitz(autocovariances, size)


def standardized_residuals(y, coefficients) -> tuple[np.ndarray, float]:
    """Return the one-step errors, standardized assuming unit noise variance, and the covariance log-determinant."""
    cholesky_factor = np.linalg.cholesky(covariance_matrix(coefficients, len(y) - 13))
    return (
        np.linalg.solve(cholesky_factor, seasonal_and_first_difference(y)),
        2 * np.log(cholesky_factor.diagonal()).sum(),
    )


def likelihood(y, coefficients) -> tuple[float, float]:
    residuals, log_determinant = standardized_residuals(y, coefficients)
    variance = np.mean(residuals**2)
    return (
        -(len(residuals) * (math.log(2 * math.pi * variance) + 1) + log_determinant)
        / 2,
        variance,
    )


def assert_local_maximum(y, coefficients, free=range(4)) -> None:
    assert max(abs(coefficients)) < 1
    fitted_log_likelihood = likelihood(y, coefficients)[0]
    for perturbed in (
        coefficients + step * np.eye(4)[term] for term in free for step in (-0.01, 0.01)
    ):
        assert (
            max(abs(perturbed)) >= 1
            or likelihood(y, perturbed)[0] < fitted_log_likelihood + 0.01
        )


def conditional_forecast(
    y, coefficients, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forecast mean and standard deviation by conditioning the joint normal distribution."""
    n, m = len(y), len(y) - 13
    joint_cov = covariance_matrix(coefficients, m + horizon)
    weights = np.linalg.solve(joint_cov[:m, :m], joint_cov[:m, m:]).T
    diff_matrix = seasonal_and_first_difference(np.eye(n + horizon))[m:]
    inverse_diff = np.linalg.inv(diff_matrix[:, n:])
    forecast_cov = (
        inverse_diff
        @ (joint_cov[m:, m:] - weights @ joint_cov[:m, m:])
        @ inverse_diff.T
    )
    mean = y[0] + inverse_diff @ (
        weights @ seasonal_and_first_difference(y) - diff_matrix[:, :n] @ (y - y[0])
    )
    return mean, np.sqrt(
        forecast_cov.diagonal()
        * np.mean(standardized_residuals(y, coefficients)[0] ** 2)
    )


def holt_winters_forecast(
    y, alpha: float, beta: float, gamma: float, horizon: int = 0
) -> tuple[float, list[float]]:
    """Return the sum of squared errors and the forecast from additive Holt-Winters smoothing."""
    y = y.tolist()
    level = sum(y[:12]) / 12
    trend, season, sse = (
        (sum(y[12:24]) / 12 - level) / 12,
        [value - level for value in y[:12]],
        0.0,
    )
    for t in range(12, len(y)):
        error = y[t] - (level + trend + season[t % 12])
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        season[t % 12] += gamma * error
        sse += error**2
    return sse, [
        level + step * trend + season[(len(y) + step - 1) % 12]
        for step in range(1, horizon + 1)
    ]
