"""The augmented Dickey-Fuller (ADF) unit root test (Said and Dickey, 1984)."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobtide.kernels.panel import Panel

RESULT_FIELDS = ("statistic", "p_value", "lags", "observations")
COLLINEARITY_TOLERANCE = 1e-10

# MacKinnon (1994) approximation for one series with a constant. The polynomials (lowest power first) map the
# test statistic to the normal quantile of the p-value, and the thresholds give the range where each is valid.
LEFT_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
RIGHT_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
LOWEST, CROSSOVER, HIGHEST = -18.83, -1.61, 2.74


def dickey_fuller(panel: Panel, lags: int | None) -> dict:
    """Run the ADF test on each series with `lags` lagged differences, or select the lag order by AIC if None.

    The results are null where a regression is singular or fits exactly.
    """
    results = [
        _run_adf_test(values, lags) or (None,) * len(RESULT_FIELDS)
        for values in panel.unpadded()
    ]
    return dict(zip(RESULT_FIELDS, zip(*results)))


def p_value(statistic: float) -> float:
    if not LOWEST <= statistic <= HIGHEST:
        return float(statistic > HIGHEST)
    polynomial = LEFT_POLYNOMIAL if statistic <= CROSSOVER else RIGHT_POLYNOMIAL
    quantile = sum(
        coefficient * statistic**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2


def _run_adf_test(values: np.ndarray, lags: int | None) -> tuple | None:
    lags = _choose_lags(values) if lags is None else lags
    if lags is None:
        return None
    design = _build_design_matrix(values, lags)
    # Make the lagged level the last regressor so its t-statistic can be read directly from the R factor.
    r_factor = _qr_r_factor(design[:, [0, *range(2, lags + 2), 1, -1]])
    if r_factor is None:
        return None
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(design) - lags - 2)
    statistic = r_factor[-2, -1] * np.sign(r_factor[-2, -2]) / residual_std
    return statistic, p_value(statistic), lags, len(design)


def _choose_lags(values: np.ndarray) -> int | None:
    """Select the lag order that minimises AIC.

    The candidate models are nested and use the same rows, so one QR factorisation gives the RSS of all of them.
    """
    design = _build_design_matrix(values, math.ceil(12 * (len(values) / 100) ** 0.25))
    r_factor = _qr_r_factor(design)
    if r_factor is None:
        return None
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    return int(np.argmin(len(design) * np.log(rss) + 2 * np.arange(len(rss))))


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build a matrix of a constant, the lagged level, `lags` lagged differences and the response (first difference)."""
    differences = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    lagged_level = values[lags:-1] - values[lags]
    return np.column_stack(
        [
            np.ones(len(lagged_level)),
            lagged_level,
            differences[:, 1:],
            differences[:, 0],
        ]
    )


def _qr_r_factor(design: np.ndarray) -> np.ndarray | None:
    """Return the R factor of the QR factorisation, or None if the columns are linearly dependent."""
    if len(design) < design.shape[1]:
        return None
    r_factor = np.linalg.qr(design, mode="r")
    is_independent = abs(r_factor.diagonal()) > COLLINEARITY_TOLERANCE * np.linalg.norm(
        r_factor, axis=0
    )
    return r_factor if is_independent.all() else None
