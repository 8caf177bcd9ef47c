"""Modelling steps shared by forecasting and evaluation. Each adds columns to a `SeriesSet`.

The model is SARIMA(1,1,1)(1,1,1,12) without a constant (Box and Jenkins, 1970), fitted by exact maximum
likelihood. Spark assembles, validates, slices and differences the series; the kernels run only the likelihood
optimisation and the filter.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.arrays import difference, take_last, total
from jobtide.functions.common import ColumnOrName
from jobtide.kernels import arma, smoothing
from jobtide.kernels.arma import COEFFICIENT_NAMES, MAX_MODEL_LAG, SEASONAL_PERIOD
from jobtide.kernels.panel import Kernel
from jobtide.operators.series_set import SeriesSet

MIN_MONTHS = 40
ORDERS = ("p", "q", "seasonal_p", "seasonal_q")

_COEFFICIENT_FIELDS = ", ".join(f"{name} double" for name in COEFFICIENT_NAMES)


def flag_unfittable_series(series: SeriesSet) -> SeriesSet:
    """Flag series that are too 'short' to fit or are 'flat' (all zeros after differencing)."""
    is_flat = F.forall(_changes("values"), lambda diff: diff == 0)
    return series.at_least(MIN_MONTHS).flag("flat", is_flat)


def with_fitted_model(series: SeriesSet) -> SeriesSet:
    """Add the fitted coefficients, `sigma2` and `loglik`. They are null unless the status is 'ok'."""
    schema = f"{_COEFFICIENT_FIELDS}, sigma2 double, loglik double"
    fitted = _fit_valid_series(series, "model", arma.fit, schema, _changes("values"))
    fields = (
        SeriesSet.if_ok(F.col(f"model.{name}")).alias(name)
        for name in (*COEFFICIENT_NAMES, "sigma2", "loglik")
    )
    return replace(series, frame=fitted.frame.select(*series.frame.columns, *fields))


def with_candidate_models(series: SeriesSet) -> SeriesSet:
    """Add `ranked`: the 16 fitted models whose four orders are 0 or 1, sorted by AIC and then by those orders."""

    def with_aic(fit: Column) -> Column:
        return F.struct(
            (2 * (1 + total(fit["orders"]) - fit["loglik"])).alias("aic"),
            fit.alias("fit"),
        )

    schema = (
        f"models array<struct<orders array<int>, {_COEFFICIENT_FIELDS}, loglik double>>"
    )
    fitted = _fit_valid_series(
        series, "ranked", arma.fit_submodels, schema, _changes("values")
    )
    return fitted.with_columns(
        ranked=F.sort_array(F.transform("ranked.models", with_aic))
    )


def candidate_columns(candidate: Column) -> dict[str, Column]:
    """Extract the orders, coefficients, `loglik` and `aic` from one element of `ranked`."""
    fit = candidate["fit"]
    orders = {name: F.get(fit["orders"], i) for i, name in enumerate(ORDERS)}
    return (
        orders
        | {name: fit[name] for name in (*COEFFICIENT_NAMES, "loglik")}
        | {"aic": candidate["aic"]}
    )


def with_residuals(fitted: SeriesSet) -> SeriesSet:
    """Add `residuals`: the standardised one-step-ahead errors of the differenced series."""
    inputs = _changes("values"), *COEFFICIENT_NAMES
    filtered = fitted.with_kernel(
        "residuals", arma.residuals, "residuals array<double>", *inputs
    )
    return filtered.with_columns(residuals=F.col("residuals.residuals"))


def with_prediction(
    fitted: SeriesSet, start: Column, stop: Column, name: str = "predicted"
) -> SeriesSet:
    """Add the predicted `mean` and `std_error` for positions up to `stop`, using only values before `start`.

    The prediction is dynamic: it builds on earlier predictions, never on later actual values. The output arrays
    begin at `start`, or at the end of the series if that comes first.
    """
    history = F.slice("values", 1, F.greatest(start, F.lit(0)))
    differenced = SeriesSet.if_ok(
        F.when(F.size(history) > MAX_MODEL_LAG, _changes(history))
    )
    inputs = (
        differenced,
        take_last(history, MAX_MODEL_LAG),
        stop - F.size(history),
        *COEFFICIENT_NAMES,
    )
    return fitted.with_kernel(
        name, arma.predict, "mean array<double>, std_error array<double>", *inputs
    )


def with_exponential_smoothing(series: SeriesSet, horizon: int) -> SeriesSet:
    """Add `predicted`: the fitted smoothing parameters, their `sse` and the forecast `mean` for `horizon` months."""
    schema = "alpha double, beta double, gamma double, sse double, mean array<double>"
    return _fit_valid_series(
        series,
        "predicted",
        partial(smoothing.fit_and_predict, horizon=horizon),
        schema,
        F.col("values"),
    )


def prediction_at_position(start: Column, name: str = "predicted") -> Column:
    """Return the prediction for a timeline row's `pos`, or null before `start` and after the last prediction."""
    return F.when(
        F.col("pos") >= start,
        F.get(f"{name}.mean", F.col("pos") - F.least(start, F.col("n"))),
    )


def _fit_valid_series(
    series: SeriesSet, name: str, kernel: Kernel, schema: str, values: Column
) -> SeriesSet:
    """Fit the series with status 'ok', and flag those that reach the iteration limit as 'unconverged'."""
    kernel_with_limits = partial(kernel, limits=series.limits)
    fitted = series.with_kernel(
        name,
        kernel_with_limits,
        f"{schema}, converged boolean",
        SeriesSet.if_ok(values),
    )
    return fitted.flag("unconverged", ~F.col(f"{name}.converged"))


def _changes(values: ColumnOrName) -> Column:
    return difference(values, 1, SEASONAL_PERIOD)
