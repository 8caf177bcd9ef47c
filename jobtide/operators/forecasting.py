"""Seasonal forecasts for many monthly series at once."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.arrays import take_last, total
from jobtide.kernels import smoothing
from jobtide.kernels.arma import COEFFICIENT_NAMES, SEASONAL_PERIOD
from jobtide.operators.columns import null_safe_join
from jobtide.operators.models import (
    MIN_MONTHS,
    ORDERS,
    candidate_columns,
    flag_unfittable_series,
    prediction_at_position,
    with_candidate_models,
    with_fitted_model,
    with_prediction,
    with_exponential_smoothing,
)
from jobtide.operators.series import SeriesSpec
from jobtide.operators.series_set import AnalysisResult, SeriesSet

# Forecasts start three months before the series ends, so that they overlap the actual values on a chart.
HORIZON, OVERLAP = 35, 3


def fit_models(series: SeriesSet) -> DataFrame:
    """Return one row per series with its fitted parameters, or a `status` explaining why it was not fitted."""
    fitted = with_fitted_model(flag_unfittable_series(series))
    return fitted.frame.select(
        *series.spec.keys, "status", "n", *COEFFICIENT_NAMES, "sigma2", "loglik"
    )


def forecast(
    series: SeriesSet, horizon: int = HORIZON, overlap: int = OVERLAP
) -> AnalysisResult:
    """Predict the last `overlap` months of each series and the `horizon` months after it."""
    series = with_fitted_model(flag_unfittable_series(series)).snapshot()
    rows = _build_forecast_timeline(
        series.usable(), horizon, overlap, start=F.col("n") - overlap
    )
    return series.analysis(
        rows.select(*series.spec.indexed_columns, "previsao", *COEFFICIENT_NAMES)
    )


def forecast_with_history(
    series: SeriesSet,
    horizon: int = HORIZON,
    overlap: int = OVERLAP,
    backtest_at: range | None = None,
) -> DataFrame:
    """Return the full history of each series with its forecast for the next `horizon` months, for charting.

    The forecast and the optional `backtest` column share one fit. A series that cannot be modelled keeps
    its rows, with null predictions.
    """
    fitted = with_fitted_model(flag_unfittable_series(series))
    backtest_columns = []
    if backtest_at:
        start = F.lit(backtest_at.start)
        fitted = with_prediction(fitted, start, F.lit(backtest_at.stop), "backtested")
        backtest_columns = [
            prediction_at_position(start, "backtested").alias("backtest")
        ]
    rows = _build_forecast_timeline(fitted, horizon, overlap)
    return rows.select(
        *series.spec.indexed_columns, *backtest_columns, "previsao", *COEFFICIENT_NAMES
    )


def forecast_from_coefficients(
    series: SeriesSet, coefficients: Mapping[str, float], horizon: int = HORIZON
) -> AnalysisResult:
    """Compute each series' exact forecast mean and `std_error` from the given coefficients, without fitting."""
    if not all(abs(coefficients[name]) < 1 for name in COEFFICIENT_NAMES):
        raise ValueError(
            f"Coefficients must lie between -1 and 1: {dict(coefficients)}"
        )
    series = flag_unfittable_series(series)
    modelled = series.usable().with_columns(
        **{name: F.lit(float(coefficients[name])) for name in COEFFICIENT_NAMES}
    )
    return series.analysis(_forecast_with_std_errors(modelled, horizon))


def refresh_forecast(
    series: SeriesSet, models: DataFrame, horizon: int = HORIZON
) -> AnalysisResult:
    """Forecast each series using its stored coefficients from an earlier `fit_models` run, without refitting."""
    stored_coefficients = models.select(*series.spec.keys, *COEFFICIENT_NAMES)
    joined = replace(
        series,
        frame=null_safe_join(
            series.frame, stored_coefficients, series.spec.keys, "left"
        ),
    )
    series = flag_unfittable_series(joined).flag(
        "no_model", F.isnull(COEFFICIENT_NAMES[0])
    )
    return series.analysis(_forecast_with_std_errors(series.usable(), horizon))


def forecast_with_best_model(
    series: SeriesSet, horizon: int = HORIZON
) -> AnalysisResult:
    """Compute each series' forecast mean and `std_error` using its lowest-AIC model (see `select_model_order`)."""
    series = with_candidate_models(flag_unfittable_series(series)).snapshot()
    best_models = series.usable().with_columns(**candidate_columns(F.get("ranked", 0)))
    return series.analysis(
        _forecast_with_std_errors(best_models, horizon, *ORDERS, *COEFFICIENT_NAMES)
    )


def forecast_annual_totals(series: SeriesSet, years: int = 2) -> DataFrame:
    """Forecast annual totals for the next `years` calendar years, for series on a shared calendar.

    A series with data in fewer than half of its months is flagged as 'sparse' and is not modelled.
    """
    screened = series.at_least(MIN_MONTHS).flag(
        "sparse", 2 * F.col("active_months") < F.col("n")
    )
    last_month = F.try_element_at("dates", F.lit(-1))
    remaining_months = SEASONAL_PERIOD - F.month(last_month)
    predicted = with_prediction(
        with_fitted_model(flag_unfittable_series(screened)),
        F.col("n"),
        F.col("n") + remaining_months + SEASONAL_PERIOD * years,
    )
    year_forecast = F.slice(
        "predicted.mean",
        remaining_months + SEASONAL_PERIOD * (F.col("ahead") - 1) + 1,
        SEASONAL_PERIOD,
    )
    return predicted.frame.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(years)))
    ).select(
        *series.spec.keys,
        (F.year(last_month) + F.col("ahead")).alias("ano"),
        "status",
        "active_months",
        total(take_last("values", SEASONAL_PERIOD)).alias(
            f"{series.spec.value}_last_12m"
        ),
        total(year_forecast).alias("previsao"),
        *COEFFICIENT_NAMES,
    )


def build_reconciled_forecast(
    monthly: DataFrame, spec: SeriesSpec, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series and the grand total (null keys), then reconcile them so the series sum to the total.

    Spreading each month's discrepancy equally over all forecasts is the least-squares adjustment (Hyndman, Ahmed,
    Athanasopoulos and Shang, 2011). A series that cannot be modelled gets a base forecast of 0.
    """
    with_total = (
        monthly.dropna(subset=list(spec.keys))
        .groupingSets(
            [(*spec.keys, spec.period), (spec.period,)], *spec.keys, spec.period
        )
        .agg(F.sum(spec.value).alias(spec.value))
    )
    fitted = with_fitted_model(
        flag_unfittable_series(SeriesSet.on_shared_calendar(with_total, spec))
    )
    rows = _build_forecast_timeline(fitted, horizon, overlap=0, start=F.col("n"))
    base = F.col("base_forecast")
    sign = F.when(F.isnull(spec.keys[0]), -1).otherwise(1)
    reconciled = base - sign * F.avg(sign * base).over(Window.partitionBy(spec.period))
    return rows.withColumn("base_forecast", F.zeroifnull("previsao")).select(
        *spec.keys, spec.period, base, reconciled.alias("previsao"), *COEFFICIENT_NAMES
    )


def holt_winters(series: SeriesSet, horizon: int = HORIZON) -> AnalysisResult:
    """Forecast with additive Holt-Winters as an alternative to SARIMA, fitting smoothing parameters per series."""
    series = with_exponential_smoothing(series.at_least(MIN_MONTHS), horizon).snapshot()
    rows = _explode_forecast_horizon(series.usable(), horizon)
    fit_columns = (
        f"predicted.{name}" for name in (*smoothing.SMOOTHING_PARAMETERS, "sse")
    )
    return series.analysis(
        rows.select(
            *series.spec.keys, "horizon", series.spec.period, "previsao", *fit_columns
        )
    )


def _build_forecast_timeline(
    fitted: SeriesSet, horizon: int, overlap: int, start: Column | None = None
) -> DataFrame:
    origin = F.col("n") - overlap
    predicted = with_prediction(fitted, origin, F.col("n") + horizon)
    return predicted.timeline(horizon, start).withColumn(
        "previsao", prediction_at_position(origin)
    )


def _explode_forecast_horizon(predicted: SeriesSet, horizon: int) -> DataFrame:
    columns = {
        "horizon": F.col("pos") - F.col("n") + 1,
        "previsao": prediction_at_position(F.col("n")),
    }
    return predicted.timeline(horizon, start=F.col("n")).withColumns(columns)


def _forecast_with_std_errors(
    modelled: SeriesSet, horizon: int, *extra_columns: str
) -> DataFrame:
    rows = _explode_forecast_horizon(
        with_prediction(modelled, F.col("n"), F.col("n") + horizon), horizon
    )
    std_error = F.element_at("predicted.std_error", F.col("horizon")).alias("std_error")
    return rows.select(
        *modelled.spec.keys,
        "horizon",
        modelled.spec.period,
        "previsao",
        std_error,
        *extra_columns,
    )
