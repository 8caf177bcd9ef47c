"""Model evaluation: backtests, holdout errors, order selection and residual diagnostics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import functions as F

from jobtide.functions.arrays import drop_first, mean_absolute_error, take_last, total
from jobtide.kernels import correlation
from jobtide.kernels.arma import COEFFICIENT_NAMES, MAX_MODEL_LAG, SEASONAL_PERIOD
from jobtide.operators.models import (
    MIN_MONTHS,
    ORDERS,
    candidate_columns,
    flag_unfittable_series,
    prediction_at_position,
    with_candidate_models,
    with_fitted_model,
    with_prediction,
    with_residuals,
    with_exponential_smoothing,
)
from jobtide.operators.series_set import OK, AnalysisResult, SeriesSet

BACKTEST_RANGE = range(130, 150)
HOLDOUT_MONTHS = (36, 24, 12)

# Ljung-Box test (1978): number of lags and the 95% chi-squared critical value for 24 - 4 degrees of freedom.
LJUNG_BOX_LAGS, LJUNG_BOX_LIMIT = 24, 31.41


def backtest(series: SeriesSet, positions: range = BACKTEST_RANGE) -> AnalysisResult:
    """Return all observations, with predictions for `positions` based on the values before that range.

    The model is fitted on the whole series, so this is in-sample. Use `rolling_evaluation` for holdout errors.
    """
    series = with_fitted_model(flag_unfittable_series(series)).snapshot()
    start = F.lit(positions.start)
    predicted = with_prediction(series.usable(), start, F.lit(positions.stop))
    rows = predicted.timeline().withColumn(series.spec.period, F.get("dates", "pos"))
    return series.analysis(
        rows.select(
            *series.spec.indexed_columns,
            prediction_at_position(start).alias("previsao"),
            *COEFFICIENT_NAMES,
        )
    )


def rolling_evaluation(
    series: SeriesSet, holdout_months: Sequence[int] = HOLDOUT_MONTHS
) -> AnalysisResult:
    """Compute out-of-sample MAE for the model and a seasonal naive baseline over the year after each origin.

    Each forecast origin is `holdout_months` before the end of the series. Its model is fitted on earlier values only.
    """
    series, origins = _split_at_origins(series, holdout_months)
    return series.analysis(
        _with_model_error(origins).frame.select(
            *series.spec.keys,
            "train_months",
            "first_month",
            "naive_mae",
            "model_mae",
            *COEFFICIENT_NAMES,
        )
    )


def compare_methods(
    series: SeriesSet, holdout_months: Sequence[int] = HOLDOUT_MONTHS
) -> AnalysisResult:
    """Average each method's MAE over the `rolling_evaluation` origins and select the `best_method` per series.

    Ties go to the simpler method. The SARIMA error is null if no origin could be fitted.
    """
    series, origins = _split_at_origins(series, holdout_months)
    errors = {
        "naive": F.col("naive_mae"),
        "holt_winters": SeriesSet.if_ok(
            mean_absolute_error(F.col("actual"), F.col("predicted.mean"))
        ),
        "sarima": F.col("model_mae"),
    }
    modelled = _with_model_error(origins).with_columns(status=F.lit(OK))
    evaluated = with_exponential_smoothing(modelled, SEASONAL_PERIOD).frame.groupBy(
        *series.spec.keys
    )
    means = evaluated.agg(
        F.count("*").alias("origins"),
        *(F.avg(errors[name]).alias(f"{name}_mae") for name in errors),
    )
    min_mae = F.least(*(f"{name}_mae" for name in errors))
    best_method = F.coalesce(
        *(F.when(F.col(f"{name}_mae") == min_mae, name) for name in errors)
    )
    return series.analysis(means.withColumn("best_method", best_method))


def select_model_order(series: SeriesSet) -> AnalysisResult:
    """Fit all 16 models whose four orders are 0 or 1, and flag the lowest AIC per series with `is_best`."""
    series = with_candidate_models(flag_unfittable_series(series)).snapshot()
    columns = candidate_columns(F.col("model"))
    models = series.usable().frame.select(
        "*", F.posexplode("ranked").alias("rank", "model")
    )
    rows = models.withColumns(columns).select(
        *series.spec.keys,
        *ORDERS,
        "n",
        *COEFFICIENT_NAMES,
        "loglik",
        "aic",
        (F.col("rank") == 0).alias("is_best"),
    )
    return series.analysis(rows)


def check_residuals(series: SeriesSet) -> AnalysisResult:
    """Test each model's residuals for autocorrelation (Ljung-Box) and find the month with the largest absolute residual."""
    series = with_fitted_model(flag_unfittable_series(series)).snapshot()
    residual_count = F.col("n") - MAX_MODEL_LAG
    with_acf = with_residuals(series.usable()).with_kernel(
        "chart",
        correlation.autocorrelations,
        correlation.SCHEMA,
        "residuals",
        F.lit(LJUNG_BOX_LAGS),
    )
    terms = F.transform(
        drop_first("chart.coefficients", 1),
        lambda r, i: r * r / (residual_count - i - 1),
    )
    largest_residual = F.array_min(
        F.transform(
            "residuals", lambda error, i: F.struct(-F.abs(error), i.alias("at"))
        )
    )
    rows = with_acf.frame.withColumn(
        "ljung_box", total(terms) * residual_count * (residual_count + 2)
    ).select(
        *series.spec.keys,
        residual_count.alias("m"),
        *COEFFICIENT_NAMES,
        "ljung_box",
        (F.col("ljung_box") <= LJUNG_BOX_LIMIT).alias("adequate"),
        F.get("dates", largest_residual["at"] + MAX_MODEL_LAG).alias("worst_month"),
    )
    return series.analysis(rows)


def _split_at_origins(
    series: SeriesSet, holdout_months: Sequence[int]
) -> tuple[SeriesSet, SeriesSet]:
    """Return the length-checked series and one train/test split per origin, with the test year in `actual`."""
    if min(holdout_months) < SEASONAL_PERIOD:
        raise ValueError("Every origin must hold out at least a year.")
    series = series.at_least(MIN_MONTHS + min(holdout_months))
    train_size = F.col("train_months")
    split_columns = {
        "n": train_size,
        "values": F.slice("values", 1, train_size),
        "actual": F.slice("values", train_size + 1, SEASONAL_PERIOD),
        "first_month": F.get("dates", train_size),
    }
    sizes = F.explode(F.array(*(F.col("n") - months for months in holdout_months)))
    origins = (
        series.usable()
        .frame.withColumn("train_months", sizes)
        .filter(train_size >= MIN_MONTHS)
        .withColumns(split_columns)
    )
    return series, replace(series, frame=origins)


def _with_model_error(origins: SeriesSet) -> SeriesSet:
    return with_prediction(
        with_fitted_model(flag_unfittable_series(origins)),
        F.col("n"),
        F.col("n") + SEASONAL_PERIOD,
    ).with_columns(
        naive_mae=mean_absolute_error(
            F.col("actual"), take_last("values", SEASONAL_PERIOD)
        ),
        model_mae=mean_absolute_error(F.col("actual"), F.col("predicted.mean")),
    )
