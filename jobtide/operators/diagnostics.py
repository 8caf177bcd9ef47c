"""Pre-modelling diagnostics (stationarity, autocorrelation and seasonality), computed for all series at once."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.arrays import difference, drop_first
from jobtide.kernels import correlation, unit_root
from jobtide.kernels.arma import SEASONAL_PERIOD
from jobtide.kernels.panel import Kernel
from jobtide.operators.series_set import AnalysisResult, SeriesSet

# Two-sided normal quantiles, and the 5% critical value of the Dickey-Fuller test with a constant.
Z_95, Z_99 = 1.959964, 2.575829
ADF_CRITICAL_VALUE = -2.86

# Initial months lost to differencing at lags 1 and 12, which `acf` and `pacf` skip by default.
WARM_UP_MONTHS = SEASONAL_PERIOD + 1
NOISE_FLOOR = 1e-9


@dataclass(frozen=True)
class Diagnosis:
    """Model selection diagnostics, all computed from the same set of series."""

    series: SeriesSet

    def stationarity(self) -> DataFrame:
        return adf_test(self.series)

    def correlograms(self) -> DataFrame:
        return correlograms(self.series)

    def measures(self) -> DataFrame:
        """Combine the ADF results and correlograms into one table of `measure`, `lag_no`, `estimate` and `band`.

        The ADF test adds 'adf' and 'adf_p' rows at its selected lag order, and no rows for untestable series.
        """
        keys = self.series.spec.keys
        metrics = F.create_map(F.lit("adf"), "statistic", F.lit("adf_p"), "p_value")
        adf_results = self.stationarity().dropna(subset="statistic")
        adf_measures = adf_results.select(
            *keys,
            F.col("lags").alias("lag_no"),
            F.explode(metrics).alias("measure", "estimate"),
        )
        correlation_measures = self.correlograms().withColumnsRenamed(
            {"chart": "measure", "coefficient": "estimate"}
        )
        return correlation_measures.unionByName(adf_measures, allowMissingColumns=True)


def adf_test(
    series: SeriesSet, min_months: int = 40, significance: float = 0.05
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, selecting the lag order by AIC.

    A series that cannot be tested keeps its row, with the reason in `status`.
    """
    tested = _with_adf_test(
        series.at_least(min_months), SeriesSet.if_ok(F.col("values"))
    )
    return tested.flag("flat", F.isnull("test.statistic")).frame.select(
        *series.spec.keys,
        "status",
        "n",
        "test.*",
        (F.col("test.p_value") <= significance).alias("stationary"),
    )


def select_differencing_order(
    series: SeriesSet, min_months: int = 60, max_differences: int = 2
) -> AnalysisResult:
    """Test each seasonally differenced series, differencing it up to `max_differences` more times until stationary.

    Returns one row per ADF test. A series is excluded from later iterations once its result is final.
    """
    series = series.at_least(min_months)
    pending = series.usable().with_columns(
        changes=difference("values", SEASONAL_PERIOD)
    )
    for order in range(max_differences + 1):
        adf_result = F.col("test")
        is_stationary = adf_result["statistic"] <= ADF_CRITICAL_VALUE
        should_continue = is_stationary.eqNullSafe(False) & F.lit(
            order < max_differences
        )
        outcome = F.struct(
            F.lit(order).alias("differences"),
            (F.size("changes") - 1 - SEASONAL_PERIOD).alias("observations"),
            adf_result["statistic"].alias("statistic"),
            is_stationary.alias("stationary"),
            (~should_continue).alias("is_final"),
        )
        pending = _with_adf_test(
            pending, F.col("changes"), lags=SEASONAL_PERIOD
        ).with_columns(
            **{f"outcome_{order}": F.when(F.col("changes").isNotNull(), outcome)},
            changes=F.when(should_continue, difference("changes", 1)),
        )
    outcomes = F.array(*(f"outcome_{order}" for order in range(max_differences + 1)))
    return series.analysis(
        pending.frame.select(*series.spec.keys, F.inline(F.array_compact(outcomes)))
    )


def autocorrelation(series: SeriesSet) -> AnalysisResult:
    """Compute the autocorrelation of each full series at every positive lag, with constant 95% and 99% confidence bands."""
    series = _with_sample(series, skip=0)
    coefficients = _explode_by_lag(
        series, correlation.autocorrelations, F.col("m") - 1
    ).filter(F.col("lag_no") > 0)
    bands = {"band_95": Z_95 / F.sqrt("n"), "band_99": Z_99 / F.sqrt("n")}
    return series.analysis(
        coefficients.select(
            *series.spec.keys, "lag_no", "n", "coefficient"
        ).withColumns(bands)
    )


def acf(
    series: SeriesSet, lags: int = 40, skip: int = WARM_UP_MONTHS
) -> AnalysisResult:
    """Compute the autocorrelation of the `m` values after the first `skip`, with 95% confidence bands that widen with lag."""
    series = _with_sample(series, skip)
    coefficients = _explode_by_lag(
        series, correlation.autocorrelations, F.least(F.lit(lags), F.col("m") - 1)
    )
    return series.analysis(
        _with_confidence_band(
            series, coefficients, F.get("chart.variance_factors", "lag_no")
        )
    )


def pacf(
    series: SeriesSet, lags: int = 40, skip: int = WARM_UP_MONTHS
) -> AnalysisResult:
    """Compute the partial autocorrelation of the `m` values after the first `skip`, at lags below `m / 2`."""
    series = _with_sample(series, skip)
    max_lag = F.least(F.lit(lags), F.floor((F.col("m") - 1) / 2))
    coefficients = _explode_by_lag(
        series, correlation.partial_autocorrelations, max_lag
    )
    return series.analysis(_with_confidence_band(series, coefficients, F.lit(1.0)))


def correlograms(series: SeriesSet) -> DataFrame:
    """Union the three correlograms of each series into one table, with their 95% confidence `band`."""
    results = {
        "autocorrelation": autocorrelation(series),
        "acf": acf(series),
        "pacf": pacf(series),
    }
    dfs = (
        result.rows.select(
            *series.spec.keys,
            F.lit(name).alias("chart"),
            "lag_no",
            "coefficient",
            F.col("band_95").alias("band"),
        )
        for name, result in results.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def seasonal_decomposition(series: SeriesSet) -> AnalysisResult:
    """Decompose each series into additive trend (centred moving average), fixed yearly seasonal and residual components."""
    series, spec = series.at_least(2 * SEASONAL_PERIOD), series.spec
    value = F.col(spec.value).cast("double")
    half_period = SEASONAL_PERIOD // 2
    series_window = Window.partitionBy(*spec.keys)
    ordered_window = series_window.orderBy("pos")
    endpoint_sum = F.lag(value, half_period).over(ordered_window) + F.lead(
        value, half_period
    ).over(ordered_window)
    trend = (
        F.sum(value).over(ordered_window.rowsBetween(1 - half_period, half_period - 1))
        + endpoint_sum / 2
    ) / SEASONAL_PERIOD
    month_window = Window.partitionBy(*spec.keys, F.col("pos") % SEASONAL_PERIOD)
    mean_effect = F.avg(F.when(F.col("pos") < SEASONAL_PERIOD, F.col("effect"))).over(
        series_window
    )
    components = {
        "trend": F.col("trend"),
        "seasonal": F.col("seasonal"),
        "remainder": value - F.col("trend") - F.col("seasonal"),
        "adjusted": value - F.col("seasonal"),
    }
    return series.analysis(
        series.usable()
        .timeline()
        .withColumn(spec.period, F.get("dates", "pos"))
        .withColumn("trend", trend)
        .withColumn("effect", F.avg(value - F.col("trend")).over(month_window))
        .withColumn("seasonal", F.col("effect") - mean_effect)
        .select(
            *spec.keys,
            spec.period,
            spec.value,
            *(
                F.when(F.abs(column) <= NOISE_FLOOR, 0.0).otherwise(column).alias(name)
                for name, column in components.items()
            ),
        )
    )


def _with_adf_test(
    series: SeriesSet, values: Column, lags: int | None = None
) -> SeriesSet:
    schema = "statistic double, p_value double, lags int, observations int"
    return series.with_kernel(
        "test", partial(unit_root.dickey_fuller, lags=lags), schema, values
    )


def _with_sample(series: SeriesSet, skip: int) -> SeriesSet:
    """Add `sample` (the values after the first `skip`) and its size `m`. Flag samples with fewer than two distinct values."""
    sampled = series.with_columns(sample=drop_first("values", skip)).with_columns(
        m=F.size("sample")
    )
    return sampled.at_least(skip + 2).flag(
        "flat", F.array_min("sample") == F.array_max("sample")
    )


def _explode_by_lag(series: SeriesSet, kernel: Kernel, max_lag: Column) -> DataFrame:
    with_correlogram = series.usable().with_kernel(
        "chart", kernel, correlation.SCHEMA, "sample", max_lag
    )
    return with_correlogram.frame.select(
        "*", F.posexplode("chart.coefficients").alias("lag_no", "coefficient")
    )


def _with_confidence_band(
    series: SeriesSet, coefficients: DataFrame, variance_factor: Column
) -> DataFrame:
    band = F.when(F.col("lag_no") == 0, 0.0).otherwise(
        Z_95 * F.sqrt(variance_factor / F.col("m"))
    )
    return coefficients.select(
        *series.spec.keys, "lag_no", "m", "coefficient", band.alias("band_95")
    )
