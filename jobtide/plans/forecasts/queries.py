"""Seasonal model and forecast queries at the national, state, municipality and segment levels."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.jobs import national, pipeline, silver
from jobtide.layouts import CURRENT
from jobtide.operators import evaluation, forecasting, series
from jobtide.operators.balances import union_history
from jobtide.operators.series import SeriesSpec
from jobtide.operators.series_set import SeriesSet
from jobtide.plans.dataset import (
    MUNICIPALITIES,
    SEGMENTS,
    STATES,
    Dataset,
    Workspace,
    write_skipped_series,
    prepare_national_inputs,
)
from jobtide.sources.json_dictionaries import write_documents
from jobtide.sources.tables import Table

DEFAULT_COEFFICIENTS = {"ar": 0.3, "ma": -0.6, "sar": 0.1, "sma": -0.7}


def national_balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full national balance history with a backtest and a 35-month forecast."""
    return national.forecast_national_balance(
        spark, *prepare_national_inputs(spark, data_dir)
    )


def monthly_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data lake from the movements, apply the reissues, and return the national forecast per `edition`."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "monthly_lake_refresh")
    lake = pipeline.LakePaths(workspace / "lake")
    reissues_path = dataset.path("movement_reissues")
    write_documents(dataset["code_documents"], lake.mapping)
    Table.overwrite(dataset["movements"], lake.bronze(CURRENT), CURRENT.partition_by)
    silver.write_star(dataset["movements"], dataset.document_dictionary(), lake.silver)
    forecasts_df = pipeline.refresh_lake(
        spark,
        lake.root,
        reissues_path,
        workspace.history(dataset),
        database=workspace.database(),
    )
    return forecasts_df.drop("pos", "backtest")


def state_balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly balance across both layouts with a 35-month forecast."""
    state_series = SeriesSet.on_shared_calendar(
        _load_monthly_balances(spark, data_dir, STATES), STATES
    )
    return forecasting.forecast_with_history(state_series).drop("pos")


def coherent_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile state and national forecasts with minimal adjustment so the states sum to the national total."""
    return forecasting.build_reconciled_forecast(
        _load_monthly_balances(spark, data_dir, STATES), STATES
    )


def municipality_annual_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast net job creation per municipality for the next two calendar years."""
    monthly_df = _load_monthly_balances(spark, data_dir, MUNICIPALITIES)
    return forecasting.forecast_annual_totals(
        SeriesSet.on_shared_calendar(monthly_df, MUNICIPALITIES)
    )


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a SARIMA model for each segment."""
    return forecasting.fit_models(Dataset(spark, data_dir).segment_series())


def sarima_backtest(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Return each segment's observed values with dynamic predictions for positions 130 to 149."""
    return write_skipped_series(
        evaluation.backtest(Dataset(spark, data_dir).segment_series()), skipped_path
    )


def sarima_forecast(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Forecast each segment from three months before the end of its series to 35 months after it."""
    return write_skipped_series(
        forecasting.forecast(Dataset(spark, data_dir).segment_series()), skipped_path
    )


def sarima_given_model_forecast(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Forecast 35 months per segment with standard errors, using the default coefficients without refitting."""
    analysis = forecasting.forecast_from_coefficients(
        Dataset(spark, data_dir).segment_series(), DEFAULT_COEFFICIENTS
    )
    return write_skipped_series(analysis, skipped_path)


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the default-coefficient forecast to each segment's historical and future months for charting."""
    dataset = Dataset(spark, data_dir)
    indexed_df = series.index_series(dataset["segment_months"], SEGMENTS)
    calendar_df = series.extend_calendar(indexed_df, SEGMENTS, forecasting.HORIZON)
    predictions_df = forecasting.forecast_from_coefficients(
        dataset.segment_series(), DEFAULT_COEFFICIENTS
    ).rows
    return series.align_forecast(calendar_df, predictions_df.drop("horizon"), SEGMENTS)


def sarima_rolling_evaluation(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Evaluate out-of-sample accuracy at three forecast origins per segment against a seasonal naive baseline."""
    analysis = evaluation.rolling_evaluation(Dataset(spark, data_dir).segment_series())
    return write_skipped_series(analysis, skipped_path)


def sarima_order_selection(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Evaluate 16 candidate models per segment and identify the best by AIC."""
    analysis = evaluation.select_model_order(Dataset(spark, data_dir).segment_series())
    return write_skipped_series(analysis, skipped_path)


def sarima_best_model_forecast(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Forecast 35 months with standard errors, using each segment's best model by AIC."""
    analysis = forecasting.forecast_with_best_model(
        Dataset(spark, data_dir).segment_series()
    )
    return write_skipped_series(analysis, skipped_path)


def sarima_residual_check(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Test each segment's residuals for autocorrelation and report the month with the largest outlier."""
    analysis = evaluation.check_residuals(Dataset(spark, data_dir).segment_series())
    return write_skipped_series(analysis, skipped_path)


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Forecast 35 months per segment using Holt-Winters seasonal exponential smoothing."""
    analysis = forecasting.holt_winters(Dataset(spark, data_dir).segment_series())
    return write_skipped_series(analysis, skipped_path)


def forecast_method_comparison(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Compare SARIMA, Holt-Winters and seasonal naive forecasts to find the best method for each segment."""
    analysis = evaluation.compare_methods(Dataset(spark, data_dir).segment_series())
    return write_skipped_series(analysis, skipped_path)


def _load_monthly_balances(
    spark: SparkSession, data_dir: str, spec: SeriesSpec
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return union_history(
        dataset["legacy_movements"], dataset["movements"], *spec.keys
    ).dropna()
