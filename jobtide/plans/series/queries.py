"""Monthly time series queries and diagnostics for the national balance and each published segment."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.jobs import national, silver
from jobtide.operators import balances, diagnostics, series
from jobtide.operators.evaluation import BACKTEST_RANGE
from jobtide.operators.forecasting import HORIZON
from jobtide.operators.movements import MONTH_COLUMN
from jobtide.plans.dataset import (
    SEGMENTS,
    Dataset,
    Workspace,
    write_skipped_series,
    prepare_national_inputs,
)
from jobtide.runtime import materialize
from jobtide.sources import history

SLICES = {
    "diagnostics": (diagnostics.WARM_UP_MONTHS, None),
    "backtest": (BACKTEST_RANGE.start, BACKTEST_RANGE.stop),
}


def legacy_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the decade of legacy movements into the history file used for forecasting and read it back."""
    history_path = Workspace(spark, "legacy_monthly_history") / "history.csv"
    national.write_legacy_history(
        spark, Dataset(spark, data_dir).path("legacy_movements"), history_path
    )
    return history.read_history(spark, history_path, with_counts=True)


def history_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and balance from each valid line of the published history file."""
    return history.parse_history(Dataset(spark, data_dir)["history_lines"])


def union_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly state balances from both layouts."""
    dataset = Dataset(spark, data_dir)
    monthly_df = balances.union_history(
        dataset["legacy_movements"], dataset["movements"], "uf"
    )
    return monthly_df.select("layout", "uf", MONTH_COLUMN, "saldo")


def consolidated_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine published legacy history and current balances into one indexed series with year-over-year change."""
    current_df = balances.aggregate_current_totals(
        Dataset(spark, data_dir)["movements"]
    )
    consolidated_df = materialize(
        balances.consolidate(history_csv_scan(spark, data_dir), current_df)
    )
    indexed_df = series.index_series(
        consolidated_df, national.NATIONAL_SERIES_SPEC, ties=["source_name"]
    )
    differenced_df = series.seasonal_difference(
        indexed_df, national.NATIONAL_SERIES_SPEC
    )
    return differenced_df.select(
        "pos", MONTH_COLUMN, "source_name", "saldo", "seasonal_diff"
    )


def national_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the national balance."""
    return national.diagnose_national_series(
        spark, *prepare_national_inputs(spark, data_dir)
    ).stationarity()


def national_correlograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the three correlograms of the national balance."""
    return national.diagnose_national_series(
        spark, *prepare_national_inputs(spark, data_dir)
    ).correlograms()


def lake_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the fact table, then run national balance diagnostics on it and the history file."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "lake_diagnostics")
    fact_table = silver.write_fact(
        dataset["movements"], dataset.document_dictionary(), workspace / silver.FACT
    )
    return national.diagnose_national_balance(
        spark,
        fact_table.register(workspace.database(), silver.FACT),
        workspace.history(dataset),
    )


def order_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the published totals by segment and month instead of publication order."""
    return series.order_by_period(Dataset(spark, data_dir)["segment_months"], SEGMENTS)


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that has a date, with its position in its segment's series."""
    return _load_indexed_segments(spark, data_dir).select(SEGMENTS.indexed_columns)


def seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag-12 differences and flag whether each lag spans exactly 12 calendar months."""
    differenced_df = series.seasonal_difference(
        _load_indexed_segments(spark, data_dir), SEGMENTS
    )
    return differenced_df.select(*SEGMENTS.indexed_columns, "seasonal_diff", "aligned")


def slice_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each series to the position ranges used for diagnostics and backtesting."""
    return series.slice_by_position(
        _load_indexed_segments(spark, data_dir), SLICES
    ).select("slice_name", *SEGMENTS.indexed_columns)


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows and the last date of each series."""
    return series.tail(_load_indexed_segments(spark, data_dir)).select(
        *SEGMENTS.indexed_columns, "last_date"
    )


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each series with 35 placeholder months for forecasts."""
    return series.extend_calendar(
        _load_indexed_segments(spark, data_dir), SEGMENTS, HORIZON
    )


def series_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, duplicate months and nulls in each series."""
    return series.check_series_quality(
        Dataset(spark, data_dir)["segment_months"], SEGMENTS
    )


def series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate months and interpolate gaps so that no series has to be skipped."""
    return series.regularize_series(
        Dataset(spark, data_dir)["segment_months"], SEGMENTS
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series."""
    return diagnostics.adf_test(Dataset(spark, data_dir).segment_series())


def autocorrelation(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Compute the autocorrelation of each full series at all lags."""
    return write_skipped_series(
        diagnostics.autocorrelation(Dataset(spark, data_dir).segment_series()),
        skipped_path,
    )


def acf(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Compute autocorrelation at lags 0 to 40 for each series, excluding its first 13 months."""
    return write_skipped_series(
        diagnostics.acf(Dataset(spark, data_dir).segment_series()), skipped_path
    )


def pacf(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Compute partial autocorrelation at lags 0 to 40 for each series, excluding its first 13 months."""
    return write_skipped_series(
        diagnostics.pacf(Dataset(spark, data_dir).segment_series()), skipped_path
    )


def differencing_order_search(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Find the differencing order each series needs to pass the stationarity test."""
    analysis = diagnostics.select_differencing_order(
        Dataset(spark, data_dir).segment_series()
    )
    return write_skipped_series(analysis, skipped_path)


def seasonal_decomposition(
    spark: SparkSession, data_dir: str, skipped_path: str | None = None
) -> DataFrame:
    """Return the trend, seasonal and residual components of each series with its seasonally adjusted balance."""
    analysis = diagnostics.seasonal_decomposition(
        Dataset(spark, data_dir).segment_series()
    )
    return write_skipped_series(analysis, skipped_path)


def _load_indexed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.index_series(Dataset(spark, data_dir)["segment_months"], SEGMENTS)
