"""Build, diagnose and forecast the national balance series across both layouts."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import balances, diagnostics, forecasting
from jobtide.operators.evaluation import BACKTEST_RANGE
from jobtide.operators.series import SeriesSpec
from jobtide.operators.series_set import SeriesSet
from jobtide.sources.history import read_history, write_history
from jobtide.sources.storage import Location
from jobtide.sources.tables import Table

NATIONAL_SERIES_SPEC = SeriesSpec()


def write_legacy_history(
    spark: SparkSession, legacy_bronze: Location, history_file: Location
) -> None:
    """Aggregate the legacy years into the history file so that forecasts do not have to rescan them."""
    write_history(
        balances.aggregate_legacy_totals(Table.open(spark, legacy_bronze).read()),
        history_file,
    )


def build_national_series(
    spark: SparkSession, fact_table: str, history_file: Location
) -> SeriesSet:
    """Combine both sources into one monthly series, summing overlapping months and filling gaps with 0."""
    monthly_balances = balances.consolidate(
        read_history(spark, history_file),
        balances.query_monthly_balance(spark, fact_table),
    )
    return SeriesSet.on_shared_calendar(monthly_balances, NATIONAL_SERIES_SPEC)


def diagnose_national_series(
    spark: SparkSession, fact_table: str, history_file: Location
) -> diagnostics.Diagnosis:
    """Return the unit-root test and correlograms for the national series, consolidating it only once."""
    return diagnostics.Diagnosis(build_national_series(spark, fact_table, history_file))


def diagnose_national_balance(
    spark: SparkSession, fact_table: str, history_file: Location
) -> DataFrame:
    """Return the unit-root test results and three correlograms for the national series as one metrics table."""
    return diagnose_national_series(spark, fact_table, history_file).measures()


def forecast_national_balance(
    spark: SparkSession, fact_table: str, history_file: Location
) -> DataFrame:
    """Return the national series with a backtest and a 35-month forecast, both from the same fitted model."""
    return forecasting.forecast_with_history(
        build_national_series(spark, fact_table, history_file),
        backtest_at=BACKTEST_RANGE,
    )
