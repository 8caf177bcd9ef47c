"""Row-level operators for multiple monthly time series: indexing, lags, slicing and calendar extension.

Input rows are processed as is, without deduplicating months or filling gaps. A series can therefore be
arbitrarily large, so no operator requires all of its rows to fit in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import month_from_index, month_index
from jobtide.kernels.arma import SEASONAL_PERIOD
from jobtide.operators.columns import null_safe_join
from jobtide.runtime import materialize

ROWS_PER_WINDOW = 100_000


@dataclass(frozen=True)
class SeriesSpec:
    """The key, date and value column names of a time series table.

    With no keys, the whole table is treated as a single series.
    """

    keys: tuple[str, ...] = ()
    period: str = "data_movimentacao"
    value: str = "saldo"

    @property
    def indexed_columns(self) -> list[str]:
        return [*self.keys, "pos", self.period, self.value]


def order_by_period(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Sort rows by series key and ascending date, with null dates last."""
    return df.orderBy(*spec.keys, *map(F.asc_nulls_last, (spec.period, spec.value)))


def index_series(
    df: DataFrame,
    spec: SeriesSpec,
    ties: Sequence[str] = (),
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Drop rows with null dates and add a zero-based `pos` and each series' `length` and `last_date`.

    Rows are ordered by date, the tie-breaker columns in `ties`, then value, with nulls last. Uses a single window
    if no series exceeds `rows_per_window`; otherwise uses range partitioning, which can split a series across tasks.
    """
    dated_rows = df.select(*spec.keys, spec.period, *ties, spec.value).dropna(
        subset=spec.period
    )
    sort_order = [
        F.asc_nulls_last(column) for column in (spec.period, *ties, spec.value)
    ]
    if (
        not dated_rows.groupBy(*spec.keys)
        .count()
        .filter(F.col("count") > rows_per_window)
        .isEmpty()
    ):
        return _index_by_range_partition(dated_rows, spec, sort_order)
    series_window = Window.partitionBy(*spec.keys).orderBy(*sort_order)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return dated_rows.withColumns(
        {
            "pos": F.row_number().over(series_window) - 1,
            "length": F.count("*").over(unbounded_window),
            "last_date": F.max(spec.period).over(unbounded_window),
        }
    )


def seasonal_difference(
    indexed: DataFrame,
    spec: SeriesSpec,
    lag: int = SEASONAL_PERIOD,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add `seasonal_diff`, the change from `lag` rows earlier, and `aligned`, true if that spans `lag` months.

    The window is partitioned into chunks by position. The last `lag` rows of each chunk are replicated into
    the next so that lags work across chunk boundaries.
    """
    chunk_size = max(rows_per_window, lag)
    chunk_id = F.floor(F.col("pos") / chunk_size)
    chunked = indexed.withColumn(
        "stretch",
        F.explode(F.sequence(chunk_id, F.floor((F.col("pos") + lag) / chunk_size))),
    )
    chunk_window = Window.partitionBy(*spec.keys, "stretch").orderBy("pos")
    month = month_index(spec.period)
    diff_columns = {
        "seasonal_diff": F.try_subtract(
            spec.value, F.lag(spec.value, lag).over(chunk_window)
        ),
        "aligned": month - F.lag(month, lag).over(chunk_window) == lag,
    }
    return (
        chunked.withColumns(diff_columns)
        .filter(F.col("stretch") == chunk_id)
        .drop("stretch")
    )


def slice_by_position(
    indexed: DataFrame, slices: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Return the rows in each half-open position range, tagged with `slice_name`. A stop of None is unbounded."""
    position = F.col("pos")
    slice_names = (
        F.when(
            (position >= start) & (F.lit(True) if stop is None else position < stop),
            name,
        )
        for name, (start, stop) in slices.items()
    )
    return indexed.withColumn("slice_name", F.explode(F.array(*slice_names))).dropna(
        subset="slice_name"
    )


def tail(indexed: DataFrame, count: int = 5) -> DataFrame:
    return indexed.filter(F.col("pos") >= F.col("length") - count)


def extend_calendar(indexed: DataFrame, spec: SeriesSpec, horizon: int) -> DataFrame:
    """Append `horizon` months with null values after each series' last date, flagged as `is_future`."""
    month_offset = F.col("ahead")
    offsets = F.sequence(
        F.lit(0), F.when(F.col("pos") == F.col("length") - 1, horizon).otherwise(0)
    )
    return indexed.withColumn("ahead", F.explode(offsets)).select(
        *spec.keys,
        (F.col("pos") + month_offset).alias("pos"),
        F.add_months(spec.period, month_offset).alias(spec.period),
        F.when(month_offset == 0, F.col(spec.value)).alias(spec.value),
        (month_offset > 0).alias("is_future"),
    )


def align_forecast(
    df: DataFrame, predictions: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Left join predictions on series key and month. Expects at most one prediction per series and month."""
    month = F.trunc(spec.period, "month")
    monthly_predictions = predictions.withColumn("_month", month).drop(spec.period)
    return null_safe_join(
        df.withColumn("_month", month),
        monthly_predictions,
        [*spec.keys, "_month"],
        "left",
    ).drop("_month")


def check_series_quality(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Report each series' gaps, duplicate months and invalid rows, which would silently misalign its lags."""
    valid_month = F.when(F.col(spec.value).isNotNull(), F.trunc(spec.period, "month"))
    monthly_stats = df.groupBy(*spec.keys, valid_month.alias("month")).agg(
        F.count("*").alias("copies"),
        (F.min(spec.value) != F.max(spec.value)).alias("conflicting"),
    )
    is_valid = F.col("month").isNotNull()
    present_count = F.count("month")
    missing_count = F.zeroifnull(
        month_index(F.max("month")) - month_index(F.min("month")) + 1 - present_count
    )
    duplicate_count = F.count_if(is_valid & (F.col("copies") > 1))
    return monthly_stats.groupBy(*spec.keys).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("copies"))).alias("unusable_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        present_count.alias("months_present"),
        missing_count.alias("months_missing"),
        duplicate_count.alias("months_repeated"),
        F.count_if(is_valid & F.col("conflicting")).alias("months_conflicting"),
        ((present_count > 0) & (missing_count == 0) & (duplicate_count == 0)).alias(
            "is_regular"
        ),
    )


def regularize_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Resample each series to one row per month, from its first month to its last, so that it can be modelled.

    Duplicate months take the mean of their distinct values, and missing months are linearly interpolated.
    `origin` records the source of each value: 'published', 'merged' or 'interpolated'.
    """
    monthly_values = (
        df.dropna(subset=[spec.period, spec.value])
        .groupBy(*spec.keys, month_index(spec.period).alias("month"), spec.value)
        .agg(F.count("*").alias("copies"))
        .groupBy(*spec.keys, "month")
        .agg(F.avg(spec.value).alias("level"), F.sum("copies").alias("copies"))
    )
    series_window = Window.partitionBy(*spec.keys).orderBy("month")
    month_offset = F.col("ahead")
    delta_columns = {
        "span": F.coalesce(
            F.lead("month").over(series_window) - F.col("month"), F.lit(1)
        ),
        "rise": F.zeroifnull(F.lead("level").over(series_window) - F.col("level")),
    }
    filled = monthly_values.withColumns(delta_columns).withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    return filled.select(
        *spec.keys,
        month_from_index(F.col("month") + month_offset).alias(spec.period),
        (F.col("level") + F.col("rise") * month_offset / F.col("span")).alias(
            spec.value
        ),
        F.when(month_offset > 0, "interpolated")
        .when(F.col("copies") > 1, "merged")
        .otherwise("published")
        .alias("origin"),
    )


def _index_by_range_partition(
    df: DataFrame, spec: SeriesSpec, sort_order: Sequence[Column]
) -> DataFrame:
    """Sort globally, number the rows in each partition, and offset by the series' row count in earlier partitions.

    Including the source partition ID in the sort key lets identical rows spread across range partitions.
    """
    sorted_rows = df.withColumn("origin", F.spark_partition_id()).orderBy(
        *spec.keys, *sort_order, "origin"
    )
    numbered = materialize(
        sorted_rows.withColumns(
            {"part": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ).drop("origin")
    )
    partition_stats = numbered.groupBy(*spec.keys, "part").agg(
        F.min("serial").alias("first"),
        F.count("*").alias("size"),
        F.max(spec.period).alias("latest"),
    )
    series_window = Window.partitionBy(*spec.keys)
    offsets = partition_stats.select(
        *spec.keys,
        "part",
        (
            F.sum("size").over(series_window.orderBy("part"))
            - F.col("size")
            - F.col("first")
        ).alias("offset"),
        F.sum("size").over(series_window).alias("length"),
        F.max("latest").over(series_window).alias("last_date"),
    )
    position = (F.col("serial") + F.col("offset")).cast("int")
    with_offsets = null_safe_join(numbered, offsets, [*spec.keys, "part"], "left")
    return with_offsets.select(
        *df.columns, position.alias("pos"), "length", "last_date"
    )
