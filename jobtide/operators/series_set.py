"""Monthly time series collected into arrays, one row per series, for statistical testing and modelling.

Rows are aggregated to one per series and month before being collected. Array size is therefore bounded
by the number of months, regardless of the input row count.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from jobtide.functions.arrays import fill_gaps_with_zeros
from jobtide.functions.dates import month_from_index, month_index
from jobtide.kernels.panel import Kernel, with_kernel
from jobtide.kernels.search import SearchLimits
from jobtide.operators.series import SeriesSpec
from jobtide.runtime import materialize, get_parallelism

OK = "ok"


class AnalysisResult(NamedTuple):
    """Results for the analysed series, plus the keys of the skipped series with a `reason`."""

    rows: DataFrame
    skipped: DataFrame


@dataclass(frozen=True)
class SeriesSet:
    """One row per series in `frame`: keys, `n`, `dates` and `values` arrays, and `status` ('ok' or a skip reason)."""

    frame: DataFrame
    spec: SeriesSpec
    limits: SearchLimits = SearchLimits()

    @classmethod
    def from_rows(cls, df: DataFrame, spec: SeriesSpec) -> "SeriesSet":
        """Build a set from published series, ignoring rows with a null date or value.

        A series with duplicate or missing months is marked 'irregular', because its lags would be misaligned.
        """
        valid_month = F.when(F.col(spec.value).isNotNull(), month_index(spec.period))
        monthly_values = df.groupBy(*spec.keys, valid_month.alias("month")).agg(
            F.count("*").alias("copies"),
            F.min(spec.period).alias("date"),
            F.min(spec.value).alias("value"),
        )
        is_valid = F.col("month").isNotNull()
        aggregated = _group_by_series(monthly_values, spec).agg(
            F.zeroifnull(F.sum(F.when(is_valid, F.col("copies")))).alias("n"),
            F.zeroifnull(F.max("month") - F.min("month") + 1).alias("span"),
            F.sort_array(
                F.collect_list(F.when(is_valid, F.struct("date", "value")))
            ).alias("points"),
        )
        is_regular = (F.col("n") == F.col("span")) & (F.col("n") == F.size("points"))
        series = aggregated.select(
            *spec.keys,
            F.col("n").try_cast("int"),
            F.col("points.date").alias("dates"),
            F.col("points.value").alias("values"),
            F.when(is_regular, OK).otherwise("irregular").alias("status"),
        )
        return cls(materialize(series), spec)

    @classmethod
    def on_shared_calendar(cls, df: DataFrame, spec: SeriesSpec) -> "SeriesSet":
        """Sum events by month over the combined date range of all series, filling missing months with 0.

        `active_months` counts the months in which a series has rows.
        """
        month = month_index(spec.period).alias("month")
        monthly_totals = (
            df.dropna(subset=spec.period)
            .groupBy(*spec.keys, month)
            .agg(F.sum(spec.value).alias("value"))
        )
        points = F.sort_array(
            F.collect_list(F.struct("month", F.zeroifnull("value").alias("value")))
        )
        sparse_series = materialize(
            _group_by_series(monthly_totals, spec).agg(points.alias("points"))
        )
        first_month = F.min(F.array_min("points.month"))
        last_month = F.max(F.array_max("points.month"))
        month_range = sparse_series.agg(
            F.struct(first_month.alias("first"), last_month.alias("last"))
        ).scalar()
        months = F.coalesce(F.sequence("span.first", "span.last"), F.array())
        values = fill_gaps_with_zeros(
            F.col("points.month"),
            F.col("points.value"),
            F.col("span.first"),
            F.col("span.last"),
        )
        series = sparse_series.withColumn("span", month_range).select(
            *spec.keys,
            F.size(months).alias("n"),
            F.transform(months, month_from_index).alias("dates"),
            F.coalesce(values, F.array()).alias("values"),
            F.lit(OK).alias("status"),
            F.size("points").alias("active_months"),
        )
        return cls(series, spec)

    @staticmethod
    def if_ok(value: Column) -> Column:
        return F.when(F.col("status") == OK, value)

    def with_columns(self, **columns: Column) -> "SeriesSet":
        return replace(self, frame=self.frame.withColumns(columns))

    def with_limits(self, **limits: float) -> "SeriesSet":
        """Return a copy with updated `SearchLimits` for model fitting, e.g. `with_limits(bound=0.9995)`."""
        return replace(self, limits=replace(self.limits, **limits))

    def snapshot(self) -> "SeriesSet":
        """Materialize the set so that its results and skipped series come from the same model fits."""
        return replace(self, frame=materialize(self.frame))

    def with_kernel(
        self, name: str, kernel: Kernel, schema: str, *inputs: Column | str
    ) -> "SeriesSet":
        return replace(
            self, frame=with_kernel(self.frame, name, kernel, schema, *inputs)
        )

    def flag(self, reason: str, condition: Column) -> "SeriesSet":
        """Set the status to `reason` for series that match `condition` and are still 'ok'."""
        return self.with_columns(
            status=F.when(self.if_ok(condition), reason).otherwise(F.col("status"))
        )

    def at_least(self, min_months: int) -> "SeriesSet":
        return self.flag("short", F.col("n") < min_months)

    def usable(self) -> "SeriesSet":
        return replace(self, frame=self.frame.filter(F.col("status") == OK))

    def analysis(self, results: DataFrame) -> AnalysisResult:
        """Wrap `results` in an `AnalysisResult`, listing series whose status is not 'ok' as skipped."""
        skipped = self.frame.filter(F.col("status") != OK)
        return AnalysisResult(
            results,
            skipped.select(*self.spec.keys, F.col("status").alias("reason"), "n"),
        )

    def timeline(self, horizon: int = 0, start: Column | None = None) -> DataFrame:
        """Explode to one row per `pos` with its month and value, from `start` to `horizon` months past the end."""
        positions = F.sequence(
            F.lit(0) if start is None else start, F.col("n") + horizon - 1
        )
        exploded = self.frame.filter(F.col("n") > 0).withColumn(
            "pos", F.explode(positions)
        )
        month = F.add_months(F.trunc(F.get("dates", 0), "month"), F.col("pos"))
        return exploded.withColumns(
            {self.spec.period: month, self.spec.value: F.get("values", "pos")}
        )


def _group_by_series(df: DataFrame, spec: SeriesSpec) -> GroupedData:
    """Repartition across all task slots and group by series, since series are small but expensive to process."""
    repartitioned = (
        df.repartition(get_parallelism(df.sparkSession), *spec.keys)
        if spec.keys
        else df
    )
    return repartitioned.groupBy(*spec.keys)
