"""Arithmetic on a series stored as an array column, evaluated in the JVM without a join or shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.common import ColumnOrName, as_column


def total(values: ColumnOrName) -> Column:
    """Sum the elements, preserving their type. Return null for an empty array."""
    return F.aggregate(drop_first(values, 1), F.get(values, 0), lambda acc, x: acc + x)


def drop_first(values: ColumnOrName, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def take_last(values: ColumnOrName, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def fill_gaps_with_zeros(
    positions: Column, values: Column, first: Column, last: Column
) -> Column:
    """Build a dense array from `first` to `last`, with `values` at their ascending `positions` and 0 elsewhere."""
    gap_sizes = F.zip_with(
        positions,
        F.array_append(drop_first(positions, 1), last + 1),
        lambda pos, next_pos: next_pos - pos - 1,
    )
    padded = F.zip_with(
        values,
        gap_sizes,
        lambda value, gap_size: F.concat(
            F.array(value), F.array_repeat(F.lit(0), gap_size)
        ),
    )
    return F.concat(
        F.array_repeat(F.lit(0), F.get(positions, 0) - first), F.flatten(padded)
    )


def difference(values: ColumnOrName, *lags: int) -> Column:
    """Cast `values` to doubles and difference at each of `lags` in order. A lag of n shortens the array by n."""

    def difference_at_lag(series: Column, lag: Column) -> Column:
        return F.transform(
            F.slice(series, lag + 1, F.size(series)),
            lambda value, i: value - F.get(series, i),
        )

    return F.aggregate(
        F.lit(list(lags)), as_column(values).cast("array<double>"), difference_at_lag
    )


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    errors = F.zip_with(
        actual, predicted, lambda y_true, y_pred: F.abs(y_true.cast("double") - y_pred)
    )
    return F.try_divide(total(errors), F.size(actual))
