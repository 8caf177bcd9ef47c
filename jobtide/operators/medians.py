"""Exact medians computed without collecting all of a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators.columns import null_safe_join

BANDS_PER_DOUBLING = 256


def exact_median(
    frequencies: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Compute the exact `median` of the positive values per key from a frequency table.

    Spark's built-in `median` holds all distinct values of a group in one task's memory. This instead buckets
    the values into narrow logarithmic bands, locates the one or two middle ranks from cumulative counts, and
    sorts only the values in the bands that contain them.
    """
    positive = frequencies.filter(F.col(value_column) > 0)
    banded = positive.withColumn(
        "band", F.floor(F.log2(value_column) * BANDS_PER_DOUBLING)
    )

    group_window = Window.partitionBy(*keys).orderBy("band")
    group_size = F.sum("in_band").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median_bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum(count_column).alias("in_band"))
        .withColumns(
            {
                "before": F.sum("in_band").over(group_window) - F.col("in_band"),
                "size": group_size,
            }
        )
        .filter(_contains_median_rank("in_band"))
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(value_column)
    return (
        null_safe_join(banded, median_bands, [*keys, "band"])
        .withColumn(
            "before",
            F.col("before")
            + F.sum(count_column).over(band_window)
            - F.col(count_column),
        )
        .filter(_contains_median_rank(count_column))
        .groupBy(*keys)
        .agg(F.avg(value_column).alias("median"))
    )


def _contains_median_rank(count_column: str) -> Column:
    """Check whether the `count_column` ranks after rank `before` include a median rank of a group of `size` values."""
    return F.col("size").between(
        2 * F.col("before"), 2 * (F.col("before") + F.col(count_column))
    )
