"""Completeness and timeliness of monthly deliveries. A forecast would mistake a missing month for zero movements."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import month_from_index, month_from_text, month_index
from jobtide.layouts import CURRENT, LAYOUTS, LEGACY

DELIVERY_PATH_PATTERN = r"\A([^/]+)/([0-9]{4})/([0-9]{2})/[^/]+\z"
SECONDS_PER_DAY = 86_400


def delivery_calendar(files: DataFrame) -> DataFrame:
    """Return the `status`, counts and delays for each `layout` and `delivery_month` that is expected or has files.

    `files` has `modified_at`, `records` and a `file_path` of the form <layout>/<year>/<month>/<name>. All legacy
    months are expected, as are current-layout months up to the latest delivery. Any other month is 'unexpected'.
    An expected month is 'missing' if it has no files, 'empty' if it has no records, and 'ok' otherwise. Delays are
    the days from month end to the first and last file arrivals, in UTC.
    """
    layout, year, month = (
        F.regexp_extract("file_path", DELIVERY_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    month_idx = F.col("month")
    arrival_day = F.floor(F.unix_seconds("modified_at") / SECONDS_PER_DAY)
    delivered = (
        files.withColumns(
            {
                "layout": layout,
                "month": month_index(month_from_text(F.concat(year, month))),
            }
        )
        .filter(F.col("layout").isin(*LAYOUTS) & month_idx.isNotNull())
        .select("layout", "month", "records", arrival_day.alias("arrival"))
    )
    legacy_months = files.sparkSession.range(
        12 * LEGACY.years.start, 12 * LEGACY.years.stop, numPartitions=1
    )
    expected_legacy = legacy_months.select(
        F.lit(LEGACY.name).alias("layout"), F.col("id").cast("int").alias("month")
    )
    stats = F.struct(
        F.count("arrival").alias("files"),
        F.sum("records").alias("records"),
        F.min("arrival").alias("first"),
        F.max("arrival").alias("last"),
    )
    monthly_stats = (
        delivered.unionByName(expected_legacy, True)
        .groupBy("layout", "month")
        .agg(stats.alias("found"))
    )
    return _with_status(_add_missing_months(monthly_stats))


def _add_missing_months(monthly_stats: DataFrame) -> DataFrame:
    """Fill gaps in the current layout by adding a row for each expected month missing before a delivered one."""
    previous_month = F.lag("month").over(Window.partitionBy("layout").orderBy("month"))
    next_expected = F.greatest(previous_month + 1, F.lit(12 * CURRENT.years.start))
    start = F.when(
        F.col("layout") == CURRENT.name, F.least(next_expected, "month")
    ).otherwise(F.col("month"))
    filled = monthly_stats.withColumn("start", start).withColumn(
        "each", F.explode(F.sequence("start", "month"))
    )
    stats = F.when(F.col("each") == F.col("month"), F.col("found")).alias("found")
    return filled.select(
        "layout", month_from_index(F.col("each")).alias("delivery_month"), stats
    )


def _with_status(monthly_stats: DataFrame) -> DataFrame:
    def compute_delay(field: str) -> Column:
        return (
            (F.col(f"found.{field}") - F.unix_date(F.last_day(month)))
            .cast("int")
            .alias(f"{field}_delay_days")
        )

    month = F.col("delivery_month")
    num_files = F.zeroifnull("found.files")
    num_records = F.zeroifnull("found.records")
    in_legacy_range = F.year(month).between(LEGACY.years[0], LEGACY.years[-1])
    is_expected = F.when(F.col("layout") == LEGACY.name, in_legacy_range).otherwise(
        month >= date(CURRENT.years[0], 1, 1)
    )
    status = (
        F.when(~is_expected, "unexpected")
        .when(num_files == 0, "missing")
        .when(num_records == 0, "empty")
        .otherwise("ok")
    )
    counts = num_files.alias("files"), num_records.alias("records")
    return monthly_stats.select(
        "layout",
        month,
        status.alias("status"),
        *counts,
        compute_delay("first"),
        compute_delay("last"),
    )
