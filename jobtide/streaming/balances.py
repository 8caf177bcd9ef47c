"""Incrementally update balances as rows arrive.

There is no watermark: a late row updates its own month, however old. The state still stays small because it
grows with the number of series and months, not the number of rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.dates import month_from_index, month_index
from jobtide.layouts import CURRENT
from jobtide.operators.movements import (
    MONTH_COLUMN,
    totals,
    with_movement_flags,
    with_month_columns,
)
from jobtide.operators.series import SEASONAL_PERIOD, SeriesSpec
from jobtide.sources.storage import Location
from jobtide.sources.tables import Table
from jobtide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    stream_table,
)

STATE_WINDOW_MONTHS = 2 * SEASONAL_PERIOD


def maintain_state_balances(
    spark: SparkSession,
    job: str,
    bronze: Location,
    target: Location,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain monthly totals per state (`uf`) in Spark's state store, and upsert those changed by each batch."""
    movements = with_month_columns(
        with_movement_flags(stream_table(spark, bronze, CURRENT.bronze_schema, pace))
    )
    monthly_totals = (
        movements.groupBy("uf", MONTH_COLUMN)
        .agg(*totals())
        .withColumn("ano", F.year(MONTH_COLUMN))
    )
    table = Table.ensure(spark, target, monthly_totals.schema, ["ano"])
    keys = ["uf", MONTH_COLUMN, "ano"]
    return run_stream(
        monthly_totals,
        lambda batch_df, _: table.upsert(batch_df, keys),
        table,
        job,
        pace,
        "update",
    )


def maintain_latest_change(
    totals_df: DataFrame,
    spec: SeriesSpec,
    job: str,
    target: Location,
    pace: TriggerConfig = AVAILABLE_NOW,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Maintain one row per series with its latest month and year-over-year change, from a stream of totals.

    For each series, the state store holds the months seen and a two-year ring buffer with the maximum value of
    the latest month in each slot. This retains the latest month and the same month a year earlier regardless of
    arrival order, and allows partial aggregation before the shuffle. The target table keeps no history. Its rows are
    hashed into `num_buckets` partitions, and a batch reads and rewrites only those containing its series.
    """
    month = F.col("month")
    valid_df = totals_df.dropna(subset=[spec.period, spec.value]).withColumn(
        "month", month_index(spec.period)
    )
    point = F.struct(month, F.col(spec.value).alias("value"))
    series_state = valid_df.groupBy(*spec.keys).agg(
        F.max(point).alias("latest"),
        F.array(
            *(
                F.max(F.when(F.pmod(month, STATE_WINDOW_MONTHS) == slot, point))
                for slot in range(STATE_WINDOW_MONTHS)
            )
        ).alias("cycle"),
        F.size(F.collect_set(month)).cast("bigint").alias("months_seen"),
    )
    prior_year_month = F.col("latest.month") - SEASONAL_PERIOD
    candidate = F.get("cycle", F.pmod(prior_year_month, STATE_WINDOW_MONTHS))
    prior_year_value = F.when(
        candidate["month"] == prior_year_month, candidate["value"]
    )
    latest_df = series_state.select(
        *spec.keys,
        month_from_index(F.col("latest.month")).alias(spec.period),
        F.col("latest.value").alias(spec.value),
        prior_year_value.alias(f"{spec.value}_year_before"),
        F.try_subtract("latest.value", prior_year_value).alias("seasonal_diff"),
        "months_seen",
        F.pmod(F.xxhash64(*spec.keys), F.lit(num_buckets)).alias("bucket"),
    )
    table = Table.ensure(totals_df.sparkSession, target, latest_df.schema, ["bucket"])
    keys = [*spec.keys, "bucket"]
    return run_stream(
        latest_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        table,
        job,
        pace,
        "update",
    )
