"""Tests for row positions and lags in series too large for one task, and for the history file."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from jobtide.operators import series
from jobtide.operators.series import SeriesSpec
from jobtide.plans.dataset import SEGMENTS, Dataset
from jobtide.plans.series import queries
from jobtide.plans.statements import all_statements
from jobtide.sources.history import read_history, write_history
from tests.support import duck
from tests.support.frames import assert_same_rows


def test_splitting_series_preserves_positions_and_seasonal_differences(
    spark, awkward_data, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    segment_months_df = Dataset(spark, awkward_data)["segment_months"]
    indexed_df = series.index_series(segment_months_df, SEGMENTS, rows_per_window=20)
    assert_same_rows(indexed_df, series.index_series(segment_months_df, SEGMENTS))
    columns, expected = duck.run_sql(
        awkward_data, all_statements()["seasonal_difference"]
    )
    differenced_df = series.seasonal_difference(
        indexed_df, SEGMENTS, rows_per_window=20
    )
    assert_same_rows(differenced_df.select(*dict(columns)), expected)


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_duplicate_rows_get_consecutive_positions_across_tasks(spark, setting, keys):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "int(NULL) AS key", "DATE'2020-01-01' AS month", "5 AS value"
    )
    indexed_df = series.index_series(
        duplicates_df, SeriesSpec(keys, "month", "value"), rows_per_window=100
    )
    rows = indexed_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.pos for row in rows) == list(range(4000))
    assert {row.length for row in rows} == {4000}
    assert len({row.task for row in rows}) > 3


def test_rows_are_sorted_by_period(spark, awkward_data):
    _, expected = duck.run_sql(awkward_data, all_statements()["order_by_period"])
    assert queries.order_by_period(spark, awkward_data).collect() == expected


def test_history_is_single_csv_with_header_sorted_by_month(spark, tmp_path):
    schema = (
        "data_movimentacao date, admissoes bigint, desligamentos bigint, saldo bigint"
    )
    monthly_rows = [(date(2010, 2, 1), 1, 3, -2), (date(2010, 1, 1), 5, 1, 4)]
    path = tmp_path / "history.csv"
    write_history(spark.createDataFrame([], schema), str(path))
    assert read_history(spark, str(path)).isEmpty()
    write_history(spark.createDataFrame(monthly_rows, schema), str(path))
    assert list(tmp_path.iterdir()) == [path]
    assert path.read_text().splitlines() == [
        ",data_movimentacao,admissoes,desligamentos,saldo",
        "0,2010-01-01,5,1,4",
        "1,2010-02-01,1,3,-2",
    ]
    assert read_history(spark, str(path)).collect() == [
        (date(2010, 1, 1), 4),
        (date(2010, 2, 1), -2),
    ]
