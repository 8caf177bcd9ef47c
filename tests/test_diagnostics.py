"""Compare stationarity tests and correlograms with textbook reference implementations."""

from datetime import date

import numpy as np
import pytest

from jobtide.kernels import correlation
from jobtide.kernels.panel import Panel
from jobtide.kernels.unit_root import p_value
from jobtide.operators import diagnostics
from jobtide.operators.series import SeriesSpec
from jobtide.operators.series_set import SeriesSet
from jobtide.plans.dataset import Dataset
from jobtide.plans.series import queries
from tests.support import statistics
from tests.support.balances import national_series
from tests.support.frames import assert_same_rows


def test_adf_test(spark, data_dir):
    expected = [
        (key, *statistics.augmented_dickey_fuller(series))
        for key, series in statistics.load_segments(data_dir).items()
    ]
    assert_same_rows(queries.adf_test(spark, data_dir), expected)


def test_national_stationarity_test(spark, data_dir):
    expected = statistics.augmented_dickey_fuller(national_series(data_dir))
    assert_same_rows(queries.national_stationarity_test(spark, data_dir), [expected])


def test_pacf(spark, data_dir):
    regular_series = {
        key: series
        for key, series in statistics.load_segments(data_dir).items()
        if series.is_regular
    }
    expected = [
        (key, *point)
        for key, series in regular_series.items()
        for point in statistics.reference_correlograms(series.y)["pacf"]
    ]
    assert_same_rows(queries.pacf(spark, data_dir), expected)


def test_national_correlograms(spark, data_dir):
    correlograms = statistics.reference_correlograms(national_series(data_dir).y)
    expected = [
        (kind, lag, value, band)
        for kind, points in correlograms.items()
        for lag, _, value, band in points
    ]
    assert_same_rows(queries.national_correlograms(spark, data_dir), expected)


def test_lake_diagnostics(spark, data_dir):
    series = national_series(data_dir)
    status, _, statistic, p, lags, *_ = statistics.augmented_dickey_fuller(series)
    expected = (
        [("adf", lags, statistic, None), ("adf_p", lags, p, None)]
        if status == "ok"
        else []
    )
    for kind, points in statistics.reference_correlograms(series.y).items():
        expected += [(kind, lag, value, band) for lag, _, value, band in points]
    assert_same_rows(queries.lake_diagnostics(spark, data_dir), expected)


def test_differencing_order_search(spark, data_dir):
    expected = []
    for key, series in statistics.load_segments(data_dir).items():
        for diff_order in range(3 if series.is_regular and len(series.y) >= 60 else 0):
            differenced = np.diff(series.y[12:] - series.y[:-12], diff_order)
            statistic, _ = statistics.fit_adf_regression(differenced, 12, 13) or (
                None,
                None,
            )
            is_stationary = None if statistic is None else statistic <= -2.86
            is_final = is_stationary is not False or diff_order == 2
            expected.append(
                (
                    key,
                    diff_order,
                    len(differenced) - 13,
                    statistic,
                    is_stationary,
                    is_final,
                )
            )
            if is_final:
                break
    assert_same_rows(queries.differencing_order_search(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-30, 0), (3, 1)],
)
def test_p_values_at_published_critical_values(statistic, expected):
    assert p_value(statistic) == pytest.approx(expected, rel=0.02)


def test_acf_and_pacf_of_linear_trend():
    trend_args = Panel.of([[1, 2, 3, 4, 5]]), np.array([4])
    assert correlation.autocorrelations(*trend_args)["coefficients"][
        0
    ] == pytest.approx([1, 0.4, -0.1, -0.4, -0.4])
    pacf = correlation.partial_autocorrelations(*trend_args)["coefficients"][0]
    assert pacf[:3] == pytest.approx([1, 0.4, -0.309524], abs=1e-6)


def test_white_noise_is_stationary_and_random_walk_is_not(spark):
    noise = np.random.default_rng(1).normal(size=300)
    rows = [
        (kind, None, statistics.add_months(date(1990, 1, 1), offset), float(value))
        for kind, values in (("noise", noise), ("walk", noise.cumsum()))
        for offset, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "kind string, other int, month date, value double")
    adf_df = diagnostics.adf_test(
        SeriesSet.from_rows(df, SeriesSpec(("kind", "other"), "month", "value"))
    )
    assert {row.kind: row.stationary for row in adf_df.collect()} == {
        "noise": True,
        "walk": False,
    }


def test_every_series_is_either_analysed_or_skipped_with_a_reason(spark, awkward_data):
    acf_df, skipped_df = diagnostics.acf(Dataset(spark, awkward_data).segment_series())
    skip_reasons = {row.segment_id: row.reason for row in skipped_df.collect()}
    assert skip_reasons == {
        9: "short",
        10: "short",
        11: "short",
        12: "flat",
        15: "irregular",
        16: "irregular",
        17: "short",
    }
    assert {row.segment_id for row in acf_df.collect()} == set(
        statistics.load_segments(awkward_data)
    ) - set(skip_reasons)
