"""Check that fits are local maxima of the dense likelihood and that forecasts match the fitted coefficients."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.kernels import arma, smoothing
from jobtide.kernels.panel import Panel
from jobtide.operators import forecasting
from jobtide.operators.series_set import SeriesSet
from jobtide.plans.dataset import SEGMENTS, Dataset
from jobtide.plans.forecasts import queries
from jobtide.plans.statements import all_statements
from tests.support import duck, statistics
from tests.support.balances import load_balance_changes, national_series
from tests.support.forecasts import assert_timeline, approx_for_series
from tests.support.frames import assert_same_rows, collect_by_key
from tests.support.statistics import (
    assert_local_maximum,
    conditional_forecast,
    get_coefficients,
)

REFERENCE_MODEL = np.array([0.3, -0.6, 0.1, -0.7])


def collect_by_segment(df, data_dir, *order_by):
    """Return (series, rows) for each segment, asserting that exactly the segments with status "ok" have rows."""
    eligible_series = {
        key: series
        for key, series in statistics.load_segments(data_dir).items()
        if series.status == "ok"
    }
    groups = collect_by_key(df, "segment_id", *order_by)
    assert eligible_series and set(groups) == set(eligible_series)
    return [(eligible_series[key], rows) for key, rows in groups.items()]


def test_fit(spark, data_dir):
    segments = statistics.load_segments(data_dir)
    rows = queries.sarima_fit(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (key, series.status, len(series.y)) for key, series in segments.items()
    )
    for row in rows:
        if row.status == "ok":
            y = segments[row.segment_id].y
            assert_local_maximum(y, get_coefficients(row))
            assert (row.loglik, row.sigma2) == pytest.approx(
                statistics.likelihood(y, get_coefficients(row))
            )
        else:
            assert set(row[3:]) == {None}


def test_coefficient_bound_is_configurable_and_non_convergence_is_reported(
    spark, sample_data
):
    series = Dataset(spark, sample_data).segment_series()
    fits = (
        forecasting.fit_models(series.with_limits(bound=0.999))
        .filter("status = 'ok'")
        .collect()
    )
    assert max(abs(get_coefficients(row)).max() for row in fits) == pytest.approx(
        0.999, abs=1e-4
    )
    forecast_df, skipped_df = forecasting.forecast(
        series.with_limits(steps=1, restarts=1)
    )
    unconverged_ids = {
        row.segment_id for row in skipped_df.collect() if row.reason == "unconverged"
    }
    assert (
        unconverged_ids
        and {row.segment_id for row in forecast_df.collect()}
        == {row.segment_id for row in fits} - unconverged_ids
    )


def test_fit_recovers_coefficients_of_long_simulated_series():
    true_coefficients = np.array([0.5, -0.2, 0.3, -0.7])
    simulated = np.linalg.cholesky(
        statistics.covariance_matrix(true_coefficients, 2400)
    ) @ np.random.default_rng(3).normal(size=2400)
    fitted = arma.fit(Panel.of([5 * simulated]))
    assert get_coefficients(fitted).ravel() == pytest.approx(true_coefficients, abs=0.1)
    assert fitted["sigma2"] == pytest.approx([25], rel=0.1)


def test_fit_does_not_depend_on_row_order_or_batch_size(spark, sample_data, setting):
    baseline = sorted(queries.sarima_fit(spark, sample_data).collect())
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    reordered_df = Dataset(spark, sample_data)["segment_months"].orderBy(
        F.xxhash64("saldo")
    )
    assert (
        sorted(
            forecasting.fit_models(
                SeriesSet.from_rows(reordered_df, SEGMENTS)
            ).collect()
        )
        == baseline
    )


def test_backtest(spark, data_dir):
    for series, rows in collect_by_segment(
        queries.sarima_backtest(spark, data_dir), data_dir, "pos"
    ):
        y = series.y
        coefficients = get_coefficients(rows[0])
        assert_local_maximum(y, coefficients)
        assert [(row.pos, row.data_movimentacao, row.saldo) for row in rows] == list(
            zip(range(len(y)), *series)
        )
        expected = [
            *[None] * 130,
            *conditional_forecast(y[:130], coefficients, 20)[0],
            *[None] * len(y),
        ]
        assert [row.previsao for row in rows] == approx_for_series(
            expected[: len(y)], y
        )


def test_forecast(spark, data_dir):
    for series, rows in collect_by_segment(
        queries.sarima_forecast(spark, data_dir), data_dir, "pos"
    ):
        start = len(series.y) - 3
        assert [row.pos for row in rows] == list(range(start, start + 38))
        assert_timeline(rows, series, start)


def test_given_model_forecast(spark, data_dir):
    for series, rows in collect_by_segment(
        queries.sarima_given_model_forecast(spark, data_dir), data_dir, "horizon"
    ):
        mean, std_error = conditional_forecast(series.y, REFERENCE_MODEL, 35)
        assert [row[1:3] for row in rows] == [
            (step + 1, series.month(len(series.y) + step)) for step in range(35)
        ]
        assert [row.previsao for row in rows] == approx_for_series(list(mean), series.y)
        assert [row.std_error for row in rows] == pytest.approx(std_error)


def test_given_model_must_be_stationary(spark, awkward_data):
    with pytest.raises(ValueError, match="between -1 and 1"):
        forecasting.forecast_from_coefficients(
            Dataset(spark, awkward_data).segment_series(),
            {"ar": 1, "ma": 0, "sar": 0, "sma": 0},
        )


def test_refresh_forecast_applies_stored_models_to_new_observations(
    spark, awkward_data
):
    full_df = Dataset(spark, awkward_data)["segment_months"]
    train_df = full_df.filter(
        "data_movimentacao < DATE'2014-01-01' AND segment_id != 1"
    )
    models_df = forecasting.fit_models(SeriesSet.from_rows(train_df, SEGMENTS))
    refreshed_df, skipped_df = forecasting.refresh_forecast(
        SeriesSet.from_rows(full_df, SEGMENTS), models_df
    )
    assert (1, "no_model", 135) in skipped_df.collect()
    y = statistics.load_segments(awkward_data)[0].y
    coefficients = get_coefficients(models_df.filter("segment_id = 0").first())
    predicted = [
        row.previsao for row in collect_by_key(refreshed_df, "segment_id", "horizon")[0]
    ]
    assert predicted == approx_for_series(
        list(conditional_forecast(y, coefficients, 35)[0]), y
    )


def test_align_forecast(spark, awkward_data):
    forecasts = queries.sarima_given_model_forecast(spark, awkward_data).collect()
    predicted = {
        (row.segment_id, row.data_movimentacao): (row.previsao, row.std_error)
        for row in forecasts
    }
    _, calendar_rows = duck.run_sql(awkward_data, all_statements()["extend_calendar"])
    expected = [
        (*row, *predicted.get((row[0], row[2].replace(day=1)), (None, None)))
        for row in calendar_rows
    ]
    assert_same_rows(queries.align_forecast(spark, awkward_data), expected)


def test_rolling_evaluation(spark, data_dir):
    segments = statistics.load_segments(data_dir)
    rows = queries.sarima_rolling_evaluation(spark, data_dir).collect()
    origins = [
        (key, len(series.y) - offset)
        for key, series in segments.items()
        if series.is_regular
        for offset in (36, 24, 12)
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        origin for origin in origins if origin[1] >= 40
    )
    for row in rows:
        dates, y = segments[row.segment_id]
        train = y[: row.train_months]
        holdout = y[row.train_months :][:12]
        assert row.first_month == dates[row.train_months]
        assert row.naive_mae == pytest.approx(abs(holdout - train[-12:]).mean())
        if statistics.seasonal_and_first_difference(train).any():
            assert_local_maximum(train, get_coefficients(row))
            assert row.model_mae == approx_for_series(
                abs(
                    holdout - conditional_forecast(train, get_coefficients(row), 12)[0]
                ).mean(),
                y,
            )
        else:
            assert set(row[4:]) == {None}


def test_model_usually_beats_seasonal_naive_baseline(spark, sample_data):
    rows = queries.sarima_rolling_evaluation(spark, sample_data).dropna().collect()
    assert np.median([row.model_mae / row.naive_mae for row in rows]) < 1


def test_order_selection(spark, data_dir):
    candidates_df = queries.sarima_order_selection(spark, data_dir)
    for series, rows in collect_by_segment(
        candidates_df, data_dir, "p", "q", "seasonal_p", "seasonal_q"
    ):
        assert [row[1:5] for row in rows] == list(product((0, 1), repeat=4))
        assert [row for row in rows if row.is_best] == [
            min(rows, key=lambda row: row.aic)
        ]
        for row in rows:
            orders, coefficients = np.array(row[1:5]), get_coefficients(row)
            assert not coefficients[orders == 0].any()
            assert_local_maximum(series.y, coefficients, free=np.flatnonzero(orders))
            assert row.loglik == pytest.approx(
                statistics.likelihood(series.y, coefficients)[0]
            )
            assert row.aic == pytest.approx(2 * (1 + orders.sum() - row.loglik))
            assert all(
                other.loglik <= row.loglik + 1e-9
                for other in rows
                if (other[1:5] <= orders).all()
            )


def test_best_model_forecast(spark, awkward_data):
    selected = (
        queries.sarima_order_selection(spark, awkward_data).filter("is_best").collect()
    )
    best_models = {
        row.segment_id: (*row[1:5], *get_coefficients(row)) for row in selected
    }
    for series, rows in collect_by_segment(
        queries.sarima_best_model_forecast(spark, awkward_data), awkward_data, "horizon"
    ):
        assert {row[5:] for row in rows} == {best_models[rows[0].segment_id]}
        mean, std_error = conditional_forecast(series.y, get_coefficients(rows[0]), 35)
        assert [row.previsao for row in rows] == approx_for_series(list(mean), series.y)
        assert [row.std_error for row in rows] == pytest.approx(std_error)


def test_method_comparison(spark, awkward_data):
    segments = statistics.load_segments(awkward_data)
    folds_by_segment = collect_by_key(
        queries.sarima_rolling_evaluation(spark, awkward_data), "segment_id"
    )
    rows = queries.forecast_method_comparison(spark, awkward_data).collect()
    assert {row.segment_id: row.origins for row in rows} == {
        key: len(folds) for key, folds in folds_by_segment.items()
    }

    def compute_holt_winters_mae(y, train_size):
        fitted = smoothing.fit_and_predict(Panel.of([y[:train_size]]), horizon=1)
        _, predicted = statistics.holt_winters_forecast(
            y[:train_size] - y[0],
            *(fitted[name][0] for name in smoothing.SMOOTHING_PARAMETERS),
            12,
        )
        return abs(y[train_size : train_size + 12] - y[0] - predicted).mean()

    for row in rows:
        y, folds = segments[row.segment_id].y, folds_by_segment[row.segment_id]
        sarima_maes = [fold.model_mae for fold in folds if fold.model_mae is not None]
        assert row.naive_mae == pytest.approx(
            np.mean([fold.naive_mae for fold in folds])
        )
        assert row.sarima_mae == (
            pytest.approx(np.mean(sarima_maes)) if sarima_maes else None
        )
        assert row.holt_winters_mae == approx_for_series(
            np.mean([compute_holt_winters_mae(y, fold.train_months) for fold in folds]),
            y,
        )
        assert row[f"{row.best_method}_mae"] == min(
            mae for mae in row[2:5] if mae is not None
        )


def test_residual_check(spark, data_dir):
    for series, (row,) in collect_by_segment(
        queries.sarima_residual_check(spark, data_dir), data_dir
    ):
        residuals, _ = statistics.standardized_residuals(
            series.y, get_coefficients(row)
        )
        acf, m = statistics.autocorrelations(residuals, 24), len(residuals)
        ljung_box = m * (m + 2) * sum(acf[lag] ** 2 / (m - lag) for lag in range(1, 25))
        assert (row.m, row.ljung_box, row.adequate) == (
            m,
            pytest.approx(ljung_box),
            ljung_box <= 31.41,
        )
        assert row.worst_month == series.dates[13 + abs(residuals).argmax()]


def test_holt_winters(spark, data_dir):
    segments = {
        key: series
        for key, series in statistics.load_segments(data_dir).items()
        if series.status in ("ok", "flat")
    }
    groups = collect_by_key(
        queries.holt_winters_forecast(spark, data_dir), "segment_id", "horizon"
    )
    assert set(groups) == set(segments)
    for key, rows in groups.items():
        y, smoothing_params = segments[key].y, (
            rows[0].alpha,
            rows[0].beta,
            rows[0].gamma,
        )
        sse, expected = statistics.holt_winters_forecast(
            y - y[0], *smoothing_params, horizon=35
        )
        best_grid_sse = min(
            statistics.holt_winters_forecast(y - y[0], *point)[0]
            for point in product((0.1, 0.3, 0.5, 0.7, 0.9), repeat=3)
        )
        assert all(0 <= param <= 1 for param in smoothing_params)
        assert rows[0].sse == pytest.approx(
            sse, rel=1e-9, abs=1e-9
        ) and sse <= best_grid_sse * (1 + 1e-12)
        assert [row.data_movimentacao for row in rows] == [
            segments[key].month(len(y) + step) for step in range(35)
        ]
        assert [row.previsao for row in rows] == approx_for_series(
            list(expected + y[0]), y
        )


def test_national_forecast(spark, data_dir):
    series = national_series(data_dir)
    rows = sorted(queries.national_balance_forecast(spark, data_dir).collect())
    assert [row.pos for row in rows] == list(range(len(series.y) + 35))
    assert_timeline(rows, series)
    backtest = [
        *[None] * 130,
        *conditional_forecast(series.y[:130], get_coefficients(rows[0]), 20)[0],
        *[None] * len(rows),
    ]
    assert [row.backtest for row in rows] == approx_for_series(
        backtest[: len(rows)], series.y
    )


def test_backtest_window_can_extend_past_last_observation(spark, awkward_data):
    series = Dataset(spark, awkward_data).segment_series()
    rows = collect_by_key(
        forecasting.forecast_with_history(series, backtest_at=range(60, 70)),
        "segment_id",
        "pos",
    )[4]
    y = statistics.load_segments(awkward_data)[4].y
    expected = [
        *[None] * 60,
        *conditional_forecast(y, get_coefficients(rows[0]), 70 - len(y))[0][-10:],
        *[None] * 17,
    ]
    assert [row.backtest for row in rows] == approx_for_series(expected, y)


def test_state_forecast(spark, data_dir):
    series_by_state = statistics.build_monthly_series(
        load_balance_changes(data_dir, "uf")
    )
    groups = collect_by_key(
        queries.state_balance_forecast(spark, data_dir), "uf", "data_movimentacao"
    )
    assert set(groups) == set(series_by_state)
    for state, rows in groups.items():
        assert_timeline(rows, series_by_state[state])


def test_coherent_forecast(spark, data_dir):
    changes = load_balance_changes(data_dir, "uf")
    all_series = statistics.build_monthly_series(
        changes + [(None, day, sign) for _, day, sign in changes]
    )
    groups = collect_by_key(
        queries.coherent_state_forecast(spark, data_dir), "uf", "data_movimentacao"
    )
    assert set(groups) == set(all_series)
    base, reconciled = (
        {key: np.array([row[index] for row in rows]) for key, rows in groups.items()}
        for index in (2, 3)
    )
    adjustment = (2 * base[None] - sum(base.values())) / len(groups)
    for key, series in all_series.items():
        coefficients = get_coefficients(groups[key][0])
        assert_local_maximum(series.y, coefficients)
        assert [row.data_movimentacao for row in groups[key]] == [
            series.month(len(series.y) + step) for step in range(35)
        ]
        assert base[key] == approx_for_series(
            conditional_forecast(series.y, coefficients, 35)[0], series.y
        )
        assert reconciled[key] == pytest.approx(
            base[key] + (-adjustment if key is None else adjustment), abs=1e-9
        )
    assert sum(reconciled.values()) == pytest.approx(2 * reconciled[None], abs=1e-9)


def test_municipality_outlook(spark, data_dir):
    changes = load_balance_changes(data_dir, "municipio")
    series_by_location = statistics.build_monthly_series(changes)
    active_months = {(key, day) for key, day, _ in changes}
    groups = collect_by_key(
        queries.municipality_annual_outlook(spark, data_dir), "localizacao_id", "ano"
    )
    assert set(groups) == set(series_by_location)
    for key, rows in groups.items():
        (dates, y), status = series_by_location[key], series_by_location[key].status
        active_month_count = sum((key, day) in active_months for day in dates)
        status = "sparse" if 2 * active_month_count < len(y) else status
        assert [row[1:5] for row in rows] == [
            (dates[-1].year + years_ahead, status, active_month_count, y[-12:].sum())
            for years_ahead in (1, 2)
        ]
        if status == "ok":
            assert_local_maximum(y, get_coefficients(rows[0]))
            mean, _ = conditional_forecast(
                y, get_coefficients(rows[0]), 36 - dates[-1].month
            )
            assert [row.previsao for row in rows] == approx_for_series(
                [mean[-24:-12].sum(), mean[-12:].sum()], y
            )
        else:
            assert {value for row in rows for value in row[5:]} == {None}
