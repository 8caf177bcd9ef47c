"""Shared assertions for forecast tests."""

import math

import pytest

from tests.support.statistics import (
    Series,
    assert_local_maximum,
    conditional_forecast,
    get_coefficients,
)


def approx_for_series(expected, y):
    """Match `expected` to within 1e-6 of the series' standard deviation plus one ULP of its largest magnitude."""
    return pytest.approx(expected, abs=1e-6 * y.std() + math.ulp(abs(y).max()))


def assert_timeline(rows, series: Series, start: int = 0) -> None:
    """Assert that rows span `start` to 35 months past the series' end, with predictions from its last 3 months on."""
    y = series.y
    coefficients = get_coefficients(rows[0])
    assert [row.data_movimentacao for row in rows] == [
        series.month(i) for i in range(start, len(y) + 35)
    ]
    assert [row.saldo for row in rows] == [*y[start:], *[None] * 35]
    assert len({tuple(get_coefficients(row)) for row in rows}) == 1
    if series.status == "ok":
        assert_local_maximum(y, coefficients)
        expected = [
            *[None] * (len(y) - 3),
            *conditional_forecast(y[:-3], coefficients, 38)[0],
        ]
        assert [row.previsao for row in rows] == approx_for_series(expected[start:], y)
    else:
        assert {*coefficients, *(row.previsao for row in rows)} == {None}
