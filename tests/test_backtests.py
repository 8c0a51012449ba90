"""The value back-test against SQL, and the churn curve forms against dense searches."""

import numpy as np
import pytest

from conftest import assert_same, duck
from viewpulse.operators import curve_forms
from viewpulse.plans import churn_jobs


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_value_backtest_matches_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_same(churn_jobs.value_churn_backtest(spark, base_dir), duck(base_dir), churn_jobs.VALUE_CHURN_BACKTEST_SQL)


def _errors(points, form, a, b):
    x, y = (np.array(v)[:, None, None] for v in zip(*points))
    fitted = x / (x + a) ** b if form == "hill" else a / (a + x)
    return ((fitted - y) ** 2).sum(axis=0)


@pytest.mark.parametrize("points", [
    [(float(x), x / (x + 3.0) ** 1.7) for x in range(1, 30)],
    [(float(x), 4.0 / (4.0 + x)) for x in range(1, 12)],
    [(1.0, 0.2), (2.0, 0.0), (3.0, 0.4), (7.0, 0.1), (40.0, 1.0)],
    [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)],
], ids=["hill", "hyperbola", "scattered", "no churn"])
def test_no_grid_point_fits_better(spark, points):
    rows = {r.form: r for r in curve_forms.churn_curve_forms(spark.createDataFrame(points, "x double, y double")).collect()}
    assert set(rows) == {"hill", "hyperbola", "exponential"} and {r.points for r in rows.values()} == {len(points)}
    a, b = np.meshgrid(np.concatenate(([0], np.geomspace(0.01, 100, 300))), np.linspace(0, 10, 501))
    assert rows["hill"].sse <= 1.01 * _errors(points, "hill", a, b).min() + 1e-9
    assert rows["hyperbola"].sse <= 1.01 * _errors(points, "hyperbola", np.geomspace(1e-9, 1e9, 5000)[None, :], None).min() + 1e-9


def test_two_points_are_too_few(spark):
    assert curve_forms.churn_curve_forms(spark.createDataFrame([(1.0, 0.5), (2.0, 0.4)], "x double, y double")).count() == 0
