"""Bounded exponential churn-curve fits against a brute-force search."""

import math

import numpy as np
import pytest

from viewpulse.operators import curves
from viewpulse.plans import curve_jobs


def _brute_sse(x, y):
    x, y = np.array(x), np.array(y)
    grid = np.linspace(0, 1, 201)
    best = math.inf
    for b in np.linspace(-5, 0, 1001):
        z = np.exp(b * x)
        pred = grid[:, None, None] * z[None, None, :] + grid[None, :, None]
        best = min(best, float(((pred - y) ** 2).sum(-1).min()))
    return best


def _points(spark, groups):
    rows = [(g, float(x), float(y)) for g, pts in groups.items() for x, y in pts]
    return spark.createDataFrame(rows, "grp string, x double, y double")


def test_recovers_a_known_curve_and_respects_bounds(spark):
    xs = [0.5, 1.5, 3.5, 7.5, 15, 35, 75]
    exact = [(x, 0.3 * math.exp(-0.4 * x) + 0.05) for x in xs]
    rising = [(x, min(1.0, 0.02 * x)) for x in xs]                 # no decaying fit: bounds bind
    tiny = [(1.0, 0.2), (2.0, 0.1)]                                 # fewer than 3 points: left out
    got = {r.grp: r for r in curves.fit_exp_decay(
        _points(spark, {"exact": exact, "rising": rising, "tiny": tiny})).collect()}
    assert set(got) == {"exact", "rising"}
    e = got["exact"]
    assert e.points == 7
    assert e.a == pytest.approx(0.3, abs=1e-3) and e.b == pytest.approx(-0.4, abs=1e-3)
    assert e.c == pytest.approx(0.05, abs=1e-3) and e.sse < 1e-9
    r = got["rising"]
    assert 0 <= r.a <= 1 and -5 <= r.b <= 0 and 0 <= r.c <= 1
    best = _brute_sse(*zip(*rising))
    assert r.sse <= best * 1.01 + 1e-9


def test_fit_on_churn_bins_is_near_best(spark, small_dir):
    pts = curve_jobs.churn_curve_points(spark, small_dir).cache()
    fits = curves.fit_exp_decay(pts).collect()
    assert fits
    for f in fits:
        rows = [(r.x, r.y) for r in pts.filter(pts.grp == f.grp).collect()]
        assert f.points == len(rows) >= 3
        assert f.sse <= _brute_sse(*zip(*rows)) * 1.01 + 1e-9


def test_slope_point_is_the_first_grid_point_below_the_share(spark):
    fits = spark.createDataFrame([("g", 0.3, -0.4, 0.05), ("flat", 0.0, -1.0, 0.1)], "grp string, a double, "
                                                                                      "b double, c double")
    got = {r.grp: r.slope_point for r in curves.slope_point(fits).collect()}
    assert got["flat"] is None
    x = got["g"]
    ratio = lambda v: math.exp(-0.4 * (v - 1))                     # slope(v) / slope(1)
    assert ratio(x) < 1 / 50 <= ratio(x - 0.5)


def test_fit_takes_its_points_once(spark):
    taken = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            taken.add(len(frame))
            yield frame

    points = _points(spark, {"g": [(x, 0.3 * math.exp(-0.4 * x)) for x in (0.5, 1.5, 3.5, 7.5)]})
    assert len(curves.fit_exp_decay(points.mapInPandas(counted, points.schema)).collect()) == 1
    assert taken.value == 4


def test_slope_point_job_reads_no_reports_after_its_fit(spark, empty_dir):
    assert "heartbeat_id" not in curve_jobs.decay_slope_point(spark, empty_dir)._jdf.queryExecution().executedPlan().toString()
