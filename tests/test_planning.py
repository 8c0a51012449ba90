"""Forecasts for shows that are not out yet against simple baselines, and budget plans against a full listing."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewpulse.models import prelaunch
from viewpulse.operators import budgets
from viewpulse.plans import planning_jobs


def test_reach_before_launch_is_no_worse_than_the_mean(spark, data_dir, tmp_path):
    rows = planning_jobs.prelaunch_reach_forecast(spark, data_dir, str(tmp_path)).toPandas()
    known, error, plain = rows[rows.actual.notna()], 0.0, 0.0
    assert rows.show_key.is_unique and rows.actual.isna().any()
    for row in known.itertuples():
        earlier = known[(known.launch_date <= row.launch_date) & (known.show_key != row.show_key)].actual
        assert np.isnan(row.predicted) == (len(earlier) < prelaunch.LEAST_SHOWS)
        if len(earlier) >= prelaunch.LEAST_SHOWS:
            error, plain = error + abs(row.predicted - row.actual), plain + abs(earlier.mean() - row.actual)
    assert 0 < error <= plain
    assert spark.read.parquet(f"{tmp_path}/importances").count() > 5


def test_running_sums_equal_a_regression_per_show(spark):
    """A show's own outcome and later ones must not matter."""
    rng, rows = random.Random(3), []
    for i in range(40):
        medal = rng.choice(["Gold", "Silver", None])
        rows.append((f"s{i}", f"2024-01-{1 + i // 2:02d}", None if i % 9 == 0 else 5.0 * (medal == "Gold") + rng.random(), medal, "c", rng.choice("xy"), 1 + i % 3, 0, 1e6 * (i % 2)))
    shows = spark.createDataFrame(rows, "show_key string, launch_date string, actual double, medal string, content_category string, genre string, "
                                        "season_number int, earlier_seasons int, budget double").withColumn("launch_date", F.to_date("launch_date"))
    found = {r.show_key: r.predicted for r in prelaunch.forecast_reach(shows).collect()}
    features = {r.show_key: r.features for r in prelaunch.named_features(shows).collect()}
    for key, date, *_ in rows:
        learned = [r for r in rows if r[1] <= date and r[0] != key and r[2] is not None]
        if len(learned) < prelaunch.LEAST_SHOWS:
            assert found[key] is None
            continue
        names = sorted({n for r in learned for n in features[r[0]]})
        x = np.array([[features[r[0]].get(n, 0.0) for n in names] for r in learned])
        ridge = np.diag([1e-6 if n == "any show" else prelaunch.PENALTY for n in names])
        weights = np.linalg.solve(x.T @ x + ridge, x.T @ np.log1p([r[2] for r in learned]))
        own = sum(features[key].get(n, 0.0) * w for n, w in zip(names, weights))
        assert found[key] == pytest.approx(float(np.clip(np.expm1(own), 0, 100)), abs=1e-6)


def test_segment_forecasts(spark, small_dir, tmp_path):
    rows = planning_jobs.segment_slate_forecast(spark, small_dir, str(tmp_path)).toPandas()
    assert not rows.duplicated(["show_key", "segment"]).any() and rows.predicted.between(0, 100).all()
    assert (rows.sort_values(["show_key", "segment_rank"]).groupby("show_key").predicted.diff().dropna() <= 0).all()
    seen = spark.read.parquet(f"{tmp_path}/held_out").toPandas()
    mean = seen.groupby("segment", dropna=False).pct_viewers.transform("mean")
    assert seen.error.abs().mean() <= (seen.pct_viewers - mean).abs().mean()


@pytest.mark.parametrize("discount", [0.8, 1.0])
def test_best_plan_equals_a_full_listing(spark, discount):
    kinds = [{"pillar": "a", "medal": "Gold", "cost": 5.0, "hours": 3.0}, {"pillar": "a", "medal": "Silver", "cost": 2.0, "hours": 1.3},
             {"pillar": "b", "medal": "Gold", "cost": 3.0, "hours": 2.0}, {"pillar": "b", "medal": "Silver", "cost": 9.0, "hours": 0.0}]
    listed = [(sum(n * k["cost"] for n, k in zip(plan, kinds)), sum(k["hours"] * sum(discount ** i for i in range(n)) for n, k in zip(plan, kinds)))
              for plan in itertools.product(range(12), repeat=3)]
    found = budgets.best_plans(spark, kinds, 20.0, discount, steps=20).collect()
    assert max(r.added_hours for r in found) == pytest.approx(max(h for c, h in listed if c <= 20))
    for r in found:
        assert r.added_hours == pytest.approx(max(h for c, h in listed if c == r.spent))
        assert sum(x.titles * next(k["cost"] for k in kinds if (k["pillar"], k["medal"]) == (x.pillar, x.medal)) for x in r.titles) == r.spent
