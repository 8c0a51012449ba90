"""Reach, forecast-metric and interval jobs against independent SQL answers."""

import pytest

from conftest import assert_same, duck
from viewpulse.operators import forecast, intervals, reach
from viewpulse.plans import reach_jobs

CASES = [
    (reach_jobs.title_reach_daily, reach.TITLE_REACH_DAILY_SQL),
    (reach_jobs.daily_viewers, reach.DAILY_VIEWERS_SQL),
    (reach_jobs.hours_ranking, reach.HOURS_RANKING_SQL),
    (reach_jobs.user_days_build, reach.USER_DAYS_SQL),
    (reach_jobs.active_base_cumulative, reach.ACTIVE_BASE_CUMULATIVE_SQL),
    (reach_jobs.pct_actives_daily, reach.PCT_ACTIVES_DAILY_SQL),
    (reach_jobs.title_type_label, forecast.TITLE_TYPE_LABEL_SQL),
    (reach_jobs.decay_multipliers, forecast.DECAY_MULTIPLIERS_SQL),
    (reach_jobs.first_offered_levels, intervals.FIRST_OFFERED_LEVELS_SQL),
    (reach_jobs.merge_offer_windows, intervals.MERGE_OFFER_WINDOWS_SQL),
    (reach_jobs.subs_in_window, intervals.SUBS_IN_WINDOW_SQL),
    (reach_jobs.decay_forecast, forecast.DECAY_FORECAST_SQL),
    (reach_jobs.decay_backtest, forecast.DECAY_BACKTEST_SQL),
    (reach_jobs.forecast_errors, forecast.FORECAST_ERRORS_SQL),
    (reach_jobs.day_ratio_profile, forecast.DAY_RATIO_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_cumulative_viewers_never_fall(spark, small_dir):
    rows = reach_jobs.title_reach_daily(spark, small_dir).orderBy("show_key", "local_date").collect()
    last = {}
    for r in rows:
        assert r.cumulative_viewers >= last.get(r.show_key, 0)
        assert r.first_viewers <= r.viewers
        last[r.show_key] = r.cumulative_viewers


def test_approx_reach_close_to_exact(spark, small_dir):
    exact = {(r.show_key, r.local_date): r for r in reach_jobs.title_reach_daily(spark, small_dir).collect()}
    approx = reach_jobs.approx_daily_reach(spark, small_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.show_key, r.local_date)]
        assert r.plays == e.plays and abs(r.hours - e.hours) < 1e-6
        assert abs(r.viewers_est - e.viewers) <= 0.05 * e.viewers + 10


def test_approx_reach_holds_sketches_that_grow(spark, small_dir):
    # Registers of a fixed size are columns of a plain hash aggregate: some 13 kB for every show-day.
    plan = reach_jobs.approx_daily_reach(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate(keys=[show_key" in plan
