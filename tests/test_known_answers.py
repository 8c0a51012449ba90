"""Operators whose answers can be worked out by hand, planted, or stated in SQL."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from viewpulse.functions.columns import probability_change
from viewpulse.models import causal
from viewpulse.operators import curves, forecast, intervals, titles
from viewpulse.plans import reach_jobs, title_jobs


@pytest.mark.parametrize(("job", "sql"), [(reach_jobs.platform_clock_reach, intervals.PLATFORM_CLOCK_SQL),
                                          (title_jobs.season_release_years, titles.SEASON_RELEASE_YEARS_SQL)])
def test_jobs_equal_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_error_interval_by_hand(spark):
    errors = [(1, 28, float(x)) for x in (1, 2, 3, 4)] + [(1, 28, None), (2, 28, 5.0)]  # one error alone has no interval
    found = {r.confidence: r for r in forecast.error_interval(spark.createDataFrame(errors, "start_day int, target_day int, pct_error double")).collect()}
    for confidence, t in ((0.95, 3.182446), (0.99, 5.840909)):  # of Student's distribution with three degrees of freedom
        r, sem = found[confidence], math.sqrt(5 / 3) / 2
        assert (r.n, r.mean_error, r.coverage) == (4, 2.5, 1.0)
        assert (r.lower, r.upper) == pytest.approx((2.5 - t * sem, 2.5 + t * sem), rel=1e-4)
    assert len(found) == 2


def test_churn_impact_by_hand(spark):
    fit = spark.createDataFrame([(0.1, -0.5, 0.02)], "a double, b double, c double")
    viewing = spark.createDataFrame([(1.0,), (3.0,)], "hours_total double")
    shows = spark.createDataFrame([("s", 27, 1000, 0.5), ("s", 5, 9, 9.0), ("t", 27, 10, None)], "show_key string, day int, subs bigint, hours_per_sub double")
    (found,) = curves.churn_impact(fit, viewing, shows).collect()
    assert found.churn_base == pytest.approx(0.1 * math.exp(-1) + 0.02)
    assert found.accounts_saved == pytest.approx(100 * (math.exp(-1) - math.exp(-1.25)))


def test_average_effect_is_found_behind_a_confounder(spark):
    """Viewing many titles lowers cancelling by 0.3; new accounts both view more and cancel more, which hides it."""
    rng, rows = random.Random(4), []
    for i in range(4000):
        new = rng.random() < 0.5
        many = rng.random() < (0.8 if new else 0.2)
        rows.append((f"s{i}", 1, "one", "web", 1.0 if new else 20.0, 1.0, 9.0 if many else 1.0, 0,
                     float(rng.random() < 0.4 + 0.5 * new - 0.3 * many)))
    table = spark.createDataFrame(rows, "sub_id string, cycle_start int, sku string, provider string, tenure double, sub_number double, "
                                        "titles_viewed double, new_titles bigint, label double")
    found = {r.sku: r for r in causal.tlearner_ate(table).collect()}
    assert set(found) == {"one", "ALL"} and found["ALL"].periods == 4000
    assert found["one"].ate == pytest.approx(-0.3, abs=0.06) and found["one"].plain_diff > -0.1


def test_change_of_a_probability(spark):
    found = spark.range(1).select(probability_change(F.lit(0.0), F.lit(math.log(3))).alias("up"), probability_change(F.lit(2.0), F.lit(0.0)).alias("none")).first()
    assert found.up == pytest.approx(0.25) and found.none == 0
