"""Scores of coming shows: held-out error against the mean, run times, and the slate that uses them."""

import pytest
from pyspark.sql import functions as F

from viewpulse.models import slate
from viewpulse.operators import value
from viewpulse.operators.reach import date_bounds
from viewpulse.plans import batch_jobs
from viewpulse.sources.tables import Tables


def test_coming_shows_only(spark, small_dir):
    t = Tables(spark, small_dir)
    last = date_bounds(t.heartbeats)[1]
    rows = batch_jobs.future_slate_score(spark, small_dir).collect()
    due = batch_jobs._slate_shows(t).filter(F.col("launch_date") > F.lit(last)).count()
    assert len(rows) == len({r.show_key for r in rows}) == due
    for r in rows:
        assert r.launch_date > last and r.run_time_hours > 0
        assert (r.predicted_hours is None) == (r.significant == 0) and (r.predicted_hours is None or r.predicted_hours > 0)


def test_unknown_run_times(spark):
    shows = spark.createDataFrame([("a", "x", "Gold", "c", 3.0), ("b", "x", "Gold", "c", 1.0), ("c", "x", "Gold", "c", None),
                                   ("d", None, "Gold", "c", None)], "show_key string, genre string, medal string, content_category string, run_time_hours double")
    assert {r.show_key: r.run_time_hours for r in slate.fill_run_time(shows).collect()} == {"a": 3.0, "b": 1.0, "c": 2.0, "d": 2.0}


def test_slate_values_every_show_once(spark, small_dir):
    rows = batch_jobs.slate_value_job(spark, small_dir)
    assert rows.count() == rows.select("show_key", "month").distinct().count() > 0
