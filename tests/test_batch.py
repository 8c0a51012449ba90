"""Backfill resume, forecast export, budget scenarios and the whole curve and value jobs."""

import datetime
import glob
import os
import re
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same, duck
from viewpulse.operators import loads
from viewpulse.plans import batch_jobs
from viewpulse.sources.tables import Tables


def test_backfill_resumes_and_writes_each_date_once(spark, odd_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "hours")
    first = batch_jobs.hours_backfill_resume(spark, odd_dir, target, max_months=2)
    dates_first = {r.local_date for r in first.select("local_date").distinct().collect()}
    assert len({d.replace(day=1) for d in dates_first}) == 2
    stamps = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/local_date=*/*.parquet")}
    final = batch_jobs.hours_backfill_resume(spark, odd_dir, target)
    assert all(os.path.getmtime(p) == m for p, m in stamps.items())       # finished dates left alone
    assert final.groupBy("local_date", "title_id").count().filter("count > 1").count() == 0
    assert_same(final, duck(odd_dir), loads.HOURS_BACKFILL_SQL)


def test_forecast_export_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="export-")
    day = datetime.date(2024, 5, 1)
    out = batch_jobs.forecast_export(spark, small_dir, root, day)
    assert_same(out, duck(small_dir), batch_jobs.FORECAST_EXPORT_SQL)
    rows = out.count()
    again = batch_jobs.forecast_export(spark, small_dir, root, day)
    assert again.count() == rows
    with open(sorted(glob.glob(f"{root}/run_date=2024-05-01/*.csv"))[0]) as fh:
        assert fh.readline().strip() == "show_key,day,kind,value"


def test_budget_scenarios_stay_within_budget(spark, small_dir):
    out = batch_jobs.budget_scenarios(spark, small_dir).collect()
    assert out
    assert all(r.cost <= r.budget for r in out)
    saved = [r.accounts_saved for r in out]
    assert saved == sorted(saved, reverse=True)


def test_curve_and_value_jobs_write_their_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="jobs-")
    fits = batch_jobs.churn_curve_job(spark, small_dir, f"{out}/curves", sample_per_class=500)
    groups = {r.grp for r in fits.collect()}
    assert "ALL" in groups and any(g.startswith("segment:") for g in groups)
    for name in ("periods", "period_features", "balanced_sample", "step_effects", "curves"):
        assert os.path.isdir(f"{out}/curves/{name}")
    slate = batch_jobs.slate_value_job(spark, small_dir, f"{out}/slate")
    assert slate.count() > 0
    assert os.path.isdir(f"{out}/slate/model")


def test_kpi_union_flags_one_latest_value_per_day(spark, small_dir):
    out = batch_jobs.kpi_union(spark, small_dir).cache()
    per_day = out.groupBy("show_key", "day").agg(F.sum(F.col("is_latest").cast("int")).alias("n"),
                                                 F.max((F.col("phase") == "actual").cast("int")).alias("has_actual"))
    assert per_day.filter("n <> 1").count() == 0
    latest = out.filter("is_latest").join(per_day, ["show_key", "day"])
    assert latest.filter("has_actual = 1 AND phase <> 'actual'").count() == 0
    assert {r.phase for r in out.select("phase").distinct().collect()} <= {"actual", "post_launch", "pre_launch"}


def test_segment_features_shuffle_the_reports_by_account_only(spark, empty_dir):
    plan = batch_jobs._segment_features(Tables(spark, empty_dir))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[heartbeat_id", plan)) == 1  # new titles are counted without the single reports
    assert not re.search(r"hashpartitioning\((heartbeat_id|title_id)", plan)
