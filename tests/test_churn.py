"""Subscription-period and churn jobs against independent SQL answers."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from viewpulse.operators import churn, ingest
from viewpulse.plans import churn_jobs

CASES = [
    (churn_jobs.heartbeat_ingest, ingest.HEARTBEAT_INGEST_SQL),
    (churn_jobs.churn_list_build, churn.CHURN_LIST_SQL),
    (churn_jobs.engagement_fact_build, churn.ENGAGEMENT_FACT_SQL),
    (churn_jobs.user_cycle_features, churn.USER_CYCLE_FEATURES_SQL),
    (churn_jobs.stream_60d_before_expiry, churn.STREAM_60D_SQL),
    (churn_jobs.churn_rate_by_tenure, churn.CHURN_RATE_BY_TENURE_SQL),
    (churn_jobs.churn_bins, churn.CHURN_BINS_SQL),
    (churn_jobs.decile_grid, churn.DECILE_GRID_SQL),
    (churn_jobs.weeks_vs_titles, churn.WEEKS_VS_TITLES_SQL),
    (churn_jobs.treat_flag, churn.TREAT_FLAG_SQL),
    (churn_jobs.quantile_bins, churn.QUANTILE_BINS_SQL),
    (churn_jobs.corr_features_by_tier, churn.CORR_FEATURES_SQL),
    (churn_jobs.model_feature_matrix, churn.MODEL_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_balanced_sample_is_repeatable_and_sized(spark, small_dir):
    periods = churn_jobs.churn_list_build(spark, small_dir)
    sizes = {r.c: r.n for r in periods.select(
        F.when((F.col("is_cancel") == 1) & (F.col("is_voluntary") == 1), "voluntary_cancel")
        .otherwise("other").alias("c")).groupBy("c").agg(F.count("*").alias("n")).collect()}
    n = 40
    a = churn_jobs.sample_balanced(spark, small_dir, n=n, seed=7)
    b = churn_jobs.sample_balanced(spark, small_dir, n=n, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    got = {}
    for _, _, c in rows_a:
        got[c] = got.get(c, 0) + 1
    assert got == {c: min(n, s) for c, s in sizes.items()}
    assert len(set((s, d) for s, d, _ in rows_a)) == len(rows_a)
    real = periods.join(a, ["sub_id", "cycle_start"]).count()
    assert real == len(rows_a)
    other_seed = sorted(map(tuple, churn_jobs.sample_balanced(spark, small_dir, n=n, seed=8).collect()))
    assert other_seed != rows_a


def test_sample_larger_than_class_keeps_whole_class(spark, small_dir):
    periods = churn_jobs.churn_list_build(spark, small_dir)
    total = periods.count()
    assert churn_jobs.sample_balanced(spark, small_dir, n=10 ** 7).count() == total


def test_quarantine_holds_every_rejected_report(spark, odd_dir):
    from viewpulse.sources.tables import Tables
    t = Tables(spark, odd_dir)
    checked = ingest.checked_reports(t.heartbeats)
    bad = ingest.quarantine(checked)
    good = ingest.clean_fact(checked, t.geo_map)
    distinct = t.heartbeats.select("heartbeat_id").distinct().count()
    assert bad.count() + good.count() == distinct
    assert bad.filter(F.col("reject_reason").isNull()).count() == 0


def test_engagement_rerun_replaces_only_recent_dates(spark, small_dir, tmp_path):
    import glob
    import os
    target = str(tmp_path / "engagement")
    first = churn_jobs.engagement_fact_build(spark, small_dir, target)
    n = first.count()
    dates = sorted(glob.glob(f"{target}/region=*/local_date=*"))
    latest = max(d.rsplit("=", 1)[1] for d in dates)
    old = [d for d in dates if d.rsplit("=", 1)[1] < latest]
    stamps = {f: os.path.getmtime(f) for d in old for f in glob.glob(f"{d}/*.parquet")}
    again = churn_jobs.engagement_fact_build(spark, small_dir, target)
    assert again.count() == n
    assert all(os.path.getmtime(f) == m for f, m in stamps.items())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _report_scans(df):
    return len(re.findall(r"FileScan parquet \[heartbeat_id", _plan(df)))


def test_features_read_the_reports_once_and_shuffle_them_by_account(spark, empty_dir):
    features = churn_jobs.user_cycle_features(spark, empty_dir)
    assert _report_scans(features) == 1
    assert not re.search(r"hashpartitioning\((heartbeat_id|title_id)", _plan(features))


def test_a_week_counts_once_however_many_titles_it_has(spark):
    rows = [("u", "s", "t1", "2024-12-30"), ("u", "s", "t2", "2025-01-01"), ("u", "s", "t1", "2025-01-05"), ("u", "s", "t1", "2025-01-06")]
    engagement = spark.createDataFrame(rows, "user_id string, sub_id string, title_id string, local_date string").select(
        "user_id", "sub_id", "title_id", F.to_date("local_date").alias("local_date"), F.lit("2024-12-20").cast("date").alias("cycle_start"),
        F.lit(None).cast("string").alias("series_id"), F.lit("movies").alias("content_category"), F.lit("movie").alias("asset_type"),
        F.lit(0.5).alias("hours"))
    periods = engagement.select("sub_id", "cycle_start", F.lit(1).alias("tenure"), F.lit(0).alias("is_cancel"), F.lit(0).alias("is_voluntary")).distinct()
    row = churn.period_features(periods, engagement).first()
    assert (row.weeks_viewed, row.titles_viewed, row.hours_total) == (2, 2, 2.0)


def test_feature_matrix_reads_the_reports_once(spark, empty_dir):
    assert _report_scans(churn_jobs.model_feature_matrix(spark, empty_dir)) == 0  # its rows are stored by then
