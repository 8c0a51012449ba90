"""Stored tables lose what no longer belongs, and all jobs agree on launch dates."""

import shutil

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import churn, loads
from viewpulse.plans import churn_jobs, comparison_jobs, reach_jobs, title_jobs
from viewpulse.sources.sinks import read_if_stored
from viewpulse.sources.tables import Tables


def test_a_later_extract_can_remove_the_last_period_of_a_bucket(spark, small_dir, tmp_path):
    cycles = Tables(spark, small_dir).subscription_cycles
    one = cycles.filter("signup_offer <> 'free_trial' and tenure > 1").limit(1).withColumn("cycle_expire", F.lit(None).cast("date"))
    shorter = one.withColumn("cycle_expire", F.date_add("cycle_start", 4))
    assert loads.merge_extracts(spark, [one], str(tmp_path)).count() == 1
    assert loads.merge_extracts(spark, [shorter], str(tmp_path)).count() == churn.churn_list(one.unionByName(shorter)).count() == 0


def test_a_rerun_empties_partitions_that_lost_their_rows(spark, small_dir, tmp_path):
    """The billing rows behind the latest views are withdrawn, so their (region, date) must come out empty."""
    for name in ("heartbeats", "title_catalog"):
        (shutil.copytree if (tmp_path / name).is_dir() else shutil.copy)(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    cycles = Tables(spark, small_dir).subscription_cycles
    cycles.write.parquet(f"{tmp_path}/subscription_cycles.parquet")
    before = churn_jobs.engagement_fact_build(spark, str(tmp_path), f"{tmp_path}/fact").cache()
    last = before.agg(F.max("local_date")).first()[0]
    gone = [r.sub_id for r in before.filter(F.col("local_date") == last).select("sub_id").distinct().collect()]
    assert gone
    kept = before.filter(F.col("local_date") < last).count()
    cycles.filter(~F.col("sub_id").isin(gone)).write.mode("overwrite").parquet(f"{tmp_path}/subscription_cycles.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    after = churn_jobs.engagement_fact_build(spark, str(tmp_path), f"{tmp_path}/fact")
    assert after.filter(F.col("local_date") == last).count() == 0 and after.count() == kept


def test_only_a_missing_table_counts_as_new(spark, tmp_path):
    assert read_if_stored(spark, f"{tmp_path}/none") is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_stored(spark, f"{tmp_path}/damaged").count()


def test_all_jobs_agree_on_launch_dates(spark, data_dir):
    calendar = {r.show_key: r.launch_date for r in comparison_jobs.title_launch_calendar(spark, data_dir).collect()}
    found = {r.show_key: r.launch_date for r in reach_jobs.pct_actives_daily(spark, data_dir).select("show_key", "launch_date").distinct().collect()}
    days = title_jobs.hours_by_title_day(spark, data_dir).filter("day = 0").select("show_key", "local_date").collect()
    assert found and found == {k: calendar[k] for k in found}
    assert days and {r.show_key: r.local_date for r in days} == {r.show_key: calendar[r.show_key] for r in days}
