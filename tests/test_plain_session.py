"""Stores keep what a load does not replace, also in a session with Spark's own overwrite default."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from viewpulse.operators import churn, loads
from viewpulse.plans import churn_jobs
from viewpulse.sources.tables import Tables


@pytest.fixture(autouse=True)
def static_overwrite(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_backfill_keeps_all_months(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    months = loads.backfill_hours(spark, t.heartbeats, t.subscription_cycles, str(tmp_path / "hours"))
    assert len(months) > 1
    assert_same(spark.read.parquet(str(tmp_path / "hours")), duck(odd_dir), loads.HOURS_BACKFILL_SQL)


def test_merged_extracts_equal_a_whole_build(spark, odd_dir, tmp_path):
    cycles = Tables(spark, odd_dir).subscription_cycles
    part = F.pmod(F.xxhash64("sub_id"), F.lit(3))
    merged = loads.merge_extracts(spark, [cycles.filter(part == 0), cycles.filter(part != 0), cycles.filter(part == 1)], str(tmp_path))
    assert_same(merged, duck(odd_dir), churn.CHURN_LIST_SQL)


def test_engagement_rerun_keeps_earlier_dates(spark, odd_dir, tmp_path):
    for _ in range(2):
        fact = churn_jobs.engagement_fact_build(spark, odd_dir, str(tmp_path / "fact"))
    assert_same(fact, duck(odd_dir), churn.ENGAGEMENT_FACT_SQL)


def test_backfill_reads_only_the_asked_dates(spark, odd_dir):
    t = Tables(spark, odd_dir)
    month = loads.subscribed_views(t.heartbeats, t.subscription_cycles).filter(F.col("local_date").isin(["2023-05-01", "2023-05-02"]))
    plan = loads.hours_by_date_asset(month)._jdf.queryExecution().executedPlan().toString()
    assert "In(local_d" in plan[plan.index("PushedFilters"):]


def test_backfill_never_broadcasts_the_periods(spark, tmp_path):
    spark.createDataFrame([("u", "2023-05-01", "2023-05-31")], "user_id string, cycle_start string, cycle_expire string").select(
        "user_id", F.to_date("cycle_start").alias("cycle_start"), F.to_date("cycle_expire").alias("cycle_expire")
    ).write.parquet(f"{tmp_path}/subscription_cycles.parquet")
    spark.createDataFrame([(1, "u", "t", 200.0, "main")], "heartbeat_id long, user_id string, title_id string, play_seconds double, video_type string"
                          ).withColumn("local_date", F.lit("2023-05-31").cast("date")).write.parquet(f"{tmp_path}/heartbeats.parquet")
    t = Tables(spark, str(tmp_path))
    views = loads.subscribed_views(t.heartbeats, t.subscription_cycles)
    assert "Broadcast" not in views._jdf.queryExecution().executedPlan().toString()
    assert views.count() == 1
