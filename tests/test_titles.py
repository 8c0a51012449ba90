"""Show-level, value and audience-share jobs against independent SQL answers and their laws."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from viewpulse.operators import titles, value
from viewpulse.plans import title_jobs

CASES = [
    (title_jobs.title_season_metadata, titles.TITLE_SEASON_METADATA_SQL),
    (title_jobs.duplicate_key_check, titles.DUPLICATE_KEY_CHECK_SQL),
    (title_jobs.new_vs_library_label, titles.NEW_VS_LIBRARY_SQL),
    (title_jobs.live_view_filter, titles.LIVE_VIEW_FILTER_SQL),
    (title_jobs.observed_medal, titles.OBSERVED_MEDAL_SQL),
    (title_jobs.medal_confusion, titles.MEDAL_CONFUSION_SQL),
    (title_jobs.cost_table, titles.COST_TABLE_SQL),
    (title_jobs.cannibal_counts, titles.CANNIBAL_COUNTS_SQL),
    (title_jobs.hours_by_title_day, value.HOURS_BY_TITLE_DAY_SQL),
    (title_jobs.segment_viewership, value.SEGMENT_VIEWERSHIP_SQL),
    (title_jobs.weekly_avg_hours, value.WEEKLY_AVG_HOURS_SQL),
    (title_jobs.evergreen_titles, value.EVERGREEN_TITLES_SQL),
    (title_jobs.value_allocation, title_jobs.VALUE_ALLOCATION_SQL),
    (title_jobs.slate_month_share, title_jobs.SLATE_MONTH_SHARE_SQL),
    (title_jobs.territory_compare, title_jobs.TERRITORY_COMPARE_SQL),
    (title_jobs.pillar_viewership, value.PILLAR_VIEWERSHIP_SQL),
    (title_jobs.content_mix, value.CONTENT_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_allocation_sums_to_value(spark, small_dir):
    days = title_jobs.hours_by_title_day(spark, small_dir).filter(F.col("day") == 59)
    values = {r.show_key: r.cumulative_hours for r in days.collect()}
    alloc = title_jobs.value_allocation(spark, small_dir).groupBy("show_key").agg(F.sum("allocated").alias("s"))
    got = {r.show_key: r.s for r in alloc.collect()}
    assert got.keys() == values.keys()
    for k, v in values.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_month_shares_sum_to_one(spark, small_dir):
    shares = title_jobs.slate_month_share(spark, small_dir).filter(F.col("month_total") != 0)
    for r in shares.groupBy("month").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_recency_windows_cover_own_and_newer_seasons(spark, small_dir):
    rows = title_jobs.recency_windows(spark, small_dir)
    assert rows.filter(F.col("source_season") < F.col("season_number")).count() == 0
    assert rows.filter(F.col("recency_end") < F.col("recency_start")).count() == 0
    own = rows.filter(F.col("source_season") == F.col("season_number"))
    keys = ["series_id", "season_number", "country"]
    assert own.select(*keys).distinct().count() == rows.select(*keys).distinct().count()


def test_duplicate_check_raises_on_repeats(spark, odd_dir):
    report = title_jobs.duplicate_key_check(spark, odd_dir)
    if report.count():
        with pytest.raises(ValueError):
            titles.require_unique(report)
    clean = report.filter(F.lit(False))
    titles.require_unique(clean)
