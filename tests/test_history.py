"""Viewing history, filled countries, corrected tiers and the hours scale against SQL; the scale against its definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from viewpulse.operators import history, overrides, reshape
from viewpulse.plans import history_jobs
from viewpulse.sources.tables import Tables


@pytest.mark.parametrize(("job", "sql"), [
    (history_jobs.viewing_history_merge, history.VIEWING_HISTORY_SQL),
    (history_jobs.country_gap_fill, history.COUNTRY_GAP_FILL_SQL),
    (history_jobs.tier_override_apply, overrides.TIER_OVERRIDE_SQL),
    (history_jobs.hours_quantile_scale, history_jobs.HOURS_QUANTILE_SCALE_SQL)])
def test_jobs_equal_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_entries_without_a_show_are_listed(spark, odd_dir):
    t = Tables(spark, odd_dir)
    shows = spark.createDataFrame([("a-S2", "One", "Gold")], "show_key string, title_name string, medal string")
    catalog = t.title_catalog.limit(1).withColumns({"series_id": F.lit("a"), "season_number": F.lit(2), "asset_type": F.lit("episode")})
    entries = spark.sql("""SELECT * FROM VALUES (' ONE ', 2, 'Silver', false, date'2024-01-01'), ('one', 3, null, true, date'2024-01-01'),
                           ('two', null, 'Gold', false, date'2024-01-01') AS t(title_name, season_number, medal, is_excluded, entered_on)""")
    assert {r.title_name for r in overrides.unmatched_overrides(shows, catalog, entries).collect()} == {"one", "two"}
    assert overrides.apply_overrides(shows, catalog, entries).first().medal == "Silver"


def test_scale_with_ties_and_ends(spark):
    known = [1.0, 2.0, 2.0, 2.0, 5.0, 9.0]
    scale = reshape.learn_scale(spark.createDataFrame([(x,) for x in known] + [(None,)], "value double"))
    asked = [0.0, 1.0, 1.5, 2.0, 3.5, 5.0, 8.0, 9.0, 20.0, None]
    found = [r[0] for r in spark.createDataFrame([(x,) for x in asked], "value double").select(reshape.on_scale("value", scale)).collect()]
    places = np.arange(6) / 5
    both = [(np.interp(x, known, places) - np.interp(-x, [-k for k in known[::-1]], -places[::-1])) / 2 for x in asked[:-1]]
    assert found[-1] is None and np.allclose(found[:-1], [0, 0, 0.1, 0.4, 0.7, 0.8, 0.95, 1, 1]) and np.allclose(found[:-1], both)
    assert spark.range(2).select(reshape.on_scale(F.col("id").cast("double"), scale.limit(1))).first()[0] is None


def test_pages_of_a_wide_table(spark):
    rows = spark.range(600).selectExpr("concat('r', lpad(id % 30, 2, '0')) as show", "id div 30 as day", "id as n")
    page = reshape.pivot_page(rows, "show", "day", "n", row_page=1, column_page=1, page_rows=10, page_columns=5)
    assert page.columns == ["show", "5", "6", "7", "8", "9"]
    assert [tuple(r) for r in page.collect()] == [(f"r{i}", *[30 * d + i for d in range(5, 10)]) for i in range(10, 20)]
