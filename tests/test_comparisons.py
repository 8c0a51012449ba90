"""Launch calendar, name matches, comparable films and vote shares against independent SQL answers."""

import pytest

from conftest import assert_same, duck
from viewpulse.operators import comparisons
from viewpulse.plans import comparison_jobs

CASES = [
    (comparison_jobs.title_launch_calendar, comparisons.LAUNCH_CALENDAR_SQL),
    (comparison_jobs.title_match_candidates, comparisons.TITLE_MATCH_CANDIDATES_SQL),
    (comparison_jobs.comparable_titles_average, comparisons.COMPARABLE_AVERAGES_SQL),
    (comparison_jobs.vote_share_vs_hours, comparisons.VOTE_SHARE_VS_HOURS_SQL),
]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base_dir = request.getfixturevalue(folder)
    assert_same(job(spark, base_dir), duck(base_dir), sql)


def test_a_film_is_not_its_own_comparable(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", "b"), ("a", "c")], "title_id string, comp_id string")
    credits = spark.createDataFrame([("a", 9.0, 900), ("b", 4.0, 10), ("b", 6.0, None)], "title_id string, rating double, votes long")
    releases = spark.createDataFrame([], "title_id string, gross double")
    assert [tuple(r) for r in comparisons.comparable_averages(pairs, credits, releases).collect()] == [("a", 2, 6.0, 10.0, None)]
