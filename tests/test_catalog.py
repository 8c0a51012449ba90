"""Release, spend, profile and quality jobs against independent SQL answers."""

import pytest

from conftest import assert_same, duck
from viewpulse.operators import profiles, quality, releases
from viewpulse.plans import catalog_jobs

CASES = [
    (catalog_jobs.platform_count, releases.PLATFORM_COUNT_SQL),
    (catalog_jobs.coverage_match, releases.COVERAGE_MATCH_SQL),
    (catalog_jobs.search_title_key, releases.SEARCH_TITLE_KEY_SQL),
    (catalog_jobs.spend_long_clean, releases.SPEND_LONG_CLEAN_SQL),
    (catalog_jobs.spend_title_match, releases.SPEND_TITLE_MATCH_SQL),
    (catalog_jobs.windowing_features, releases.WINDOWING_FEATURES_SQL),
    (catalog_jobs.null_share_report, quality.NULL_SHARE_REPORT_SQL),
    (catalog_jobs.id_mapping_profiles, profiles.ID_MAPPING_PROFILES_SQL),
    (catalog_jobs.platform_switch_qc, profiles.PLATFORM_SWITCH_QC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_profile_resolution_order(spark):
    prof = spark.createDataFrame(
        [("p1", "u1", None, True, "kids", None), ("p2", "u1", "old9", False, "adults", None),
         ("p3", "u2", "p1", False, "teens", None), ("p4", "u3", None, True, None, None),
         ("p5", "u3", None, True, "late", None)],
        "profile_id string, user_id string, legacy_profile_id string, is_default boolean, segment string, "
        "created_ts timestamp")
    hb = spark.createDataFrame(
        [(1, "u1", "p2"), (1, "u1", "p2"), (2, "u1", "old9"), (3, "u1", "zzz"), (4, "u9", None),
         (5, "u2", "p1"), (6, "u3", None)],
        "heartbeat_id bigint, user_id string, profile_id string")
    got = {r.heartbeat_id: (r.resolved_profile_id, r.match_type, r.segment)
           for r in profiles.resolve_profiles(hb, prof).collect()}
    assert got == {1: ("p2", "current", "adults"), 2: ("p2", "legacy", "adults"),
                   3: ("p1", "default", "kids"), 4: (None, "none", None),
                   5: ("p1", "current", "kids"), 6: ("p4", "default", None)}


def test_search_key_ignores_case_and_outer_blanks(spark):
    df = spark.createDataFrame([("  The Office, The S2 ",), ("the office, the s2",), ("Saga (2019) Season 3: Part",)],
                               "name string")
    from viewpulse.functions.columns import search_key
    keys = [r.k for r in df.select(search_key("name").alias("k")).collect()]
    assert keys[0] == keys[1]
    assert keys[2] == "saga part"


def test_spend_amount_parsing(spark):
    from viewpulse.functions.columns import clean_amount
    df = spark.createDataFrame([("$12,345",), (" 41,250.00 ",), ("(1,200)",), ("-",), ("",), (None,), ("abc",)],
                               "raw string")
    got = [r.v for r in df.select(clean_amount("raw").alias("v")).collect()]
    assert got == [12345.0, 41250.0, -1200.0, None, None, None, None]
