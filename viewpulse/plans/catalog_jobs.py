"""Release, marketing-spend, profile and data-quality jobs over one data folder.

Each job is ``job(spark, base_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import profiles, quality, releases
from viewpulse.sources.tables import Tables


def platform_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.platform_count(Tables(spark, base_dir).theatrical_releases)


def coverage_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return releases.coverage_match(t.theatrical_releases, t.title_catalog)


def search_title_key(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return releases.search_keys(t.title_catalog, t.spend_sheets, t.theatrical_releases)


def spend_long_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return releases.spend_long(Tables(spark, base_dir).spend_sheets)


def spend_title_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return releases.spend_title_match(t.spend_sheets, t.title_catalog)


def windowing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return releases.windowing_features(t.theatrical_releases, t.title_catalog, t.offering_windows,
                                       t.title_tiers, t.heartbeats)


def null_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_shares(Tables(spark, base_dir).heartbeats, "device")


def id_mapping_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiles.resolve_profiles(t.heartbeats, t.profiles)


def platform_switch_qc(spark: SparkSession, base_dir: str, cutover: str = profiles.CUTOVER_DATE) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiles.platform_switch_qc(t.heartbeats, t.profiles, cutover)
