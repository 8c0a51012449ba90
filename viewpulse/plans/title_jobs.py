"""Show-level, value and audience-share jobs over one data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import forecast, reach, titles, value
from viewpulse.sources.tables import Tables

# Default decay curve f(x) = a exp(b x) + c for spreading a show's first 60 days of value.
DECAY_A, DECAY_B, DECAY_C = 1.0, -0.05, 0.1

# Default pair of markets compared by territory_compare.
TERRITORY_A, TERRITORY_B = "United States", "United Kingdom"


def title_season_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers)


def season_release_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return titles.season_release_years(Tables(spark, base_dir).title_catalog)


def duplicate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.duplicate_keys(t.offering_windows, t.title_tiers)


def enforce_unique_keys(spark: SparkSession, base_dir: str) -> None:
    """Raise when offering windows or value tiers repeat a key that must be unique."""
    titles.require_unique(duplicate_key_check(spark, base_dir))


def new_vs_library_label(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.content_age_labels(t.heartbeats, t.title_catalog)


def live_view_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.live_rule_views(t.heartbeats, t.live_schedule, t.offering_windows, t.title_catalog)


def recency_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.recency_windows(t.title_catalog, t.offering_windows, t.geo_map)


def cannibal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    meta = titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers)
    labels = forecast.title_type_label(t.title_catalog)
    shows = (reach.show_launch_dates(t.title_catalog, t.offering_windows)
             .join(meta.select("show_key", "genre", "medal"), "show_key")
             .join(labels.select("show_key", "content_category",
                                 (F.col("originals_type") == F.lit("originals_after_launch")).alias("is_original")),
                   "show_key"))
    return titles.neighbour_counts(shows)


def observed_medal(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows)
    return titles.observed_medal(pct, t.title_catalog, t.title_tiers)


def medal_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.medal_pairs(observed_medal(spark, base_dir), t.title_tiers, t.title_catalog)


def cost_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles.cost_table(t.title_tiers, t.title_catalog)


def hours_by_title_day(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles)


def segment_viewership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.segment_viewership(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles,
                                    t.profiles)


def weekly_avg_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.weekly_avg_hours(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles)


def evergreen_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return value.evergreen_titles(hours_by_title_day(spark, base_dir))


def value_allocation(spark: SparkSession, base_dir: str, a: float = DECAY_A, b: float = DECAY_B,
                     c: float = DECAY_C) -> DataFrame:
    return value.value_allocation(hours_by_title_day(spark, base_dir), a, b, c)


def slate_month_share(spark: SparkSession, base_dir: str, a: float = DECAY_A, b: float = DECAY_B,
                      c: float = DECAY_C) -> DataFrame:
    return value.slate_month_share(value_allocation(spark, base_dir, a, b, c))


def territory_compare(spark: SparkSession, base_dir: str, territory_a: str = TERRITORY_A,
                      territory_b: str = TERRITORY_B) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.territory_compare(t.heartbeats, t.geo_map, t.offering_windows, territory_a, territory_b)


def pillar_viewership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.pillar_viewership(t.heartbeats, t.title_catalog, t.subscription_cycles)


def content_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return value.content_mix(t.heartbeats, t.title_catalog)


VALUE_ALLOCATION_SQL = value.VALUE_ALLOCATION_SQL_TEMPLATE.format(
    hours=value.HOURS_BY_TITLE_DAY_SQL, a=DECAY_A, b=DECAY_B, c=DECAY_C)
SLATE_MONTH_SHARE_SQL = value.SLATE_MONTH_SHARE_SQL_TEMPLATE.format(allocation=VALUE_ALLOCATION_SQL)
TERRITORY_COMPARE_SQL = value.TERRITORY_COMPARE_SQL_TEMPLATE.format(a=TERRITORY_A, b=TERRITORY_B)
