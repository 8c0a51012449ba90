"""Jobs on viewing history, report countries, corrected tiers and hours on a learned scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import history, overrides, reach, reshape, titles, value
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_table, write_then_read
from viewpulse.sources.tables import Tables

PLATFORM_CHANGE = "2023-01-01"
REFERENCE_BEFORE = "2024-01-01"


def viewing_history_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None, change: str = PLATFORM_CHANGE) -> DataFrame:
    """One viewing history over both platforms, written by date; old plays without a current account are set aside."""
    t, out_dir = Tables(spark, base_dir), out_dir or run_folder(spark, "viewing-history")
    old = write_then_read(history.old_views(t.legacy_streams, t.profiles, t.title_catalog, change), f"{out_dir}/old_views")
    write_table(old.filter("user_id is null"), f"{out_dir}/without_account")
    return write_then_read(history.viewing_history(old, history.new_views(t.heartbeats, t.title_catalog, change)),
                           f"{out_dir}/history", ["view_date"])


def country_gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.fill_countries(Tables(spark, base_dir).heartbeats)


def tier_override_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shows with corrected tiers; entries that apply to no show are written to ``out_dir``/unmatched."""
    t = Tables(spark, base_dir)
    metadata = titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers)
    write_table(overrides.unmatched_overrides(metadata, t.title_catalog, t.tier_overrides), f"{out_dir or run_folder(spark, 'tier-overrides')}/unmatched")
    return overrides.apply_overrides(metadata, t.title_catalog, t.tier_overrides)


def hours_quantile_scale(spark: SparkSession, base_dir: str, out_dir: str | None = None, before: str = REFERENCE_BEFORE) -> DataFrame:
    """Hours per subscriber of each show's first 60 days on a scale learned from shows launched before ``before``.

    The scale is kept in ``out_dir``/scale, so that later shows can be placed on it.
    """
    t, out_dir = Tables(spark, base_dir), out_dir or run_folder(spark, "hours-scale")
    hours = value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles)
    launches = reach.show_launch_dates(t.title_catalog, t.offering_windows)
    shows = write_then_read(hours.filter("day = 59 and hours_per_sub is not null").join(launches, "show_key").select(
        "show_key", F.col("hours_per_sub").alias("value"), (F.col("launch_date") < F.lit(before).cast("date")).alias("is_reference")), f"{out_dir}/shows")
    scale = write_then_read(reshape.learn_scale(shows.filter("is_reference")), f"{out_dir}/scale")
    return shows.withColumn("score", reshape.on_scale("value", scale))


HOURS_QUANTILE_SCALE_SQL = f"""
WITH h AS ({value.HOURS_BY_TITLE_DAY_SQL}), l AS ({reach.LAUNCH_SQL}),
s AS (SELECT show_key, hours_per_sub AS value, launch_date < DATE '2024-01-01' AS is_reference
      FROM h JOIN l USING (show_key) WHERE day = 59 AND hours_per_sub IS NOT NULL),
r AS (SELECT value, (row_number() OVER (ORDER BY value) - 1) / (COUNT(*) OVER () - 1) AS place FROM s WHERE is_reference),
k AS (SELECT value AS mark, MIN(place) AS least, MAX(place) AS greatest FROM r GROUP BY value),
b AS (SELECT s.*, MAX(mark) FILTER (WHERE mark <= value) AS low, MIN(mark) FILTER (WHERE mark >= value) AS high, COUNT(*) AS marks,
             MIN(mark) AS first, MAX(mark) AS last FROM s, k GROUP BY ALL)
SELECT show_key, value, is_reference, CASE WHEN marks < 2 THEN NULL WHEN value <= first THEN 0 WHEN value >= last THEN 1
       WHEN low = high THEN (a.least + a.greatest) / 2
       ELSE a.greatest + (value - low) / (high - low) * (z.least - a.greatest) END AS score
FROM b LEFT JOIN k a ON a.mark = low LEFT JOIN k z ON z.mark = high
"""
