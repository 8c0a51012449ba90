"""Viewing across the change of platform, and countries of reports that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import is_main_video, norm_code
from viewpulse.operators.views import unique_reports

MIN_SECONDS = 15 * 60


def old_views(streams: DataFrame, profiles: DataFrame, catalog: DataFrame, before: str) -> DataFrame:
    """Main-video plays of the old platform before the date ``before``, each once, with the current account (null if none)."""
    owners = profiles.filter(F.col("legacy_profile_id").isNotNull()).groupBy("legacy_profile_id").agg(
        F.min(F.struct("profile_id", "user_id"))["user_id"].alias("user_id"))
    plays = streams.filter(is_main_video() & (F.col("view_date") < F.lit(before).cast("date")) & (F.col("minutes_watched") * 60 >= MIN_SECONDS))
    assets = catalog.filter("asset_type <> 'promo'").select("title_id")
    return (plays.dropDuplicates(["stream_id"]).join(assets, "title_id", "left_semi").join(owners, "legacy_profile_id", "left")
            .select("stream_id", "legacy_profile_id", "user_id", "view_date", "title_id", (F.col("minutes_watched") / 60).alias("hours")))


def new_views(heartbeats: DataFrame, catalog: DataFrame, since: str) -> DataFrame:
    """Main-video plays of the new platform from the date ``since`` on, each once."""
    plays = heartbeats.filter(is_main_video() & (F.col("local_date") >= F.lit(since).cast("date")) & (F.col("play_seconds") >= MIN_SECONDS))
    assets = catalog.filter("asset_type <> 'promo'").select("title_id")
    return unique_reports(plays.select("heartbeat_id", "user_id", "local_date", "title_id", "play_seconds")).join(
        assets, "title_id", "left_semi").select("user_id", F.col("local_date").alias("view_date"), "title_id", (F.col("play_seconds") / 3600).alias("hours"))


def viewing_history(old: DataFrame, new: DataFrame) -> DataFrame:
    """Plays and hours per current account, day and title over both platforms."""
    both = old.filter("user_id is not null").select("user_id", "view_date", "title_id", F.lit("old").alias("platform"), "hours").unionByName(
        new.withColumn("platform", F.lit("new")))
    return both.groupBy("user_id", "view_date", "title_id", "platform").agg(
        F.count("*").alias("plays"), F.sum("hours").alias("hours")).select("user_id", "view_date", "title_id", "platform", "plays", "hours")


def fill_countries(heartbeats: DataFrame) -> DataFrame:
    """Each report with its country, or with that of the account's next report that has one.

    An account's reports are put in order day by day; a day without a later
    country takes the first one of the account's next days.  So a busy account
    is never sorted as a whole, only its list of days is.
    """
    own = norm_code("country")
    rows = unique_reports(heartbeats.select("heartbeat_id", "user_id", "request_ts", "country")).select(
        "heartbeat_id", "user_id", "request_ts", F.to_date("request_ts").alias("day"), F.when(own != "", own).alias("own"))
    order = ["request_ts", "heartbeat_id"]
    first = F.min(F.when(F.col("own").isNotNull(), F.struct(*order, "own")))["own"]
    later_days = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "day").agg(first.alias("first")).select(
        "user_id", "day", F.last("first", ignorenulls=True).over(later_days).alias("next_day"))
    later = Window.partitionBy("user_id", "day").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("filled", F.last("own", ignorenulls=True).over(later)).join(days, ["user_id", "day"])
    country = F.coalesce("filled", "next_day")
    return found.select("heartbeat_id", "user_id", country.alias("country"), (F.col("own").isNull() & country.isNotNull()).alias("is_filled"))


VIEWING_HISTORY_SQL = """
WITH c AS (SELECT title_id FROM title_catalog WHERE asset_type <> 'promo'),
p AS (SELECT legacy_profile_id, arg_min(user_id, profile_id) AS user_id FROM profiles WHERE legacy_profile_id IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT stream_id, legacy_profile_id, title_id, view_date, minutes_watched FROM legacy_streams
      WHERE lower(trim(video_type)) = 'main' AND minutes_watched >= 15 AND view_date < DATE '2023-01-01'),
n AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds FROM heartbeats
      WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 900 AND local_date >= DATE '2023-01-01'),
b AS (SELECT user_id, view_date, title_id, 'old' AS platform, minutes_watched / 60 AS hours FROM o JOIN p USING (legacy_profile_id)
      UNION ALL SELECT user_id, local_date, title_id, 'new', play_seconds / 3600 FROM n)
SELECT user_id, view_date, title_id, platform, COUNT(*) AS plays, SUM(hours) AS hours FROM b JOIN c USING (title_id) GROUP BY ALL
"""

COUNTRY_GAP_FILL_SQL = """
WITH h AS (SELECT heartbeat_id, user_id, request_ts, nullif(upper(trim(country)), '') AS own
           FROM (SELECT DISTINCT heartbeat_id, user_id, request_ts, country FROM heartbeats)),
f AS (SELECT *, first_value(own IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY request_ts, heartbeat_id
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS country FROM h)
SELECT heartbeat_id, user_id, country, own IS NULL AND country IS NOT NULL AS is_filled FROM f
"""
