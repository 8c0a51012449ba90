"""Reach of shows and of the service: viewers, first-time viewers, active bases.

The counting problems here ("distinct accounts active in [d, d+k] for every
start d and every k") are solved without range joins: each account-day is
turned into the (bounded) set of windows in which it is the account's first
active day, and windows are then summed.  An account-day contributes to at
most ``max_day + 1`` windows, so the work grows linearly with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import clamp_launch
from viewpulse.operators.views import (
    active_user_days, catalog_assets, qualified_reports, show_user_days, unique_reports,
)


def date_bounds(df: DataFrame, col: str = "local_date"):
    """Least and greatest value of a date column (one tiny aggregate)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def title_reach_daily(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per show and day: viewers, plays, hours, first-time and cumulative viewers."""
    sud = show_user_days(heartbeats, catalog)
    daily = sud.groupBy("show_key", "local_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("plays").alias("plays"),
        (F.sum("seconds") / 3600.0).alias("hours"))
    firsts = (sud.groupBy("show_key", "user_id").agg(F.min("local_date").alias("local_date"))
              .groupBy("show_key", "local_date").agg(F.count(F.lit(1)).alias("first_viewers")))
    w = Window.partitionBy("show_key").orderBy("local_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(firsts, ["show_key", "local_date"], "left")
            .withColumn("first_viewers", F.coalesce("first_viewers", F.lit(0)).cast("bigint"))
            .withColumn("cumulative_viewers", F.sum("first_viewers").over(w).cast("bigint"))
            .select("show_key", "local_date", F.col("viewers").cast("bigint").alias("viewers"),
                    F.col("plays").cast("bigint").alias("plays"), "hours", "first_viewers",
                    "cumulative_viewers"))


def daily_viewers(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct accounts, plays and hours of qualified views per day."""
    rows = qualified_reports(heartbeats, catalog).select("local_date", "user_id", "heartbeat_id",
                                                         "play_seconds")
    per_user = (rows.repartition("local_date", "user_id")
                .groupBy("local_date", "user_id", "heartbeat_id").agg(F.max("play_seconds").alias("s"))
                .groupBy("local_date", "user_id").agg(F.count(F.lit(1)).alias("plays"),
                                                      F.sum("s").alias("seconds")))
    return per_user.groupBy("local_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("viewers"),
        F.sum("plays").cast("bigint").alias("plays"),
        (F.sum("seconds") / 3600.0).alias("hours"))


def approx_daily_reach(heartbeats: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per show and day: HyperLogLog estimate of viewers, exact plays and hours.

    Reports are de-duplicated on their id (an evenly spread key), and the
    sketches are merged map-side, so a show-day holding a large share of all
    plays never lands in one task.  A sketch grows with its viewers, up to the
    size that the relative error ``rsd`` takes, as most show-days have few.
    """
    registers = math.ceil(math.log2((1.04 / rsd) ** 2))
    rows = unique_reports(qualified_reports(heartbeats, catalog).select(
        "heartbeat_id", "show_key", "local_date", "user_id", "play_seconds"))
    return rows.groupBy("show_key", "local_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).alias("viewers_est"),
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        (F.sum("play_seconds") / 3600.0).alias("hours"))


def hours_ranking(reach_daily: DataFrame) -> DataFrame:
    """Dense rank of shows by hours within each day and the show's monthly hours."""
    by_day = Window.partitionBy("local_date").orderBy(F.desc("hours"))
    by_month = Window.partitionBy("show_key", F.trunc("local_date", "month"))
    return reach_daily.select(
        "show_key", "local_date", "hours",
        F.dense_rank().over(by_day).alias("rank_in_day"),
        F.sum("hours").over(by_month).alias("month_hours"))


def first_active_windows(user_days: DataFrame, max_day: int, starts: DataFrame,
                         last_date) -> DataFrame:
    """New and cumulative active accounts for windows [d, d + k].

    ``user_days`` holds distinct (user_id, local_date); ``starts`` holds the
    start dates ``start_date`` to report (at most one per calendar day).  For
    every start d and k in 0..max_day with d + k <= ``last_date``:
    new_users = accounts whose first active day within [d, d + max_day] is
    d + k, cumulative_users = accounts active in [d, d + k].

    An account-day t with previous active day p is the first active day of
    windows starting in (p, t] and no earlier than t - max_day, so each
    account-day belongs to at most max_day + 1 start dates.  Account-days are
    counted by (p, t) first, so only that small table is expanded.
    """
    by_user = Window.partitionBy("user_id").orderBy("local_date")
    prev = F.lag("local_date").over(by_user)
    earliest = F.date_sub(F.col("local_date"), max_day)
    first_start = F.when(prev.isNull(), earliest).otherwise(F.greatest(F.date_add(prev, 1), earliest))
    spans = (user_days.select("local_date", first_start.alias("lo"))
             .groupBy("lo", "local_date").agg(F.count(F.lit(1)).alias("accounts")))
    expanded = (spans.select("local_date", "accounts", F.explode(F.sequence("lo", "local_date")).alias("start_date"))
                .join(F.broadcast(starts.select("start_date")), "start_date", "left_semi"))
    counts = expanded.groupBy("start_date", F.datediff("local_date", "start_date").alias("day")).agg(
        F.sum("accounts").alias("new_users"))
    grid = (starts.select("start_date")
            .filter(F.col("start_date") <= F.lit(last_date))
            .select("start_date", F.explode(F.sequence(
                F.lit(0), F.least(F.lit(max_day), F.datediff(F.lit(last_date), "start_date")))).alias("day")))
    w = Window.partitionBy("start_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(counts, ["start_date", "day"], "left")
            .withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("bigint"))
            .withColumn("cumulative_users", F.sum("new_users").over(w).cast("bigint"))
            .select("start_date", F.col("day").cast("int").alias("day"), "new_users", "cumulative_users"))


def calendar(spark, first_date, last_date, name: str = "start_date") -> DataFrame:
    """One row per date from ``first_date`` to ``last_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))).alias(name))


def active_base_cumulative(heartbeats: DataFrame, max_day: int = 28) -> DataFrame:
    """For each start date and day 0..max_day: new and cumulative active accounts."""
    days = active_user_days(heartbeats)
    lo, hi = date_bounds(heartbeats)
    starts = calendar(heartbeats.sparkSession, lo, hi)
    return first_active_windows(days, max_day, starts, hi)


def missing_active_cells(heartbeats: DataFrame, stored: DataFrame, max_day: int = 28) -> DataFrame:
    """The cells (start_date, day) of ``active_base_cumulative`` that ``stored`` lacks.

    These are all days of new start dates and the later days of start dates
    whose window was still open.  Only reports from the earliest such start
    date on are read.
    """
    lo, hi = date_bounds(heartbeats)
    have = stored.groupBy("start_date").agg(F.count(F.lit(1)).alias("have"))
    due = F.least(F.lit(max_day), F.datediff(F.lit(hi).cast("date"), "start_date")) + 1
    starts = (calendar(heartbeats.sparkSession, lo, hi).join(have, "start_date", "left")
              .filter(F.coalesce("have", F.lit(0)) < due).select("start_date"))
    first = starts.agg(F.min("start_date")).first()[0]
    if first is None:
        return stored.limit(0)
    recent = active_user_days(heartbeats.filter(F.col("local_date") >= F.lit(first)))
    return first_active_windows(recent, max_day, starts, hi).join(
        stored.select("start_date", "day"), ["start_date", "day"], "left_anti").select(*stored.columns)


def show_launch_dates(catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Launch date per show: its earliest offer start, raised to the platform launch.

    Offers of promos count, since a show is announced with them; a show that
    has only promos is left out.  All jobs take their launch dates from here.
    """
    shows = catalog_assets(catalog).select("show_key").distinct()
    first = windows.groupBy("title_id").agg(F.min("start_utc").alias("first_start"))
    return (catalog_assets(catalog, include_promos=True).select("title_id", "show_key").join(first, "title_id")
            .groupBy("show_key").agg(F.min("first_start").alias("first_start")).filter(F.col("first_start").isNotNull())
            .join(shows, "show_key", "left_semi")
            .select("show_key", clamp_launch("first_start").alias("launch_date")))


def pct_actives_daily(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame,
                      max_day: int = 90) -> DataFrame:
    """Percent of active accounts that viewed a show by each day since launch."""
    lo, hi = date_bounds(heartbeats)
    launches = show_launch_dates(catalog, windows).filter(
        (F.col("launch_date") >= F.lit(lo)) & (F.col("launch_date") <= F.lit(hi)))
    sud = show_user_days(heartbeats, catalog).select("show_key", "user_id", "local_date")
    firsts = (sud.join(launches, "show_key")
              .filter((F.col("local_date") >= F.col("launch_date"))
                      & (F.col("local_date") <= F.date_add("launch_date", max_day)))
              .groupBy("show_key", "user_id").agg(F.min("local_date").alias("first_date"),
                                                  F.first("launch_date").alias("launch_date"))
              .groupBy("show_key", F.datediff("first_date", "launch_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("new_viewers")))
    base = first_active_windows(
        active_user_days(heartbeats), max_day,
        launches.select(F.col("launch_date").alias("start_date")).distinct(), hi)
    grid = launches.select("show_key", "launch_date", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(max_day), F.datediff(F.lit(hi), "launch_date")))).alias("day"))
    w = Window.partitionBy("show_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(firsts, ["show_key", "day"], "left")
           .withColumn("viewers", F.sum(F.coalesce("new_viewers", F.lit(0))).over(w).cast("bigint"))
           .join(base.select(F.col("start_date").alias("launch_date"), "day",
                             F.col("cumulative_users").alias("base")), ["launch_date", "day"], "left"))
    return out.select(
        "show_key", "launch_date", F.col("day").cast("int").alias("day"), "viewers",
        F.col("base").cast("bigint").alias("base"),
        F.when(F.col("base") > 0, 100.0 * F.col("viewers") / F.col("base")).alias("pct_actives"))


# The launch date of each show, promos included.
LAUNCH_SQL = """
  SELECT k.show_key, GREATEST(CAST(MIN(w.start_utc) AS DATE), DATE '2022-01-11') AS launch_date
  FROM (SELECT title_id, asset_type, CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
                                          ELSE title_id END AS show_key FROM title_catalog) k
  LEFT JOIN offering_windows w ON w.title_id = k.title_id
  GROUP BY k.show_key HAVING MIN(w.start_utc) IS NOT NULL AND COUNT(*) FILTER (WHERE k.asset_type <> 'promo') > 0"""

TITLE_REACH_DAILY_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
assets AS (
  SELECT title_id, CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
                        ELSE title_id END AS show_key
  FROM title_catalog WHERE asset_type <> 'promo'),
qv AS (
  SELECT a.show_key, h.user_id, h.local_date, h.play_seconds FROM hb h JOIN assets a ON a.title_id = h.title_id
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120),
daily AS (
  SELECT show_key, local_date, COUNT(DISTINCT user_id) AS viewers, COUNT(*) AS plays,
         SUM(play_seconds) / 3600.0 AS hours FROM qv GROUP BY show_key, local_date),
firsts AS (
  SELECT show_key, first_date AS local_date, COUNT(*) AS first_viewers
  FROM (SELECT show_key, user_id, MIN(local_date) AS first_date FROM qv GROUP BY show_key, user_id)
  GROUP BY show_key, first_date)
SELECT d.show_key, d.local_date, d.viewers, d.plays, d.hours,
       COALESCE(f.first_viewers, 0) AS first_viewers,
       SUM(COALESCE(f.first_viewers, 0)) OVER (PARTITION BY d.show_key ORDER BY d.local_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_viewers
FROM daily d LEFT JOIN firsts f USING (show_key, local_date)
"""

DAILY_VIEWERS_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats)
SELECT h.local_date, COUNT(DISTINCT h.user_id) AS viewers, COUNT(*) AS plays, SUM(h.play_seconds) / 3600.0 AS hours
FROM hb h JOIN title_catalog c ON c.title_id = h.title_id AND c.asset_type <> 'promo'
WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120
GROUP BY h.local_date
"""

ACTIVE_BASE_CUMULATIVE_SQL = """
WITH ud AS (SELECT DISTINCT user_id, local_date FROM heartbeats),
b AS (SELECT MIN(local_date) AS d0, MAX(local_date) AS d1 FROM heartbeats),
grid AS (
  SELECT CAST(s.d AS DATE) AS start_date, CAST(k.k AS INTEGER) AS day
  FROM b, generate_series(b.d0, b.d1, INTERVAL 1 DAY) AS s(d), range(0, 29) AS k(k)
  WHERE CAST(s.d AS DATE) + CAST(k.k AS INTEGER) <= b.d1),
firsts AS (
  SELECT g.start_date, u.user_id, MIN(u.local_date) AS first_date
  FROM (SELECT DISTINCT start_date FROM grid) g JOIN ud u
    ON u.local_date BETWEEN g.start_date AND g.start_date + 28
  GROUP BY g.start_date, u.user_id)
SELECT g.start_date, g.day,
  (SELECT COUNT(*) FROM firsts f WHERE f.start_date = g.start_date AND f.first_date = g.start_date + g.day) AS new_users,
  (SELECT COUNT(DISTINCT u.user_id) FROM ud u WHERE u.local_date BETWEEN g.start_date AND g.start_date + g.day) AS cumulative_users
FROM grid g
"""

HOURS_RANKING_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
qv AS (
  SELECT CASE WHEN c.series_id IS NOT NULL THEN c.series_id || '-S' || CAST(COALESCE(c.season_number, 1) AS VARCHAR)
              ELSE c.title_id END AS show_key, h.local_date, h.play_seconds
  FROM hb h JOIN title_catalog c ON c.title_id = h.title_id AND c.asset_type <> 'promo'
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120),
d AS (SELECT show_key, local_date, SUM(play_seconds) / 3600.0 AS hours FROM qv GROUP BY ALL)
SELECT show_key, local_date, hours,
       DENSE_RANK() OVER (PARTITION BY local_date ORDER BY hours DESC) AS rank_in_day,
       SUM(hours) OVER (PARTITION BY show_key, date_trunc('month', local_date)) AS month_hours
FROM d
"""

USER_DAYS_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, local_date, play_seconds FROM heartbeats)
SELECT user_id, local_date, COUNT(*) AS plays, SUM(play_seconds) AS seconds FROM hb GROUP BY user_id, local_date
"""

PCT_ACTIVES_DAILY_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
b AS (SELECT MIN(local_date) AS d0, MAX(local_date) AS d1 FROM heartbeats),
assets AS (
  SELECT title_id, CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
                        ELSE title_id END AS show_key
  FROM title_catalog WHERE asset_type <> 'promo'),
launch AS (""" + LAUNCH_SQL + """),
qv AS (
  SELECT DISTINCT a.show_key, h.user_id, h.local_date FROM hb h JOIN assets a ON a.title_id = h.title_id
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120),
grid AS (
  SELECT l.show_key, l.launch_date, CAST(k.k AS INTEGER) AS day
  FROM launch l, b, range(0, 91) k(k)
  WHERE l.launch_date >= b.d0 AND l.launch_date + CAST(k.k AS INTEGER) <= b.d1),
ud AS (SELECT DISTINCT user_id, local_date FROM heartbeats),
v AS (
  SELECT g.show_key, g.day, COUNT(DISTINCT q.user_id) AS viewers
  FROM grid g LEFT JOIN qv q ON q.show_key = g.show_key AND q.local_date BETWEEN g.launch_date AND g.launch_date + g.day
  GROUP BY g.show_key, g.day),
bs AS (
  SELECT s.launch_date, s.day, COUNT(DISTINCT u.user_id) AS base
  FROM (SELECT DISTINCT launch_date, day FROM grid) s
  LEFT JOIN ud u ON u.local_date BETWEEN s.launch_date AND s.launch_date + s.day
  GROUP BY s.launch_date, s.day)
SELECT g.show_key, g.launch_date, g.day, v.viewers, bs.base,
       CASE WHEN bs.base > 0 THEN 100.0 * v.viewers / bs.base END AS pct_actives
FROM grid g JOIN v USING (show_key, day) JOIN bs USING (launch_date, day)
"""
