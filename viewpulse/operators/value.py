"""Viewing per subscriber after launch, value allocation to months, and audience shares.

Denominators (accounts subscribed on a date, in a week, in a 28-day window
or in a month) come from the +1/-1 event counts of ``intervals``; they are
computed once per calendar date and joined to shows by date, never by
pairing periods with shows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import norm_code
from viewpulse.operators.intervals import (
    accounts_in_windows, default_profile_segment, subscribed_per_month,
)
from viewpulse.operators.reach import LAUNCH_SQL, date_bounds, first_active_windows, show_launch_dates
from viewpulse.operators.titles import content_age_labels
from viewpulse.operators.views import show_user_days, unique_reports

MAX_DAY = 365


def show_daily_hours(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Qualified hours per (show_key, local_date)."""
    return (show_user_days(heartbeats, catalog).groupBy("show_key", "local_date")
            .agg((F.sum("seconds") / 3600.0).alias("hours")))


def hours_by_title_day(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame, cycles: DataFrame,
                       max_day: int = MAX_DAY) -> DataFrame:
    """Daily and cumulative hours per show by day since launch, over subscribed accounts."""
    lo, hi = date_bounds(heartbeats)
    launches = show_launch_dates(catalog, windows)
    grid = (launches.select("show_key", "launch_date", F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day"))
            .withColumn("local_date", F.date_add("launch_date", F.col("day")))
            .filter((F.col("local_date") >= F.lit(lo)) & (F.col("local_date") <= F.lit(hi))))
    subs = accounts_in_windows(cycles, [1], lo, hi).select(F.col("start_date").alias("local_date"), "subs")
    run = Window.partitionBy("show_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = (grid.join(show_daily_hours(heartbeats, catalog), ["show_key", "local_date"], "left")
            .withColumn("hours", F.coalesce("hours", F.lit(0.0)))
            .withColumn("cumulative_hours", F.sum("hours").over(run))
            .join(subs, "local_date", "left"))
    return rows.select(
        "show_key", F.col("day").cast("int").alias("day"), "local_date", "hours", "cumulative_hours",
        F.coalesce("subs", F.lit(0)).cast("bigint").alias("subs"),
        F.when(F.col("subs") > 0, F.col("cumulative_hours") / F.col("subs")).alias("hours_per_sub"))


def segment_viewership(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame, cycles: DataFrame,
                       profiles: DataFrame, days: int = 28, unknown: str = "Unknown") -> DataFrame:
    """Viewers and hours per show and segment in the first ``days`` after launch, over segment subscribers."""
    launches = show_launch_dates(catalog, windows)
    bounds = launches.agg(F.min("launch_date").alias("lo"), F.max("launch_date").alias("hi")).first()
    segments = default_profile_segment(profiles)
    subs = (accounts_in_windows(cycles, [days], bounds["lo"], bounds["hi"], segments, missing_segment=unknown)
            .filter(F.col("segment").isNull() | (F.col("segment") != F.lit("ALL")))
            .select(F.col("start_date").alias("launch_date"), "segment", "subs"))
    views = (show_user_days(heartbeats, catalog).join(F.broadcast(launches), "show_key")
             .filter((F.col("local_date") >= F.col("launch_date"))
                     & (F.col("local_date") <= F.date_add("launch_date", days - 1))))
    known = segments.select("user_id", "segment", F.lit(True).alias("_known"))
    views = views.join(known, "user_id", "left").withColumn(
        "segment", F.when(F.col("_known").isNull(), F.lit(unknown)).otherwise(F.col("segment")))
    per_user = views.groupBy("show_key", "segment", "user_id").agg(F.sum("seconds").alias("seconds"))
    watched = per_user.groupBy("show_key", "segment").agg(
        F.count(F.lit(1)).alias("viewers"), (F.sum("seconds") / 3600.0).alias("hours"))
    base = launches.join(subs, "launch_date")
    same = (base.show_key == watched.show_key) & base.segment.eqNullSafe(watched.segment)
    rows = base.join(watched, same, "left").select(base.show_key, base.segment, "viewers", "hours", "subs")
    return rows.select(
        "show_key", "segment", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"), F.col("subs").cast("bigint").alias("subs"),
        (100.0 * F.coalesce("viewers", F.lit(0)) / F.col("subs")).alias("pct_viewers"),
        (F.coalesce("hours", F.lit(0.0)) / F.col("subs")).alias("hours_per_sub"))


def weekly_avg_hours(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame, cycles: DataFrame,
                     weeks: int = 12) -> DataFrame:
    """Hours per subscriber for each week 0..``weeks`` since a show's launch."""
    _, hi = date_bounds(heartbeats)
    launches = show_launch_dates(catalog, windows)
    grid = (launches.select("show_key", "launch_date", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
            .withColumn("week_start", F.date_add("launch_date", F.col("week") * 7))
            .filter(F.col("week_start") <= F.lit(hi)))
    bounds = grid.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    subs = accounts_in_windows(cycles, [7], bounds["lo"], bounds["hi"]).select(
        F.col("start_date").alias("week_start"), "subs")
    daily = show_daily_hours(heartbeats, catalog).join(F.broadcast(launches), "show_key").withColumn(
        "week", F.floor(F.datediff("local_date", "launch_date") / 7).cast("int")).filter(
        (F.col("week") >= 0) & (F.col("week") <= weeks))
    hours = daily.groupBy("show_key", "week").agg(F.sum("hours").alias("hours"))
    rows = grid.join(hours, ["show_key", "week"], "left").join(subs, "week_start", "left")
    h = F.coalesce("hours", F.lit(0.0))
    return rows.select(
        "show_key", F.col("week").cast("int").alias("week"), h.alias("hours"),
        F.coalesce("subs", F.lit(0)).cast("bigint").alias("subs"),
        F.when(F.col("subs") > 0, h / F.col("subs")).alias("avg_hours"))


def evergreen_titles(hours_by_day: DataFrame, min_h60: float = 0.015, growth: float = 1.4) -> DataFrame:
    """Shows whose hours per subscriber keep growing from day 60 to day 91."""
    h60 = hours_by_day.filter(F.col("day") == 60).select("show_key", F.col("hours_per_sub").alias("h60"))
    h91 = hours_by_day.filter(F.col("day") == 91).select("show_key", F.col("hours_per_sub").alias("h91"))
    return (h60.join(h91, "show_key")
            .filter((F.col("h60") >= min_h60) & (F.col("h91") >= growth * F.col("h60")))
            .select("show_key", "h60", "h91", (F.col("h91") / F.col("h60")).alias("growth")))


def decay_weights(a: float, b: float, c: float, days: int = 60) -> list[tuple[int, float]]:
    """(x, weight) for x = 1..days: f(x) = a exp(b x) + c normalised to sum 1 (fixed by the parameters)."""
    f = [a * math.exp(b * x) + c for x in range(1, days + 1)]
    total = sum(f)
    return [(x, v / total) for x, v in zip(range(1, days + 1), f)]


def value_allocation(hours_by_day: DataFrame, a: float, b: float, c: float, days: int = 60) -> DataFrame:
    """Spread each show's first-``days`` value over its days by a normalised decay, summed by month."""
    values = hours_by_day.filter(F.col("day") == days - 1).select(
        "show_key", F.col("local_date").alias("last_date"), F.col("cumulative_hours").alias("value"))
    weights = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(w).alias("weight"))
                        for x, w in decay_weights(a, b, c, days)])
    spread = (values.select("show_key", "last_date", "value", F.inline(weights))
              .withColumn("local_date", F.date_add(F.date_sub("last_date", days - 1), F.col("x") - 1)))
    return spread.groupBy("show_key", F.trunc("local_date", "month").alias("month")).agg(
        F.sum(F.col("value") * F.col("weight")).alias("allocated"))


def slate_month_share(allocation: DataFrame) -> DataFrame:
    """Each show's allocated value per month and its share of the month's total."""
    month = Window.partitionBy("month")
    return allocation.select(
        "show_key", "month", "allocated", F.sum("allocated").over(month).alias("month_total")).withColumn(
        "share", F.when(F.col("month_total") != 0, F.col("allocated") / F.col("month_total")))


def territory_compare(heartbeats: DataFrame, geo: DataFrame, windows: DataFrame,
                      territory_a: str, territory_b: str, days: int = 28) -> DataFrame:
    """Percent of active accounts reached by day ``days - 1`` after launch, territory A against B."""
    places = F.broadcast(geo.select(F.col("country_iso_code").alias("code"), "territory"))
    pair = [territory_a, territory_b]
    located = (heartbeats.select("heartbeat_id", "user_id", "title_id", "local_date", "play_seconds", "video_type",
                                 norm_code("country").alias("code"))
               .join(places, "code").filter(F.col("territory").isin(*pair)))
    last = located.groupBy("territory").agg(F.max("local_date").alias("last_date"))
    launches = (windows.filter(F.col("territory").isin(*pair))
                .groupBy("title_id", "territory").agg(F.to_date(F.min("start_utc")).alias("launch"))
                .join(F.broadcast(last), "territory")
                .filter(F.date_add("launch", days - 1) <= F.col("last_date")))
    views = unique_reports(located.filter(
        F.col("title_id").isNotNull() & (norm_code("video_type", upper=False) == F.lit("main"))
        & (F.col("play_seconds") >= 120) & (F.col("play_seconds") <= 86400)))
    reached = (views.join(launches, ["title_id", "territory"])
               .filter(F.col("local_date").between(F.col("launch"), F.date_add("launch", days - 1)))
               .groupBy("title_id", "territory").agg(F.count_distinct("user_id").alias("viewers")))
    bases = None
    for t in pair:
        here = located.filter(F.col("territory") == t)
        _, last_day = date_bounds(here)
        if last_day is None:
            continue
        starts = launches.filter(F.col("territory") == t).select(F.col("launch").alias("start_date")).distinct()
        b = (first_active_windows(here.select("user_id", "local_date").distinct(), days - 1, starts, last_day)
             .filter(F.col("day") == days - 1)
             .select(F.lit(t).alias("territory"), F.col("start_date").alias("launch"),
                     F.col("cumulative_users").alias("base")))
        bases = b if bases is None else bases.unionByName(b)
    spark = heartbeats.sparkSession
    if bases is None:
        return spark.createDataFrame([], "title_id string, pct_a double, pct_b double, diff double")
    pct = (launches.join(bases, ["territory", "launch"]).join(reached, ["title_id", "territory"], "left")
           .select("title_id", "territory",
                   F.when(F.col("base") > 0, 100.0 * F.coalesce("viewers", F.lit(0)) / F.col("base")).alias("pct")))
    a = pct.filter(F.col("territory") == territory_a).select("title_id", F.col("pct").alias("pct_a"))
    b = pct.filter(F.col("territory") == territory_b).select("title_id", F.col("pct").alias("pct_b"))
    return a.join(b, "title_id").withColumn("diff", F.col("pct_a") - F.col("pct_b"))


def pillar_viewership(heartbeats: DataFrame, catalog: DataFrame, cycles: DataFrame) -> DataFrame:
    """Monthly reach by content pillar and content age, over accounts subscribed that month."""
    views = content_age_labels(heartbeats, catalog, keep_attributes=True).withColumn(
        "month", F.trunc("local_date", "month"))
    per_user = views.groupBy("month", F.col("content_category").alias("pillar"), "content_age", "user_id").agg(
        F.sum("play_seconds").alias("seconds"))
    cells = per_user.groupBy("month", "pillar", "content_age").agg(
        F.count(F.lit(1)).cast("bigint").alias("viewers"), (F.sum("seconds") / 3600.0).alias("hours"))
    lo, hi = date_bounds(heartbeats)
    subs = subscribed_per_month(cycles, lo, hi)
    rows = cells.join(subs, "month", "left")
    return rows.select("month", "pillar", "content_age", "viewers", "hours",
                       F.coalesce("subs", F.lit(0)).cast("bigint").alias("subs"),
                       F.when(F.col("subs") > 0, 100.0 * F.col("viewers") / F.col("subs")).alias("reach_pct"))


def content_mix(heartbeats: DataFrame, catalog: DataFrame, heavy: float = 0.85) -> DataFrame:
    """Per account and month: share of hours on library content and a mix class."""
    views = content_age_labels(heartbeats, catalog, keep_attributes=True)
    lib = F.when(F.col("content_age") == "library", F.col("play_seconds")).otherwise(0.0)
    rows = views.groupBy("user_id", F.trunc("local_date", "month").alias("month")).agg(
        F.sum("play_seconds").alias("seconds"), F.sum(lib).alias("lib_seconds"))
    share = F.when(F.col("seconds") != 0, F.col("lib_seconds") / F.col("seconds"))
    out = rows.select("user_id", "month", (F.col("seconds") / 3600.0).alias("hours"), share.alias("library_share"))
    s = F.col("library_share")
    return out.withColumn("mix", F.when(s >= heavy, "library_heavy").when(s == 0, "new_only")
                          .when(s.isNotNull(), "mixed"))


_SHOW_VIEWS_SQL = """
hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
assets AS (
  SELECT title_id, CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
                        ELSE title_id END AS show_key
  FROM title_catalog WHERE asset_type <> 'promo'),
launch AS (""" + LAUNCH_SQL + """),
qv AS (
  SELECT a.show_key, h.user_id, h.local_date, h.play_seconds FROM hb h JOIN assets a ON a.title_id = h.title_id
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120),
b AS (SELECT MIN(local_date) AS d0, MAX(local_date) AS d1 FROM heartbeats)
"""

HOURS_BY_TITLE_DAY_SQL = """
WITH {views},
grid AS (SELECT l.show_key, CAST(k.k AS INTEGER) AS day, CAST(l.launch_date + CAST(k.k AS INTEGER) AS DATE) AS local_date
         FROM launch l, range(0, 366) k(k), b
         WHERE l.launch_date + CAST(k.k AS INTEGER) BETWEEN b.d0 AND b.d1),
h AS (SELECT show_key, local_date, SUM(play_seconds) / 3600.0 AS hours FROM qv GROUP BY ALL),
d AS (SELECT g.show_key, g.day, g.local_date, COALESCE(h.hours, 0) AS hours FROM grid g LEFT JOIN h USING (show_key, local_date)),
s AS (SELECT x.local_date, (SELECT COUNT(DISTINCT c.user_id) FROM subscription_cycles c
                            WHERE c.cycle_start <= x.local_date AND (c.cycle_expire >= x.local_date OR c.cycle_expire IS NULL)) AS subs
      FROM (SELECT DISTINCT local_date FROM grid) x)
SELECT d.show_key, d.day, d.local_date, d.hours,
       SUM(d.hours) OVER (PARTITION BY d.show_key ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_hours,
       s.subs,
       CASE WHEN s.subs > 0 THEN SUM(d.hours) OVER (PARTITION BY d.show_key ORDER BY d.day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / s.subs END AS hours_per_sub
FROM d JOIN s USING (local_date)
""".format(views=_SHOW_VIEWS_SQL)

SEGMENT_VIEWERSHIP_SQL = """
WITH {views},
seg AS (SELECT user_id, segment FROM (
          SELECT user_id, segment, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY profile_id) AS r
          FROM profiles WHERE is_default) WHERE r = 1),
accounts AS (SELECT DISTINCT user_id FROM subscription_cycles),
subs AS (
  SELECT l.show_key, CASE WHEN s.user_id IS NULL THEN 'Unknown' ELSE s.segment END AS segment,
         COUNT(DISTINCT c.user_id) AS subs
  FROM launch l JOIN subscription_cycles c
    ON c.cycle_start <= l.launch_date + 27 AND (c.cycle_expire >= l.launch_date OR c.cycle_expire IS NULL)
  LEFT JOIN seg s ON s.user_id = c.user_id
  GROUP BY ALL),
w AS (
  SELECT q.show_key, CASE WHEN s.user_id IS NULL THEN 'Unknown' ELSE s.segment END AS segment,
         COUNT(DISTINCT q.user_id) AS viewers, SUM(q.play_seconds) / 3600.0 AS hours
  FROM qv q JOIN launch l USING (show_key) LEFT JOIN seg s ON s.user_id = q.user_id
  WHERE q.local_date BETWEEN l.launch_date AND l.launch_date + 27
  GROUP BY ALL)
SELECT subs.show_key, subs.segment, COALESCE(w.viewers, 0) AS viewers, COALESCE(w.hours, 0) AS hours, subs.subs,
       100.0 * COALESCE(w.viewers, 0) / subs.subs AS pct_viewers, COALESCE(w.hours, 0) / subs.subs AS hours_per_sub
FROM subs LEFT JOIN w ON w.show_key = subs.show_key AND w.segment IS NOT DISTINCT FROM subs.segment
""".format(views=_SHOW_VIEWS_SQL)

WEEKLY_AVG_HOURS_SQL = """
WITH {views},
grid AS (SELECT l.show_key, l.launch_date, CAST(k.k AS INTEGER) AS week,
                CAST(l.launch_date + 7 * CAST(k.k AS INTEGER) AS DATE) AS ws
         FROM launch l, range(0, 13) k(k), b WHERE l.launch_date + 7 * CAST(k.k AS INTEGER) <= b.d1),
h AS (SELECT q.show_key, CAST(floor((q.local_date - l.launch_date) / 7) AS INTEGER) AS week,
             SUM(q.play_seconds) / 3600.0 AS hours
      FROM qv q JOIN launch l USING (show_key)
      WHERE q.local_date >= l.launch_date AND floor((q.local_date - l.launch_date) / 7) <= 12 GROUP BY ALL),
s AS (SELECT x.ws, (SELECT COUNT(DISTINCT c.user_id) FROM subscription_cycles c
                    WHERE c.cycle_start <= x.ws + 6 AND (c.cycle_expire >= x.ws OR c.cycle_expire IS NULL)) AS subs
      FROM (SELECT DISTINCT ws FROM grid) x)
SELECT g.show_key, g.week, COALESCE(h.hours, 0) AS hours, s.subs,
       CASE WHEN s.subs > 0 THEN COALESCE(h.hours, 0) / s.subs END AS avg_hours
FROM grid g LEFT JOIN h USING (show_key, week) JOIN s USING (ws)
""".format(views=_SHOW_VIEWS_SQL)

EVERGREEN_TITLES_SQL = """
WITH d AS ({hours})
SELECT a.show_key, a.hours_per_sub AS h60, b.hours_per_sub AS h91, b.hours_per_sub / a.hours_per_sub AS growth
FROM d a JOIN d b ON b.show_key = a.show_key AND a.day = 60 AND b.day = 91
WHERE a.hours_per_sub >= 0.015 AND b.hours_per_sub >= 1.4 * a.hours_per_sub
""".format(hours=HOURS_BY_TITLE_DAY_SQL)

VALUE_ALLOCATION_SQL_TEMPLATE = """
WITH d AS ({hours}),
v AS (SELECT show_key, CAST(local_date - 59 AS DATE) AS launch_day, cumulative_hours AS value FROM d WHERE day = 59),
f AS (SELECT CAST(x AS INTEGER) AS x, {a} * exp({b} * x) + {c} AS f FROM range(1, 61) t(x)),
tot AS (SELECT SUM(f) AS t FROM f)
SELECT v.show_key, CAST(date_trunc('month', v.launch_day + f.x - 1) AS DATE) AS month,
       SUM(v.value * f.f / tot.t) AS allocated
FROM v, f, tot GROUP BY ALL
"""

SLATE_MONTH_SHARE_SQL_TEMPLATE = """
WITH a AS ({allocation}),
m AS (SELECT month, SUM(allocated) AS month_total FROM a GROUP BY month)
SELECT a.show_key, a.month, a.allocated, m.month_total,
       CASE WHEN m.month_total <> 0 THEN a.allocated / m.month_total END AS share
FROM a JOIN m USING (month)
"""

TERRITORY_COMPARE_SQL_TEMPLATE = """
WITH loc AS (SELECT h.*, g.territory FROM heartbeats h JOIN geo_map g ON g.country_iso_code = upper(trim(h.country))
             WHERE g.territory IN ('{a}', '{b}')),
last AS (SELECT territory, MAX(local_date) AS d1 FROM loc GROUP BY territory),
l AS (SELECT w.title_id, w.territory, CAST(MIN(w.start_utc) AS DATE) AS launch
      FROM offering_windows w WHERE w.territory IN ('{a}', '{b}') GROUP BY ALL),
lk AS (SELECT l.* FROM l JOIN last USING (territory) WHERE l.launch + 27 <= last.d1),
v AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, territory FROM loc
      WHERE title_id IS NOT NULL AND lower(trim(video_type)) = 'main' AND play_seconds >= 120 AND play_seconds <= 86400),
p AS (
  SELECT lk.title_id, lk.territory,
         (SELECT COUNT(DISTINCT v.user_id) FROM v WHERE v.title_id = lk.title_id AND v.territory = lk.territory
            AND v.local_date BETWEEN lk.launch AND lk.launch + 27) AS viewers,
         (SELECT COUNT(DISTINCT x.user_id) FROM loc x WHERE x.territory = lk.territory
            AND x.local_date BETWEEN lk.launch AND lk.launch + 27) AS base
  FROM lk)
SELECT a.title_id, CASE WHEN a.base > 0 THEN 100.0 * a.viewers / a.base END AS pct_a,
       CASE WHEN b.base > 0 THEN 100.0 * b.viewers / b.base END AS pct_b,
       CASE WHEN a.base > 0 THEN 100.0 * a.viewers / a.base END
         - CASE WHEN b.base > 0 THEN 100.0 * b.viewers / b.base END AS diff
FROM p a JOIN p b ON a.title_id = b.title_id AND a.territory = '{a}' AND b.territory = '{b}'
"""

_CONTENT_AGE_SQL = """
lv AS (
  SELECT h.heartbeat_id, h.user_id, h.title_id, h.local_date, h.play_seconds, c.content_category,
         CASE WHEN h.local_date - c.air_date >= 365 THEN 'library' ELSE 'new' END AS content_age
  FROM (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats) h
  JOIN title_catalog c ON c.title_id = h.title_id
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120)
"""

PILLAR_VIEWERSHIP_SQL = """
WITH {lv},
cells AS (SELECT CAST(date_trunc('month', local_date) AS DATE) AS month, content_category AS pillar, content_age,
                 COUNT(DISTINCT user_id) AS viewers, SUM(play_seconds) / 3600.0 AS hours FROM lv GROUP BY ALL),
s AS (SELECT x.month, (SELECT COUNT(DISTINCT c.user_id) FROM subscription_cycles c
                       WHERE c.cycle_start <= last_day(x.month) AND (c.cycle_expire >= x.month OR c.cycle_expire IS NULL)) AS subs
      FROM (SELECT DISTINCT month FROM cells) x)
SELECT cells.*, s.subs, CASE WHEN s.subs > 0 THEN 100.0 * cells.viewers / s.subs END AS reach_pct
FROM cells JOIN s USING (month)
""".format(lv=_CONTENT_AGE_SQL)

CONTENT_MIX_SQL = """
WITH {lv},
m AS (SELECT user_id, CAST(date_trunc('month', local_date) AS DATE) AS month, SUM(play_seconds) AS s,
             SUM(CASE WHEN content_age = 'library' THEN play_seconds ELSE 0 END) AS ls FROM lv GROUP BY ALL)
SELECT user_id, month, s / 3600.0 AS hours, CASE WHEN s <> 0 THEN ls / s END AS library_share,
       CASE WHEN s = 0 THEN NULL WHEN ls / s >= 0.85 THEN 'library_heavy' WHEN ls / s = 0 THEN 'new_only'
            ELSE 'mixed' END AS mix
FROM m
""".format(lv=_CONTENT_AGE_SQL)
