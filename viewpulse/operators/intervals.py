"""Interval logic: offer windows, platform clock and subscribed-account counts.

Range problems are solved with window functions over small per-key groups
(islands of overlapping intervals) and with +1/-1 events summed along a
date axis, never with a range join between a calendar and a fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import norm_code, is_main_video

FAR_FUTURE = "9999-12-31 00:00:00"


def merge_offer_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or touching windows per (title, territory) into spans."""
    far = F.lit(FAR_FUTURE).cast("timestamp")
    w = windows.dropDuplicates(["window_id"]).select(
        "title_id", "territory", "window_id", "start_utc", F.coalesce("end_utc", far).alias("end_eff"))
    order = Window.partitionBy("title_id", "territory").orderBy("start_utc", "window_id")
    prev_end = F.max("end_eff").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = w.withColumn("new_span", F.when(prev_end.isNull() | (F.col("start_utc") > prev_end), 1).otherwise(0))
    flagged = flagged.withColumn("span_no", F.sum("new_span").over(
        order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    spans = flagged.groupBy("title_id", "territory", "span_no").agg(
        F.min("start_utc").alias("span_start"), F.max("end_eff").alias("end_eff"),
        F.count_distinct("window_id").alias("windows"))
    return spans.select(
        "title_id", "territory", "span_no", "span_start",
        F.when(F.col("end_eff") == far, F.lit(None).cast("timestamp")).otherwise(F.col("end_eff")).alias("span_end"),
        F.col("windows").cast("bigint").alias("windows"))


def first_offered_levels(windows: DataFrame) -> DataFrame:
    """First offer time at channel, territory and whole-platform level, one scan."""
    keys = ["title_id", "territory", "brand", "channel"]
    agg = windows.groupingSets([keys, ["title_id", "territory"], ["title_id"]], *keys).agg(
        F.min("start_utc").alias("first_offered_ts"),
        F.max("end_utc").alias("max_end"),
        F.max(F.col("end_utc").isNull().cast("int")).alias("open_ended"),
        F.count_distinct("window_id").cast("bigint").alias("window_count"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "channel").when(F.col("gid") == 3, "territory").otherwise("all")
    return agg.select(
        level.alias("level"), *keys, "first_offered_ts",
        F.when(F.col("open_ended") == 1, F.lit(None).cast("timestamp")).otherwise(F.col("max_end")).alias("last_end_ts"),
        "window_count")


def _micros(c: Column | str) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def platform_clock_reach(windows: DataFrame, heartbeats: DataFrame, geo: DataFrame,
                         min_seconds: int = 120) -> DataFrame:
    """Cumulative first viewers per title and territory on the offered-time clock.

    The clock at instant x is the offered time before x (sum of earlier span
    lengths plus time into the current span), in whole days.
    """
    spans = merge_offer_windows(windows)
    order = Window.partitionBy("title_id", "territory").orderBy("span_no")
    length = _micros("span_end") - _micros("span_start")
    spans = spans.select(
        "title_id", "territory", "span_start", "span_end",
        F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset_us"))
    views = (heartbeats.filter(is_main_video() & (F.col("play_seconds") >= min_seconds))
             .select("title_id", "user_id", "request_ts", norm_code("country").alias("code"))
             .join(geo.select(F.col("country_iso_code").alias("code"), "territory"), "code"))
    inside = views.join(spans, (views.title_id == spans.title_id) & (views.territory == spans.territory)
                        & (views.request_ts >= spans.span_start)
                        & (spans.span_end.isNull() | (views.request_ts <= spans.span_end)))
    clock = spans.offset_us + _micros(views.request_ts) - _micros(spans.span_start)
    firsts = (inside.select(views.title_id, views.territory, views.user_id, clock.alias("clock_us"))
              .groupBy("title_id", "territory", "user_id").agg(F.min("clock_us").alias("clock_us"))
              .select("title_id", "territory",
                      F.floor(F.col("clock_us") / F.lit(86400000000)).cast("int").alias("days_on_platform")))
    counts = firsts.groupBy("title_id", "territory", "days_on_platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("first_viewers"))
    run = Window.partitionBy("title_id", "territory").orderBy("days_on_platform").rowsBetween(
        Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative_viewers", F.sum("first_viewers").over(run).cast("bigint"))


def default_profile_segment(profiles: DataFrame, unknown: str | None = None) -> DataFrame:
    """Per account: segment of its default profile (least profile_id if several)."""
    seg = (profiles.filter(F.col("is_default"))
           .groupBy("user_id").agg(F.min_by("segment", "profile_id").alias("segment")))
    if unknown is not None:
        seg = seg.withColumn("segment", F.coalesce("segment", F.lit(unknown)))
    return seg


def _merge_date_ranges(df: DataFrame, keys: list[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Merge overlapping or adjacent inclusive date ranges within ``keys``."""
    order = Window.partitionBy(*keys).orderBy(lo, hi)
    prev_hi = F.max(hi).over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(prev_hi.isNull() | (F.col(lo) > F.date_add(prev_hi, 1)), 1).otherwise(0))
    flagged = flagged.withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy(*keys, "_island").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_island")


def accounts_in_windows(cycles: DataFrame, lengths, first_start, last_start,
                        segments: DataFrame | None = None, missing_segment: str | None = None) -> DataFrame:
    """Distinct subscribed accounts for every window [s, s + L - 1].

    ``cycles`` has user_id, cycle_start, cycle_expire (null = open).  An
    account counts for a window when any of its periods overlaps it.  Start
    dates s run from ``first_start`` to ``last_start``.  With ``segments``
    (user_id, segment) rows are also given per segment (zero rows dropped),
    accounts absent from ``segments`` under ``missing_segment``; the 'ALL'
    rows cover every start date.

    A period [a, b] overlaps [s, s + L - 1] exactly when s lies in
    [a - L + 1, b]; these start ranges are merged per account and turned
    into +1/-1 events, whose running sum along the date axis is the count.
    """
    first = F.lit(first_start).cast("date")
    last = F.lit(last_start).cast("date")
    lens = F.array(*[F.lit(int(x)) for x in lengths])
    base = cycles.select(
        "user_id", "cycle_start",
        F.least(F.coalesce("cycle_expire", last), last).alias("end_c"),
        F.explode(lens).alias("days"))
    ranges = base.select(
        "user_id", "days",
        F.greatest(F.date_sub("cycle_start", F.col("days") - 1), first).alias("lo"),
        F.col("end_c").alias("hi")).filter(F.col("lo") <= F.col("hi"))
    islands = _merge_date_ranges(ranges, ["user_id", "days"])
    if segments is not None:
        known = segments.select("user_id", "segment", F.lit(True).alias("_known"))
        islands = islands.join(known, "user_id", "left").withColumn(
            "segment", F.when(F.col("_known").isNull(), F.lit(missing_segment)).otherwise(F.col("segment")))
        labelled = islands.select("days", "lo", "hi", F.explode(F.array(
            F.struct(F.lit("ALL").alias("seg"), F.lit(True).alias("is_all")),
            F.struct(F.col("segment").alias("seg"), F.lit(False).alias("is_all")))).alias("g"))
        labelled = labelled.select("days", "lo", "hi", F.col("g.seg").alias("segment"), F.col("g.is_all").alias("is_all"))
    else:
        labelled = islands.select("days", "lo", "hi", F.lit("ALL").alias("segment"), F.lit(True).alias("is_all"))
    events = labelled.select("days", "segment", "is_all", F.explode(F.array(
        F.struct(F.col("lo").alias("d"), F.lit(1).alias("delta")),
        F.struct(F.date_add("hi", 1).alias("d"), F.lit(-1).alias("delta")))).alias("e"))
    events = events.select("days", "segment", "is_all", F.col("e.d").alias("d"), F.col("e.delta").alias("delta")) \
        .filter(F.col("d") <= last)
    spark = cycles.sparkSession
    anchors = spark.createDataFrame([(int(x),) for x in lengths], "days int").select(
        "days", F.lit("ALL").alias("segment"), F.lit(True).alias("is_all"), first.alias("d"), F.lit(0).alias("delta"))
    summed = events.unionByName(anchors).groupBy("days", "segment", "is_all", "d").agg(F.sum("delta").alias("delta"))
    order = Window.partitionBy("days", "segment", "is_all").orderBy("d")
    steps = summed.select(
        "days", "segment", "is_all", "d",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("subs"),
        F.lead("d").over(order).alias("next_d"))
    rows = steps.select(
        "days", "segment", "is_all", "subs",
        F.explode(F.sequence("d", F.coalesce(F.date_sub("next_d", 1), last))).alias("start_date"))
    rows = rows.filter(F.col("is_all") | (F.col("subs") > 0))
    return rows.select(
        "start_date", F.date_add("start_date", F.col("days") - 1).alias("end_date"),
        F.col("days").cast("int").alias("days"),
        F.when(F.col("is_all"), F.lit("ALL")).otherwise(F.col("segment")).alias("segment"),
        F.col("subs").cast("bigint").alias("subs"))


def subs_in_window(cycles: DataFrame, profiles: DataFrame, first_start: str = "2023-01-01",
                   last_start: str = "2024-12-31", lengths=(28, 30, 60, 90)) -> DataFrame:
    """Subscribed accounts per window start and length, total and by segment."""
    return accounts_in_windows(cycles, lengths, first_start, last_start,
                               segments=default_profile_segment(profiles))


def subscribed_per_day(cycles: DataFrame, first_date, last_date) -> DataFrame:
    """Distinct accounts with a period covering each date: (local_date, subs)."""
    return accounts_in_windows(cycles, [1], first_date, last_date).select(
        F.col("start_date").alias("local_date"), "subs")


def subscribed_per_month(cycles: DataFrame, first_month, last_month) -> DataFrame:
    """Distinct accounts with a period overlapping each month: (month, subs)."""
    first = F.trunc(F.lit(first_month).cast("date"), "month")
    last = F.last_day(F.lit(last_month).cast("date"))
    ranges = cycles.select(
        "user_id", F.greatest("cycle_start", first).alias("lo"),
        F.least(F.coalesce("cycle_expire", last), last).alias("hi")).filter(F.col("lo") <= F.col("hi"))
    islands = _merge_date_ranges(ranges, ["user_id"])
    months = islands.select("user_id", F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.distinct().groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("subs"))


MERGE_OFFER_WINDOWS_SQL = """
WITH w AS (SELECT DISTINCT window_id, title_id, territory, start_utc, COALESCE(end_utc, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e
           FROM offering_windows),
f AS (SELECT *, CASE WHEN MAX(e) OVER (PARTITION BY title_id, territory ORDER BY start_utc, window_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= start_utc THEN 0 ELSE 1 END AS n
      FROM w),
g AS (SELECT *, SUM(n) OVER (PARTITION BY title_id, territory ORDER BY start_utc, window_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no FROM f)
SELECT title_id, territory, CAST(span_no AS INTEGER) AS span_no, MIN(start_utc) AS span_start,
       CASE WHEN MAX(e) = TIMESTAMPTZ '9999-12-31 00:00:00+00' THEN NULL ELSE MAX(e) END AS span_end,
       COUNT(DISTINCT window_id) AS windows
FROM g GROUP BY title_id, territory, span_no
"""

FIRST_OFFERED_LEVELS_SQL = """
SELECT 'channel' AS level, title_id, territory, brand, channel, MIN(start_utc) AS first_offered_ts,
       CASE WHEN COUNT(*) FILTER (WHERE end_utc IS NULL) > 0 THEN NULL ELSE MAX(end_utc) END AS last_end_ts,
       COUNT(DISTINCT window_id) AS window_count
FROM offering_windows GROUP BY title_id, territory, brand, channel
UNION ALL
SELECT 'territory', title_id, territory, NULL, NULL, MIN(start_utc),
       CASE WHEN COUNT(*) FILTER (WHERE end_utc IS NULL) > 0 THEN NULL ELSE MAX(end_utc) END, COUNT(DISTINCT window_id)
FROM offering_windows GROUP BY title_id, territory
UNION ALL
SELECT 'all', title_id, NULL, NULL, NULL, MIN(start_utc),
       CASE WHEN COUNT(*) FILTER (WHERE end_utc IS NULL) > 0 THEN NULL ELSE MAX(end_utc) END, COUNT(DISTINCT window_id)
FROM offering_windows GROUP BY title_id
"""

SUBS_IN_WINDOW_SQL = """
WITH seg AS (SELECT user_id, arg_min(segment, profile_id) AS segment FROM profiles WHERE is_default GROUP BY user_id),
starts AS (SELECT CAST(d AS DATE) AS start_date FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
lens AS (SELECT * FROM (VALUES (28), (30), (60), (90)) v(days)),
win AS (SELECT start_date, CAST(start_date + days - 1 AS DATE) AS end_date, days FROM starts, lens),
hits AS (
  SELECT DISTINCT w.start_date, w.end_date, w.days, c.user_id
  FROM win w JOIN subscription_cycles c
    ON c.cycle_start <= w.end_date AND (c.cycle_expire >= w.start_date OR c.cycle_expire IS NULL))
SELECT w.start_date, w.end_date, w.days, 'ALL' AS segment, COUNT(h.user_id) AS subs
FROM win w LEFT JOIN hits h USING (start_date, days) GROUP BY ALL
UNION ALL
SELECT h.start_date, h.end_date, h.days, s.segment, COUNT(*) AS subs
FROM hits h LEFT JOIN seg s USING (user_id) GROUP BY ALL
"""

PLATFORM_CLOCK_SQL = f"""
WITH s AS ({MERGE_OFFER_WINDOWS_SQL}),
o AS (SELECT *, coalesce(SUM(epoch_us(span_end) - epoch_us(span_start)) OVER (PARTITION BY title_id, territory ORDER BY span_start
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM s),
v AS (SELECT h.title_id, g.territory, h.user_id, h.request_ts FROM heartbeats h JOIN geo_map g ON g.country_iso_code = upper(trim(h.country))
      WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120),
f AS (SELECT v.title_id, v.territory, v.user_id, MIN(before + epoch_us(request_ts) - epoch_us(span_start)) AS clock
      FROM v JOIN o ON o.title_id = v.title_id AND o.territory = v.territory AND v.request_ts >= span_start
                   AND (span_end IS NULL OR v.request_ts <= span_end) GROUP BY ALL),
d AS (SELECT title_id, territory, CAST(floor(clock / 86400000000) AS INTEGER) AS days_on_platform, COUNT(*) AS first_viewers FROM f GROUP BY ALL)
SELECT *, SUM(first_viewers) OVER (PARTITION BY title_id, territory ORDER BY days_on_platform) AS cumulative_viewers FROM d
"""
