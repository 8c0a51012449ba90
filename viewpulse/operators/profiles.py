"""Viewer profiles: resolving a report's profile id, and the platform change check.

Profiles grow with the number of accounts, so they are never broadcast.
Each resolution is a single equi-join on one lookup key: the current and
the legacy ids are first folded into one lookup table (one row per id,
current id preferred), so a report is joined once on its profile id and,
only for the account fallback, once on its account id.  Adaptive execution
splits the partitions of the few heavy accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import is_main_video
from viewpulse.operators.views import unique_reports

CUTOVER_DATE = "2024-01-01"


def profile_lookup(profiles: DataFrame) -> DataFrame:
    """One row per id a report may carry: (lookup_id, resolved_profile_id, match_type, segment).

    A current profile id beats a legacy id of the same text; among several
    profiles sharing a legacy id the least profile id wins.
    """
    current = profiles.select(F.col("profile_id").alias("lookup_id"), F.lit(0).alias("prio"),
                              F.col("profile_id").alias("resolved_profile_id"), "segment")
    legacy = profiles.filter(F.col("legacy_profile_id").isNotNull()).select(
        F.col("legacy_profile_id").alias("lookup_id"), F.lit(1).alias("prio"),
        F.col("profile_id").alias("resolved_profile_id"), "segment")
    best = F.min(F.struct("prio", "resolved_profile_id", "segment"))
    return (current.unionByName(legacy).groupBy("lookup_id").agg(best.alias("b"))
            .select("lookup_id", "b.resolved_profile_id", "b.segment",
                    F.when(F.col("b.prio") == 0, F.lit("current")).otherwise(F.lit("legacy")).alias("match_type")))


def default_profiles(profiles: DataFrame) -> DataFrame:
    """The default profile of each account (least profile id when an account has several)."""
    return (profiles.filter(F.col("is_default"))
            .groupBy("user_id").agg(F.min(F.struct("profile_id", "segment")).alias("d"))
            .select("user_id", F.col("d.profile_id").alias("default_profile_id"),
                    F.col("d.segment").alias("default_segment")))


def resolve_profiles(heartbeats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per report: the resolved profile (current id, legacy id, account default, or none)."""
    reports = unique_reports(heartbeats.select("heartbeat_id", "user_id", "profile_id"))
    # Reports without a profile id get a key of their own that no profile has, so they don't all meet in one task.
    key = F.coalesce(reports["profile_id"], F.concat(F.lit("\0"), reports["heartbeat_id"].cast("string")))
    by_id = reports.join(profile_lookup(profiles), key == F.col("lookup_id"), "left")
    out = by_id.join(default_profiles(profiles), "user_id", "left")
    matched = F.col("resolved_profile_id").isNotNull()
    return out.select(
        "heartbeat_id", "user_id",
        F.when(matched, F.col("resolved_profile_id")).otherwise(F.col("default_profile_id"))
        .alias("resolved_profile_id"),
        F.when(matched, F.col("match_type"))
        .when(F.col("default_profile_id").isNotNull(), F.lit("default"))
        .otherwise(F.lit("none")).alias("match_type"),
        F.when(matched, F.col("segment")).otherwise(F.col("default_segment")).alias("segment"))


def platform_switch_qc(heartbeats: DataFrame, profiles: DataFrame, cutover: str = CUTOVER_DATE,
                       min_seconds: int = 120) -> DataFrame:
    """Monthly hours and accounts per segment, legacy ids before the cut-over, current ids after.

    Both eras join in one pass: the lookup table carries the era its id is
    valid in, and each view joins on (id, era).
    """
    views = unique_reports(
        heartbeats.filter(is_main_video() & (F.col("play_seconds") >= min_seconds))
        .select("heartbeat_id", "user_id", "profile_id", "local_date", "play_seconds"))
    views = views.withColumn("era", F.when(F.col("local_date") < F.lit(cutover).cast("date"), F.lit("before"))
                             .otherwise(F.lit("after")))
    lookup = (profiles.select(F.col("profile_id").alias("lookup_id"), F.lit("after").alias("era"),
                              "profile_id", "segment")
              .unionByName(profiles.filter(F.col("legacy_profile_id").isNotNull()).select(
                  F.col("legacy_profile_id").alias("lookup_id"), F.lit("before").alias("era"),
                  "profile_id", "segment"))
              .groupBy("lookup_id", "era").agg(F.min(F.struct("profile_id", "segment")).alias("p"))
              .select("lookup_id", "era", F.col("p.segment").alias("segment"), F.lit(True).alias("found")))
    joined = views.join(lookup, (views["profile_id"] == lookup["lookup_id"]) & (views["era"] == lookup["era"]),
                        "left")
    segment = (F.when(F.col("found").isNull(), F.lit("Unmatched"))
               .otherwise(F.coalesce(F.col("segment"), F.lit("Unknown"))))
    return (joined.select(F.trunc("local_date", "month").alias("month"), segment.alias("segment"),
                          "user_id", "play_seconds")
            .groupBy("month", "segment").agg(
                (F.sum("play_seconds") / 3600.0).alias("hours"),
                F.count_distinct("user_id").cast("bigint").alias("accounts")))


# Independent SQL (DuckDB) of the same tables.
ID_MAPPING_PROFILES_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, profile_id FROM heartbeats),
cur AS (SELECT profile_id, segment FROM profiles),
leg AS (SELECT legacy_profile_id, MIN(profile_id) AS profile_id FROM profiles
        WHERE legacy_profile_id IS NOT NULL GROUP BY 1),
dft AS (SELECT user_id, MIN(profile_id) AS profile_id FROM profiles WHERE is_default GROUP BY 1),
r AS (
  SELECT h.heartbeat_id, h.user_id,
         CASE WHEN c.profile_id IS NOT NULL THEN c.profile_id WHEN l.profile_id IS NOT NULL THEN l.profile_id
              ELSE d.profile_id END AS resolved_profile_id,
         CASE WHEN c.profile_id IS NOT NULL THEN 'current' WHEN l.profile_id IS NOT NULL THEN 'legacy'
              WHEN d.profile_id IS NOT NULL THEN 'default' ELSE 'none' END AS match_type
  FROM hb h LEFT JOIN cur c ON c.profile_id = h.profile_id
  LEFT JOIN leg l ON l.legacy_profile_id = h.profile_id
  LEFT JOIN dft d ON d.user_id = h.user_id)
SELECT r.*, p.segment FROM r LEFT JOIN profiles p ON p.profile_id = r.resolved_profile_id
"""

PLATFORM_SWITCH_QC_SQL = """
WITH v AS (SELECT DISTINCT heartbeat_id, user_id, profile_id, local_date, play_seconds FROM heartbeats
           WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120),
leg AS (SELECT legacy_profile_id AS k, arg_min(segment, profile_id) AS segment FROM profiles
        WHERE legacy_profile_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT v.*, CASE WHEN v.local_date < DATE '2024-01-01'
                   THEN (CASE WHEN l.k IS NULL THEN 'Unmatched' ELSE COALESCE(l.segment, 'Unknown') END)
                   ELSE (CASE WHEN p.profile_id IS NULL THEN 'Unmatched' ELSE COALESCE(p.segment, 'Unknown') END)
              END AS segment
  FROM v LEFT JOIN leg l ON l.k = v.profile_id AND v.local_date < DATE '2024-01-01'
  LEFT JOIN profiles p ON p.profile_id = v.profile_id AND v.local_date >= DATE '2024-01-01')
SELECT CAST(date_trunc('month', local_date) AS DATE) AS month, segment, SUM(play_seconds) / 3600.0 AS hours,
       COUNT(DISTINCT user_id) AS accounts
FROM j GROUP BY ALL
"""
