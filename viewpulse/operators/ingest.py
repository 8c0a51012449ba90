"""Raw play reports to a clean viewing fact, with bad reports set aside.

Reports are read with the declared schema, copies of a report (same
heartbeat_id) are kept once, codes are normalised and the territory and
region are attached from the small country table.  Reports that cannot be
used go to a quarantine table together with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import norm_code

MAX_PLAY_SECONDS = 86400

FACT_COLUMNS = ["heartbeat_id", "user_id", "profile_id", "title_id", "series_id", "request_ts", "ingest_ts",
                "local_date", "play_seconds", "stream_type", "video_type", "device", "country", "territory",
                "region"]


def reject_reason(max_seconds: int = MAX_PLAY_SECONDS):
    """Why a report is unusable, or null when it is fine."""
    s = F.col("play_seconds")
    return (F.when(F.col("title_id").isNull(), F.lit("missing_title"))
            .when(s.isNull(), F.lit("missing_play_seconds"))
            .when(s < 0, F.lit("negative_play_seconds"))
            .when(s > max_seconds, F.lit("play_seconds_above_one_day")))


def checked_reports(heartbeats: DataFrame) -> DataFrame:
    """Reports with their reject reason (null for good ones), repeated ones still in."""
    return heartbeats.withColumn("reject_reason", reject_reason())


def clean_fact(checked: DataFrame, geo: DataFrame) -> DataFrame:
    """Good reports with normalised codes and their territory and region."""
    good = checked.filter(F.col("reject_reason").isNull()).dropDuplicates(["heartbeat_id"]).select(
        "heartbeat_id", "user_id", "profile_id", "title_id", "series_id", "request_ts", "ingest_ts",
        "local_date", "play_seconds", norm_code("stream_type").alias("stream_type"),
        norm_code("video_type", upper=False).alias("video_type"), "device",
        norm_code("country").alias("country"))
    places = geo.select(F.col("country_iso_code").alias("country"), "territory", "region")
    return good.join(F.broadcast(places), "country", "left").select(*FACT_COLUMNS)


def quarantine(checked: DataFrame) -> DataFrame:
    """Rejected reports as received, each once, with the reason."""
    return checked.filter(F.col("reject_reason").isNotNull()).dropDuplicates(["heartbeat_id"])


HEARTBEAT_INGEST_SQL = """
WITH hb AS (SELECT DISTINCT * FROM heartbeats)
SELECT heartbeat_id, user_id, profile_id, title_id, series_id, request_ts, ingest_ts, local_date, play_seconds,
       upper(trim(stream_type)) AS stream_type, lower(trim(video_type)) AS video_type, device,
       upper(trim(country)) AS country, g.territory, g.region
FROM hb LEFT JOIN geo_map g ON g.country_iso_code = upper(trim(hb.country))
WHERE title_id IS NOT NULL AND play_seconds IS NOT NULL AND play_seconds BETWEEN 0 AND 86400
"""
