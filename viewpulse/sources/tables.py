"""Declared schemas of the service's raw tables and a reader for them.

Reading with a declared schema (instead of trusting whatever the files say)
makes a job fail fast on a changed extract and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, DT, TS, B = StringType(), LongType(), IntegerType(), DoubleType(), DateType(), TimestampType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "heartbeats": _schema(
        ("heartbeat_id", L), ("user_id", S), ("profile_id", S), ("title_id", S), ("series_id", S),
        ("request_ts", TS), ("ingest_ts", TS), ("local_date", DT), ("play_seconds", D),
        ("stream_type", S), ("video_type", S), ("device", S), ("user_agent", S), ("country", S)),
    "subscription_cycles": _schema(
        ("sub_id", S), ("user_id", S), ("legacy_sub_id", S), ("provider", S), ("sku", S), ("region", S),
        ("signup_offer", S), ("cycle_start", DT), ("cycle_expire", DT), ("tenure", I), ("sub_number", I),
        ("is_cancel", I), ("is_voluntary", I)),
    "profiles": _schema(
        ("profile_id", S), ("user_id", S), ("legacy_profile_id", S), ("is_default", B), ("segment", S),
        ("created_ts", TS)),
    "title_catalog": _schema(
        ("title_id", S), ("series_id", S), ("title_name", S), ("season_number", I), ("episode_number", I),
        ("content_category", S), ("program_type", S), ("primary_genre", S), ("asset_type", S),
        ("asset_name", S), ("run_time_sec", D), ("air_date", DT), ("release_year", I)),
    "offering_windows": _schema(
        ("window_id", L), ("title_id", S), ("territory", S), ("brand", S), ("channel", S),
        ("start_utc", TS), ("end_utc", TS)),
    "geo_map": _schema(
        ("country_iso_code", S), ("region", S), ("sub_region", S), ("territory", S), ("time_zone", S)),
    "live_schedule": _schema(("title_id", S), ("kick_off_ts", TS), ("pre_min", I), ("post_min", I)),
    "title_tiers": _schema(
        ("title_id", S), ("season_number", I), ("medal", S), ("predicted_medal", S),
        ("production_cost", D), ("marketing_spend", D)),
    "tier_overrides": _schema(
        ("title_name", S), ("season_number", I), ("medal", S), ("is_excluded", B), ("entered_on", DT)),
    "legacy_streams": _schema(
        ("stream_id", L), ("legacy_profile_id", S), ("title_id", S), ("view_date", DT), ("minutes_watched", D), ("video_type", S)),
    "credit_records": _schema(
        ("title_id", S), ("title_type", S), ("year", I), ("votes", L), ("rating", D), ("cast_and_crew", S)),
    "spend_sheets": _schema(
        *([("lob", S), ("premiere", S), ("campaign", S), ("tier", S), ("fiscal_year", I),
           ("prev_year_budget", S), ("current_year_budget", S)]
          + [(f"w{n}", S) for n in range(1, 54)])),
    "theatrical_releases": _schema(
        ("title_id", S), ("title", S), ("theatrical_date", DT), ("platforms", S), ("gap_text", S),
        ("gross", D), ("budget", D)),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "embeddings": _schema(("vec_id", L), ("label", I), ("embedding", ArrayType(FloatType()))),
    "benchmark": _schema(("item_id", L), ("text", S)),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
