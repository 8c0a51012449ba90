"""Viewing facts derived from raw play reports.

Raw reports arrive more than once (identical copies share ``heartbeat_id``).
Every fact here counts a report once.  The de-duplication shares its
shuffle with the first aggregation: rows are hash-partitioned once on the
aggregation key, and both the per-report and the per-key aggregate run on
that partitioning (a key set that contains the partitioning columns needs
no new exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import qualified_play, show_key


def catalog_assets(catalog: DataFrame, include_promos: bool = False) -> DataFrame:
    """Catalog assets with their show key (promos left out unless asked)."""
    assets = catalog if include_promos else catalog.filter(F.col("asset_type") != F.lit("promo"))
    return assets.select(
        "title_id", "series_id", "season_number", "content_category", "program_type",
        "primary_genre", "asset_type", "title_name", "run_time_sec", "air_date",
        show_key().alias("show_key"))


def unique_reports(heartbeats: DataFrame) -> DataFrame:
    """One row per heartbeat_id (copies are identical, so any copy will do)."""
    return heartbeats.dropDuplicates(["heartbeat_id"])


def qualified_reports(heartbeats: DataFrame, catalog: DataFrame | None = None,
                      include_promos: bool = False, min_seconds: int = 120) -> DataFrame:
    """Qualified plays, not yet de-duplicated.

    Main video, at least ``min_seconds``, a known title; with ``catalog`` the
    asset must be in the catalog (promos excluded unless ``include_promos``),
    and the asset's catalog attributes and show key are attached.
    """
    plays = heartbeats.filter(qualified_play(min_seconds))
    if catalog is None:
        return plays
    assets = catalog_assets(catalog, include_promos).withColumnRenamed("series_id", "asset_series_id")
    return plays.join(assets, "title_id")


def dedup_then_group(rows: DataFrame, keys: list[str], aggs: list, value_cols: list[str]) -> DataFrame:
    """Count each report once, then aggregate by ``keys`` in one shuffle.

    ``value_cols`` are the per-report columns the aggregates read; all of
    them are functionally determined by ``heartbeat_id``.
    """
    per_report = (rows.repartition(*keys)
                  .groupBy(*keys, "heartbeat_id")
                  .agg(*[F.max(c).alias(c) for c in value_cols]))
    return per_report.groupBy(*keys).agg(*aggs)


def show_user_days(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Qualified viewing per (show_key, local_date, user_id): plays and seconds."""
    rows = qualified_reports(heartbeats, catalog).select(
        "show_key", "local_date", "user_id", "heartbeat_id", "play_seconds")
    return dedup_then_group(
        rows, ["show_key", "local_date", "user_id"],
        [F.count(F.lit(1)).alias("plays"), F.sum("play_seconds").alias("seconds")],
        ["play_seconds"])


def active_user_days(heartbeats: DataFrame) -> DataFrame:
    """Distinct (user_id, local_date) with any report: the activity base."""
    return heartbeats.select("user_id", "local_date").distinct()


def user_days(heartbeats: DataFrame) -> DataFrame:
    """Per account and day: distinct reports and seconds played."""
    rows = heartbeats.select("user_id", "local_date", "heartbeat_id", "play_seconds")
    return dedup_then_group(
        rows, ["user_id", "local_date"],
        [F.count(F.lit(1)).alias("plays"), F.sum("play_seconds").alias("seconds")],
        ["play_seconds"]).select("user_id", "local_date", "plays", "seconds")


def qualified_title_user_days(heartbeats: DataFrame, catalog: DataFrame | None = None,
                              min_seconds: int = 120) -> DataFrame:
    """Qualified viewing per (title_id, local_date, user_id) with plays and seconds.

    With ``catalog`` the asset must be in the catalog (promos included), as the
    subscription-period jobs require.
    """
    rows = heartbeats.filter(qualified_play(min_seconds))
    if catalog is not None:
        rows = rows.join(catalog.select("title_id"), "title_id", "left_semi")
    rows = rows.select("title_id", "local_date", "user_id", "heartbeat_id", "play_seconds")
    return dedup_then_group(
        rows, ["user_id", "title_id", "local_date"],
        [F.count(F.lit(1)).alias("plays"), F.sum("play_seconds").alias("seconds")],
        ["play_seconds"])
