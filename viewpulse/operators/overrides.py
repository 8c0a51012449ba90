"""Analysts' corrections of value tiers, applied before models and budgets use the tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import MEDAL_RANKS
from viewpulse.operators.titles import TITLE_SEASON_METADATA_SQL
from viewpulse.operators.views import catalog_assets


def _entries(overrides: DataFrame) -> DataFrame:
    return overrides.distinct().withColumn("name", F.lower(F.trim("title_name")))


def _shows(metadata: DataFrame, catalog: DataFrame) -> DataFrame:
    seasons = catalog_assets(catalog).groupBy("show_key").agg(
        F.max(F.when(F.col("series_id").isNotNull(), F.coalesce("season_number", F.lit(1)))).alias("season"))
    return metadata.select("show_key", "title_name", F.col("medal").alias("medal_before")).join(seasons, "show_key").withColumn(
        "name", F.lower(F.trim("title_name")))


def _applies():
    return F.col("season_number").isNull() | (F.col("season_number") == F.col("season"))


def apply_overrides(metadata: DataFrame, catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """Shows with their corrected tier; excluded shows are left out.

    Of several entries for a show, one that names its season wins, then the
    latest, then the best tier.
    """
    entries = _entries(overrides).select("name", "season_number", F.col("medal").alias("new_medal"), "is_excluded", "entered_on")
    known = list(MEDAL_RANKS)  # best first
    rank = F.coalesce(*[F.when(F.col("new_medal") == m, i) for i, m in enumerate(known)], F.lit(len(known)))
    order = F.struct(F.col("season_number").isNull(), -F.unix_date("entered_on"), rank, "new_medal")
    found = (_shows(metadata, catalog).join(entries, "name", "left").withColumn("hit", F.coalesce(_applies() & F.col("entered_on").isNotNull(), F.lit(False)))
             .groupBy("show_key", "title_name", "medal_before").agg(
                 F.coalesce(F.max(F.col("hit") & F.col("is_excluded")), F.lit(False)).alias("excluded"),
                 F.min(F.when(F.col("hit") & F.col("new_medal").isNotNull(), order))["new_medal"].alias("new_medal")))
    return found.filter(~F.col("excluded")).select(
        "show_key", "title_name", "medal_before", F.coalesce("new_medal", "medal_before").alias("medal"), F.col("new_medal").isNotNull().alias("is_overridden"))


def unmatched_overrides(metadata: DataFrame, catalog: DataFrame, overrides: DataFrame) -> DataFrame:
    """The entries that apply to no show, for the analysts to correct."""
    shows = _shows(metadata, catalog).select("name", "season").distinct()
    entries = _entries(overrides)
    fits = (entries["name"] == shows["name"]) & (entries["season_number"].isNull() | (entries["season_number"] == shows["season"]))
    return entries.join(shows, fits, "left_anti").drop("name")


TIER_OVERRIDE_SQL = f"""
WITH m AS ({TITLE_SEASON_METADATA_SQL}),
a AS (SELECT CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || COALESCE(season_number, 1) ELSE title_id END AS show_key,
             MAX(CASE WHEN series_id IS NOT NULL THEN COALESCE(season_number, 1) END) AS season
      FROM title_catalog WHERE asset_type <> 'promo' GROUP BY 1),
e AS (SELECT m.show_key, o.* EXCLUDE (title_name), row_number() OVER (PARTITION BY m.show_key ORDER BY o.medal IS NULL, o.season_number IS NULL,
             o.entered_on DESC, coalesce(list_position(['Platinum', 'Gold', 'Silver', 'Bronze'], o.medal), 9), o.medal) AS place
      FROM m JOIN a USING (show_key) JOIN tier_overrides o ON lower(trim(o.title_name)) = lower(trim(m.title_name))
                                                          AND (o.season_number IS NULL OR o.season_number = a.season)),
x AS (SELECT show_key, bool_or(is_excluded) AS excluded, MAX(medal) FILTER (WHERE place = 1) AS medal FROM e GROUP BY 1)
SELECT m.show_key, m.title_name, m.medal AS medal_before, coalesce(x.medal, m.medal) AS medal, x.medal IS NOT NULL AS is_overridden
FROM m LEFT JOIN x USING (show_key) WHERE NOT coalesce(x.excluded, false)
"""
