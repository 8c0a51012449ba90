"""Jobs that set shows and films beside outside sources, over one data folder.

Each job is ``job(spark, base_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import comparisons
from viewpulse.sources.tables import Tables


def title_launch_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return comparisons.launch_calendar(t.title_catalog, t.offering_windows, t.heartbeats)


def title_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return comparisons.title_match_candidates(t.theatrical_releases, t.title_catalog)


def comparable_titles_average(spark: SparkSession, base_dir: str, comparables: DataFrame | None = None) -> DataFrame:
    """Averages over the given ``comparables`` (title_id, comp_id), or over the films with the most similar audience."""
    t = Tables(spark, base_dir)
    if comparables is None:
        comparables = comparisons.film_comparables(t.heartbeats, t.title_catalog)
    return comparisons.comparable_averages(comparables, t.credit_records, t.theatrical_releases)


def vote_share_vs_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return comparisons.vote_share_vs_hours(t.heartbeats, t.title_catalog, t.offering_windows, t.credit_records)
