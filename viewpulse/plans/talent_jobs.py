"""Contributor (talent) jobs over one data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import talent
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_table
from viewpulse.sources.tables import Tables


def load_credits(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the exploded credits table and the quarantine of credits that do not parse."""
    parsed = talent.parsed_credits(Tables(spark, base_dir).credit_records)
    entries = write_table(talent.credit_entries(parsed), f"{out_dir}/credit_entries")
    bad = write_table(talent.credits_quarantine(parsed), f"{out_dir}/credit_quarantine")
    return {"entries": entries, "quarantine": bad}


def talent_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores per contributor and year, computed from the written credits table.

    The parsed credits and the quarantine are written first (below
    ``out_dir``, by default a new folder under the checkpoint folder), so a
    reader can audit which rows were dropped and the scores read a stable,
    already-parsed table.
    """
    out_dir = out_dir or run_folder(spark, "talent")
    paths = load_credits(spark, base_dir, out_dir)
    entries = spark.read.parquet(paths["entries"])
    return talent.scores_from_entries(entries, Tables(spark, base_dir).credit_records)


def talent_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return talent.talent_features(Tables(spark, base_dir).credit_records)


def percentile_of_score(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = talent.talent_scores(Tables(spark, base_dir).credit_records)
    return talent.score_percentiles(scores)
