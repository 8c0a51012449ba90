"""Jobs for shows that are not out yet: reach before launch, segments, kinds of show worth commissioning."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.models import greenlight, prelaunch, segments, slate
from viewpulse.operators import forecast, reach, releases, titles, value
from viewpulse.operators.views import catalog_assets
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_table, write_then_read
from viewpulse.sources.tables import Tables

REACH_DAY = 28


def _known_before_launch(t: Tables) -> DataFrame:
    """Per show with a launch date: name, category, program type, genre, medal, run time, season and number of earlier seasons."""
    seasons = catalog_assets(t.title_catalog).groupBy("show_key").agg(
        F.max("series_id").alias("series_id"), F.max(F.coalesce("season_number", F.lit(1))).alias("season_number"))
    before = Window.partitionBy("series_id").orderBy("season_number")
    seasons = seasons.withColumn("earlier_seasons", F.when(F.col("series_id").isNotNull(), F.rank().over(before) - 1).otherwise(0))
    return (reach.show_launch_dates(t.title_catalog, t.offering_windows)
            .join(titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers).select("show_key", "title_name", "genre", "medal", "run_time_hours"), "show_key")
            .join(forecast.title_type_label(t.title_catalog).select("show_key", "content_category", "program_type"), "show_key")
            .join(seasons.drop("series_id"), "show_key"))


def prelaunch_reach_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percent actives at day 28 of launched and coming shows as forecast before their launch, beside the actual.

    The importance of each feature is written to ``out_dir``/importances.
    """
    t, out_dir = Tables(spark, base_dir), out_dir or run_folder(spark, "prelaunch")
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows, REACH_DAY)
    budgets = releases.spend_title_match(t.spend_sheets, t.title_catalog).groupBy("title_name").agg(F.max("budget").alias("budget"))
    first = reach.date_bounds(t.heartbeats)[0]
    shows = write_then_read(
        _known_before_launch(t).filter(F.col("launch_date") >= F.lit(first)).join(budgets, "title_name", "left")
        .join(pct.filter(F.col("day") == REACH_DAY).select("show_key", F.col("pct_actives").alias("actual")), "show_key", "left"), f"{out_dir}/shows")
    write_table(prelaunch.importances(shows), f"{out_dir}/importances")
    return prelaunch.forecast_reach(shows).select("show_key", "launch_date", "budget", "actual", "predicted")


def _learning_shows(t: Tables, out_dir: str) -> DataFrame:
    hours = write_then_read(value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles), f"{out_dir}/hours_by_day")
    shows = _known_before_launch(t).withColumn("run_time_hours", F.when(F.col("run_time_hours") > 0, F.col("run_time_hours")))
    return slate.learning_shows(shows.withColumn("known_run_time", F.col("run_time_hours")), hours)


def greenlight_value_grid(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Hours per subscriber in 60 days for every kind of show; the model is saved, and loaded again to score."""
    t, out_dir = Tables(spark, base_dir), run_folder(spark, "greenlight")
    model_path = model_path or f"{out_dir}/model"
    learning = write_then_read(_learning_shows(t, out_dir), f"{out_dir}/learning")
    greenlight.fit_hours(learning).write().overwrite().save(model_path)
    return greenlight.score_kinds(greenlight.kinds_of_show(learning), PipelineModel.load(model_path))


def _segment_rows(t: Tables, viewers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Learning rows (a show and segment each) and the coming shows."""
    first, last = reach.date_bounds(t.heartbeats)
    known = _known_before_launch(t).withColumn("season", F.col("season_number")).withColumn(
        "run_time_hours", F.when(F.col("run_time_hours") > 0, F.col("run_time_hours")))
    seen = known.filter((F.date_add("launch_date", 27) <= F.lit(last)) & (F.col("launch_date") >= F.lit(first)))
    return viewers.select("show_key", "segment", "pct_viewers").join(seen, "show_key"), known.filter(F.col("launch_date") > F.lit(last))


def segment_slate_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percent of each segment's subscribers that coming shows will reach; held-out predictions are written beside."""
    t, out_dir = Tables(spark, base_dir), out_dir or run_folder(spark, "segment-slate")
    viewers = write_then_read(value.segment_viewership(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles, t.profiles),
                              f"{out_dir}/segment_viewership")
    names = [r[0] for r in viewers.select("segment").distinct().orderBy("segment").collect()]
    rows, coming = _segment_rows(t, viewers)
    rows = write_then_read(rows, f"{out_dir}/learning")
    write_table(segments.held_out_reach(rows), f"{out_dir}/held_out")
    return segments.forecast_segments(rows, coming, names)
