"""Reach and forecast jobs over one data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import forecast, intervals, loads, reach, views
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read
from viewpulse.sources.tables import Tables


def title_reach_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reach per show and day, written partitioned by local_date."""
    t = Tables(spark, base_dir)
    return write_then_read(reach.title_reach_daily(t.heartbeats, t.title_catalog),
                           out_dir or f"{run_folder(spark, 'reach')}/title_reach_daily", ["local_date"])


def daily_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reach.daily_viewers(t.heartbeats, t.title_catalog)


def approx_daily_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reach.approx_daily_reach(t.heartbeats, t.title_catalog)


def hours_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reach.hours_ranking(reach.title_reach_daily(t.heartbeats, t.title_catalog))


def user_days_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account-days of activity with plays and seconds, written partitioned by local_date."""
    return write_then_read(views.user_days(Tables(spark, base_dir).heartbeats),
                           out_dir or f"{run_folder(spark, 'reach')}/user_days", ["local_date"])


def active_base_cumulative(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The stored active base, brought up to date with the reports."""
    return loads.extend_active_base(Tables(spark, base_dir).heartbeats,
                                    store or f"{run_folder(spark, 'reach')}/active_base")


def pct_actives_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily forecasting metric, written as the table the forecast reads."""
    t = Tables(spark, base_dir)
    return write_then_read(reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows),
                           out_dir or f"{run_folder(spark, 'reach')}/pct_actives_daily")


def title_type_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.title_type_label(Tables(spark, base_dir).title_catalog)


def _pct_and_labels(spark, base_dir):
    t = Tables(spark, base_dir)
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows)
    return pct, forecast.title_type_label(t.title_catalog)


def decay_multipliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.decay_multipliers(*_pct_and_labels(spark, base_dir))


def decay_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of young shows, written to the forecast table."""
    return write_then_read(forecast.decay_forecast(*_pct_and_labels(spark, base_dir)),
                           out_dir or f"{run_folder(spark, 'forecast')}/decay_forecast")


def decay_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.decay_backtest(*_pct_and_labels(spark, base_dir))


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    pct, labels = _pct_and_labels(spark, base_dir)
    return forecast.forecast_errors(forecast.decay_backtest(pct, labels), labels)


def error_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    pct, labels = _pct_and_labels(spark, base_dir)
    return forecast.error_interval(forecast.decay_backtest(pct, labels))


def day_ratio_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.day_ratio_profile(*_pct_and_labels(spark, base_dir))


def first_offered_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervals.first_offered_levels(Tables(spark, base_dir).offering_windows)


def merge_offer_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return intervals.merge_offer_windows(Tables(spark, base_dir).offering_windows)


def platform_clock_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return intervals.platform_clock_reach(t.offering_windows, t.heartbeats, t.geo_map)


def subs_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return intervals.subs_in_window(t.subscription_cycles, t.profiles)
