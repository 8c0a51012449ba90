"""Churn-curve jobs over one data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import churn, curves, value
from viewpulse.sources.tables import Tables


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    periods = churn.churn_list(t.subscription_cycles)
    return churn.period_features(periods, churn.engagement_fact(periods, t.heartbeats, t.title_catalog))


def churn_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.curve_points(curves.grouped_bins(_features(spark, base_dir)))


def fit_exp_decay(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.fit_exp_decay(churn_curve_points(spark, base_dir))


def decay_slope_point(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.slope_point(fit_exp_decay(spark, base_dir))


def churn_impact(spark: SparkSession, base_dir: str, group: str = "ALL") -> DataFrame:
    t = Tables(spark, base_dir)
    features = _features(spark, base_dir).cache()
    fit = curves.fit_exp_decay(curves.curve_points(curves.grouped_bins(features))).filter(F.col("grp") == group)
    hours = value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles)
    return curves.churn_impact(fit, features, hours)
