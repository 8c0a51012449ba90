"""Subscription-period and churn jobs over one data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import backtests, churn, curve_forms, ingest, retention, value
from viewpulse.operators.reach import date_bounds
from viewpulse.session import run_folder
from viewpulse.sources.sinks import read_if_stored, write_table, write_then_read
from viewpulse.sources.tables import Tables


def heartbeat_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the clean viewing fact and the quarantine, and return the stored fact."""
    out_dir = out_dir or run_folder(spark, "ingest")
    paths = load_heartbeats(spark, base_dir, out_dir)
    return spark.read.parquet(paths["fact"]).select(*ingest.FACT_COLUMNS)


def load_heartbeats(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Write the clean fact by local_date and the quarantine; reruns replace only loaded dates."""
    t = Tables(spark, base_dir)
    checked = ingest.checked_reports(t.heartbeats)
    fact = write_table(ingest.clean_fact(checked, t.geo_map), f"{out_dir}/viewing_fact", ["local_date"])
    bad = write_table(ingest.quarantine(checked), f"{out_dir}/viewing_quarantine", ["local_date"])
    return {"fact": fact, "quarantine": bad}


def churn_list_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean paid periods, written over the churn list table."""
    return write_then_read(churn.churn_list(Tables(spark, base_dir).subscription_cycles),
                           out_dir or f"{run_folder(spark, 'churn')}/churn_list")


ENGAGEMENT_COLUMNS = ["sub_id", "cycle_start", "user_id", "title_id", "local_date", "series_id", "content_category",
                      "program_type", "hours", "plays"]


def load_engagement(spark: SparkSession, base_dir: str, target: str) -> str:
    """Write the engagement fact partitioned by (region, local_date).

    On a rerun only dates from the latest stored date onward are
    read and recomputed, and only their partitions are replaced; earlier
    dates stay as stored.  A stored partition that has no rows any more is
    replaced too, by one empty row, which ``stored_engagement`` leaves out.
    """
    t = Tables(spark, base_dir)
    periods = churn.churn_list(t.subscription_cycles).join(churn.period_regions(t.subscription_cycles),
                                                          churn.PERIOD_KEY, "left")
    stored = read_if_stored(spark, target)
    latest = None if stored is None else stored.agg(F.max("local_date")).first()[0]
    reports = t.heartbeats if latest is None else t.heartbeats.filter(F.col("local_date") >= F.lit(latest))
    fact = churn.engagement_fact(periods, reports, t.title_catalog).drop("asset_type")
    if latest is not None:
        again = stored.filter(F.col("local_date") >= F.lit(latest)).select("region", "local_date").distinct().collect()  # a few days
        fact = fact.unionByName(spark.createDataFrame(again, "region string, local_date date"), allowMissingColumns=True)
    write_table(fact, target, ["region", "local_date"])
    return target


def stored_engagement(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).filter(F.col("sub_id").isNotNull())


def engagement_fact_build(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the engagement fact (see ``load_engagement``) and return the stored table."""
    target = load_engagement(spark, base_dir, target or f"{run_folder(spark, 'churn')}/engagement_fact")
    return stored_engagement(spark, target).select(*ENGAGEMENT_COLUMNS)


def user_cycle_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    periods = churn.churn_list(t.subscription_cycles)
    return churn.period_features(periods, churn.engagement_fact(periods, t.heartbeats, t.title_catalog))


def _stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Period features written once: hours summed twice may differ in the last digit and miss their own rank."""
    return write_then_read(user_cycle_features(spark, base_dir), f"{run_folder(spark, 'churn')}/period_features")


def stream_60d_before_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return churn.views_before_expiry(churn.churn_list(t.subscription_cycles), t.heartbeats)


def churn_rate_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_rate_by_tenure(churn.churn_list(Tables(spark, base_dir).subscription_cycles))


def churn_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.churn_bins(user_cycle_features(spark, base_dir))


def decile_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.decile_grid(_stored_features(spark, base_dir))


def weeks_vs_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.weeks_vs_titles(user_cycle_features(spark, base_dir))


def treat_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    skus = churn.period_sku(Tables(spark, base_dir).subscription_cycles)
    return churn.treat_flag(user_cycle_features(spark, base_dir), skus)


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn.quantile_bins(_stored_features(spark, base_dir))


def corr_features_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    skus = churn.period_sku(Tables(spark, base_dir).subscription_cycles)
    return churn.corr_features(user_cycle_features(spark, base_dir), skus)


def model_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    periods = churn.churn_list(t.subscription_cycles)
    features = churn.period_features(periods, churn.engagement_fact(periods, t.heartbeats, t.title_catalog))
    return churn.model_feature_matrix(features, churn.period_sku(t.subscription_cycles), periods)


def sample_balanced(spark: SparkSession, base_dir: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    return churn.sample_balanced(churn.churn_list(Tables(spark, base_dir).subscription_cycles), n, seed)


def churn_curve_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a Hill curve, a hyperbola and an exponential fit churn by titles viewed."""
    return curve_forms.churn_curve_forms(curve_forms.churn_points(user_cycle_features(spark, base_dir)))


def value_churn_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly value of the slate against churn; the value of each show and day and the labelled months are stored."""
    t = Tables(spark, base_dir)
    out_dir = out_dir or run_folder(spark, "value-backtest")
    hours = write_then_read(value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles),
                            f"{out_dir}/hours_by_day")
    days = write_then_read(backtests.show_day_values(hours, value.evergreen_titles(hours)), f"{out_dir}/show_days")
    months = write_then_read(backtests.label_months(days, *date_bounds(t.heartbeats)), f"{out_dir}/months")
    return backtests.value_churn_backtest(months, churn.churn_list(t.subscription_cycles))


def title_retention_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per show, the adjusted effect of having viewed it on voluntary cancellation; negative means it retains."""
    t = Tables(spark, base_dir)
    periods = churn.churn_list(t.subscription_cycles)
    engagement = write_then_read(churn.engagement_fact(periods, t.heartbeats, t.title_catalog),
                                 f"{run_folder(spark, 'retention')}/engagement")
    rows = retention.period_rows(churn.period_features(periods, engagement), periods, churn.period_sku(t.subscription_cycles))
    return retention.show_effects(rows, retention.period_shows(engagement, t.title_catalog))


VALUE_CHURN_BACKTEST_SQL = backtests.VALUE_CHURN_BACKTEST_SQL.format(
    hours=value.HOURS_BY_TITLE_DAY_SQL, evergreen=value.EVERGREEN_TITLES_SQL, periods=churn.CHURN_LIST_SQL)
