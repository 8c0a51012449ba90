"""Scheduled batch jobs over one data folder: backfills, exports and the whole curve and value jobs.

Each job is ``job(spark, base_dir) -> DataFrame``; jobs that write tables
write them below a new folder under the session's checkpoint folder (a
shared folder on a cluster) unless an output folder is given.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.models import causal, shows, slate
from viewpulse.operators import budgets, churn, curves, forecast, loads, reach, titles, value
from viewpulse.operators.comparisons import first_offers
from viewpulse.operators.intervals import default_profile_segment
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_table, write_then_read
from viewpulse.sources.tables import Tables

# Decay curve spreading a show's first-60-day value over its days (see title_jobs).
DECAY_A, DECAY_B, DECAY_C = 1.0, -0.05, 0.1
# Reach of each further title of the same tier is discounted by this factor.
REACH_DISCOUNT = 0.9
TOP_SCENARIOS = 20


def hours_backfill_resume(spark: SparkSession, base_dir: str, target: str | None = None,
                          max_months: int | None = None) -> DataFrame:
    """Backfill hours by date and asset into ``target`` (dates already there are kept) and read it."""
    t = Tables(spark, base_dir)
    target = target or f"{run_folder(spark, 'hours-backfill')}/hours_by_date_asset"
    loads.backfill_hours(spark, t.heartbeats, t.subscription_cycles, target, max_months)
    return spark.read.parquet(target).select("local_date", "title_id", "hours", "viewers")


def forecast_export(spark: SparkSession, base_dir: str, out_root: str | None = None,
                    run_date: datetime.date | None = None) -> DataFrame:
    """Write the actual and forecast percent-actives rows as CSV for the run date and read them back."""
    t = Tables(spark, base_dir)
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows).cache()
    rows = loads.forecast_rows(forecast.decay_forecast(pct, forecast.title_type_label(t.title_catalog)), pct)
    path = loads.export_csv(rows, out_root or run_folder(spark, "forecast-export"),
                            run_date or datetime.date.today())
    return spark.read.schema("show_key string, day int, kind string, value double").option("header", True) \
        .csv(path)


def kpi_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual, post-launch and pre-launch percent-actives curves per show, with the latest value flagged."""
    t = Tables(spark, base_dir)
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows).cache()
    labels = forecast.title_type_label(t.title_catalog).cache()
    return forecast.kpi_curves(pct, forecast.decay_forecast(pct, labels), labels)


def _segment_features(t: Tables) -> DataFrame:
    periods = churn.churn_list(t.subscription_cycles)
    engagement = churn.engagement_fact(periods, t.heartbeats, t.title_catalog)
    features = churn.period_features(periods, engagement).join(
        churn.new_titles_viewed(engagement, t.title_catalog), churn.PERIOD_KEY, "left")
    segments = default_profile_segment(t.profiles).select("user_id", "segment")
    return (features.join(periods.select(*churn.PERIOD_KEY, "user_id"), churn.PERIOD_KEY)
            .join(segments, "user_id", "left")
            .withColumn("segment", F.coalesce(F.col("segment"), F.lit("Unknown"))))


def churn_curve_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    sample_per_class: int = 1_000_000) -> DataFrame:
    """Clean periods, features, a balanced sample, per-step causal effects and fitted curves, all saved.

    Curves are fitted for all periods, per tenure bucket and per audience
    segment ('segment:<name>'); the fitted curves are returned.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or run_folder(spark, "churn-curves")
    periods = spark.read.parquet(write_table(churn.churn_list(t.subscription_cycles), f"{out_dir}/periods"))
    features = spark.read.parquet(write_table(_segment_features(t), f"{out_dir}/period_features"))
    sample = churn.sample_balanced(periods, sample_per_class)
    write_table(sample, f"{out_dir}/balanced_sample")
    sampled = features.join(sample.select(*churn.PERIOD_KEY), churn.PERIOD_KEY, "left_semi")
    rows = causal.period_table(sampled, periods, churn.period_sku(t.subscription_cycles))
    write_table(causal.churn_steps(rows), f"{out_dir}/step_effects")
    bins = curves.grouped_bins(features, extra_groups=(F.concat(F.lit("segment:"), F.col("segment")),))
    fits = curves.fit_exp_decay(curves.curve_points(bins))
    return spark.read.parquet(write_table(fits, f"{out_dir}/curves"))


def slate_value_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season metadata, hours by day, the two-stage value model, decay allocation and the monthly slate.

    Stage one scores how likely each show is to draw meaningful viewing;
    shows labelled or scored insignificant are left out of the slate.
    Stage two predicts the first-60-day hours of shows that have not been
    seen that long, coming ones included, at the latest number of
    subscribers.  The slate spreads each remaining show's value over its
    first 60 days and sums it by month.  The additive model of first-28-day
    viewers is saved for the planning views.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or run_folder(spark, "slate-value")
    write_table(titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers), f"{out_dir}/metadata")
    hours = spark.read.parquet(write_table(
        value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles),
        f"{out_dir}/hours_by_day"))
    pct = reach.pct_actives_daily(t.heartbeats, t.title_catalog, t.offering_windows)
    features = shows.show_features(t.title_catalog, t.offering_windows, t.title_tiers).cache()
    scores = spark.read.parquet(write_table(
        shows.significant_title_model(features, shows.significance_labels(pct, hours), f"{out_dir}/model"),
        f"{out_dir}/significance"))
    viewers = shows.first_28_day_viewers(t.heartbeats, t.title_catalog, t.offering_windows)
    write_table(shows.title_hours_gam(features, viewers), f"{out_dir}/first_views_model")
    significant = scores.filter(F.coalesce(F.col("label") == 1, F.col("prob") >= 0.5)).select("show_key")
    kept = hours.join(significant, "show_key", "left_semi")
    last = reach.date_bounds(t.heartbeats)[1]
    predicted = spark.read.parquet(write_table(
        slate.score_shows(_slate_shows(t), hours, last - datetime.timedelta(days=slate.VALUE_DAYS - 1)), f"{out_dir}/predicted_hours"))
    subs = hours.agg(F.max_by("subs", "local_date")).first()[0] or 0
    coming = predicted.filter("significant = 1").select(
        "show_key", F.lit(slate.VALUE_DAYS - 1).alias("day"), F.date_add("launch_date", slate.VALUE_DAYS - 1).alias("local_date"),
        (F.col("predicted_hours") * F.lit(subs)).alias("cumulative_hours"))
    seen = kept.join(predicted.select("show_key"), "show_key", "left_anti").select(*coming.columns)
    months = value.slate_month_share(value.value_allocation(seen.unionByName(coming), DECAY_A, DECAY_B, DECAY_C))
    return spark.read.parquet(write_table(months, f"{out_dir}/slate"))


def _slate_shows(t: Tables) -> DataFrame:
    return slate.show_facts(first_offers(t.title_catalog, t.offering_windows), forecast.title_type_label(t.title_catalog),
                            titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers))


def future_slate_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each show not yet launched: whether it will matter, and its hours per subscriber in the first 60 days."""
    t = Tables(spark, base_dir)
    hours = spark.read.parquet(write_table(
        value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles),
        f"{out_dir or run_folder(spark, 'future-slate')}/hours_by_day"))
    return slate.score_shows(_slate_shows(t), hours, reach.date_bounds(t.heartbeats)[1])


def budget_scenarios(spark: SparkSession, base_dir: str, budget: float | None = None, discount: float = REACH_DISCOUNT,
                     top: int = TOP_SCENARIOS) -> DataFrame:
    """The plans that save most accounts within a budget: title counts per content pillar and value tier.

    Per pillar and tier: median cost (cost table) and mean hours per
    subscriber a title adds in its first 28 days (of the tier where the pillar
    has none).  Each further title of a kind adds ``discount`` times the one
    before.  Accounts saved are summed over the audience segments, each with
    its own churn curve.  The budget defaults to a quarter of the slate's cost.
    """
    t = Tables(spark, base_dir)
    costs = titles.cost_table(t.title_tiers, t.title_catalog).cache()
    budget = budget if budget is not None else 0.25 * (costs.agg(F.sum("cost")).first()[0] or 0.0)
    meta = (titles.season_metadata(t.title_catalog, t.offering_windows, t.title_tiers).select("show_key", "medal")
            .join(forecast.title_type_label(t.title_catalog).select("show_key", F.col("content_category").alias("pillar")), "show_key"))
    hours = value.hours_by_title_day(t.heartbeats, t.title_catalog, t.offering_windows, t.subscription_cycles, 27)
    gains = hours.filter(F.col("day") == 27).join(meta, "show_key").rollup("medal", "pillar").agg(F.avg("hours_per_sub").alias("h"))
    gain = {(r.medal, r.pillar): r.h or 0.0 for r in gains.collect()}
    kinds = [{"pillar": r.pillar, "medal": r.medal_filled, "cost": r.c, "hours": gain.get((r.medal_filled, r.pillar), gain.get((r.medal_filled, None), 0.0))}
             for r in costs.filter("pillar is not null and cost is not null").groupBy("pillar", "medal_filled").agg(F.median("cost").alias("c")).collect()]
    features = write_then_read(_segment_features(t), f"{run_folder(spark, 'budget')}/period_features")
    segment = F.concat(F.lit("segment:"), F.col("segment"))
    fits = {r.grp: r for r in curves.fit_exp_decay(curves.curve_points(curves.grouped_bins(features, extra_groups=(segment,)))).collect()}
    sizes = features.groupBy(segment.alias("grp")).agg(F.count(F.lit(1)).alias("subs"), F.avg("hours_total").alias("mean_hours")).collect()
    groups = [{"subs": g.subs, "mean_hours": g.mean_hours, "a": f.a, "b": f.b, "c": f.c}
              for g in sizes if (f := fits.get(g.grp) or fits.get("ALL")) is not None]
    plans = budgets.best_plans(spark, kinds, budget, discount)
    return (plans.select("titles", F.col("spent").alias("cost"), "added_hours", budgets.accounts_saved(F.col("added_hours"), groups).alias("accounts_saved"))
            .orderBy(F.desc("accounts_saved"), "cost").limit(top).withColumn("budget", F.lit(float(budget))))


FORECAST_EXPORT_SQL = """
WITH f AS ({forecast}),
p AS ({pct}),
a AS (SELECT show_key, day, 'actual' AS kind, pct_actives AS value FROM p),
fc AS (SELECT show_key, to_day AS day, 'forecast' AS kind, prediction AS value FROM f
       WHERE prediction IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a WHERE a.show_key = f.show_key AND a.day = f.to_day))
SELECT * FROM a UNION ALL SELECT * FROM fc
""".format(forecast=forecast.DECAY_FORECAST_SQL, pct=reach.PCT_ACTIVES_DAILY_SQL)
