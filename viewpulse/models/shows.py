"""Show-level models: the significance classifier and the additive spline model of first-28-day viewers.

Both train on one row per show (a catalog-sized table), cross-validated with
folds by show; the viewing aggregates that feed them are ordinary
distributed jobs over the play reports.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.models.common import feature_pipeline, group_folds, out_of_fold
from viewpulse.operators.forecast import title_type_label
from viewpulse.operators.reach import date_bounds, show_launch_dates
from viewpulse.operators.titles import season_metadata
from viewpulse.operators.views import show_user_days

SIGNIFICANT_PCT_ACTIVES = 5.0
SIGNIFICANT_HOURS_PER_SUB = 0.01
LABEL_DAY = 28
CATEGORICAL = ["content_category", "program_type", "genre", "medal"]
FOLDS = 5
# Knots per numeric feature of the additive model, at these quantiles.
KNOT_QUANTILES = [0.2, 0.4, 0.6, 0.8]
SPLINE_NUMERIC = ["episodes", "run_time_hours", "launch_doy"]
# Ridge penalty of the spline terms: the smoothing of the additive model.
SPLINE_PENALTY = 1.0


def show_features(catalog: DataFrame, windows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per show with a launch date: category, program type, genre, medal, size, runtime, launch timing."""
    meta = season_metadata(catalog, windows, tiers).select("show_key", "genre", "medal", "episodes",
                                                           "run_time_hours")
    labels = title_type_label(catalog).select("show_key", "content_category", "program_type")
    return (show_launch_dates(catalog, windows).join(meta, "show_key").join(labels, "show_key")
            .select("show_key", "launch_date", "content_category", "program_type", "genre", "medal",
                    F.col("episodes").cast("double").alias("episodes"), "run_time_hours",
                    F.month("launch_date").cast("string").alias("launch_month"),
                    F.dayofyear("launch_date").cast("double").alias("launch_doy")))


def significance_labels(pct: DataFrame, hours: DataFrame, day: int = LABEL_DAY) -> DataFrame:
    """1 when a show reached the reach or hours bar by ``day``, 0 when it did not, per show with that day."""
    p = pct.filter(F.col("day") == day).select("show_key", "pct_actives")
    h = hours.filter(F.col("day") == day).select("show_key", "hours_per_sub")
    both = p.join(h, "show_key", "full")
    hit = ((F.coalesce(F.col("pct_actives"), F.lit(-1.0)) >= SIGNIFICANT_PCT_ACTIVES)
           | (F.coalesce(F.col("hours_per_sub"), F.lit(-1.0)) >= SIGNIFICANT_HOURS_PER_SUB))
    return both.select("show_key", hit.cast("int").alias("label"))


def _classifier() -> Pipeline:
    stages = feature_pipeline(CATEGORICAL + ["launch_month"], ["episodes", "run_time_hours"])
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                                     elasticNetParam=0.0, maxIter=100))
    return Pipeline(stages=stages)


def significant_title_model(features: DataFrame, labels: DataFrame, model_path: str | None = None,
                            folds: int = FOLDS) -> DataFrame:
    """Per show: label (null when unlabelled) and probability of being significant.

    Labelled shows get out-of-fold probabilities (folds by show); unlabelled
    shows are scored by the model fitted on all labelled shows, which is
    saved to ``model_path``.
    """
    rows = features.join(labels, "show_key", "left").cache()
    train = rows.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    prob = vector_to_array(F.col("probability"))[1]
    fold_of = group_folds(train, "show_key", folds)
    held_out = out_of_fold(train, fold_of, "show_key", _classifier, prob, folds)
    full = _classifier().fit(train)
    if model_path:
        full.write().overwrite().save(model_path)
    unlabelled = full.transform(rows.filter(F.col("label").isNull())).select(
        "show_key", F.lit(None).cast("int").alias("label"), prob.alias("prob"))
    return held_out.select("show_key", F.col("label").cast("int").alias("label"), F.col("oof").alias("prob")) \
        .unionByName(unlabelled)


def first_28_day_viewers(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame,
                         days: int = 28) -> DataFrame:
    """Distinct viewers of each show in its first ``days`` days, for shows whose day ``days``-1 is observed."""
    lo, hi = date_bounds(heartbeats)
    launches = show_launch_dates(catalog, windows).filter(
        (F.col("launch_date") >= F.lit(lo)) & (F.date_add("launch_date", days - 1) <= F.lit(hi)))
    views = (show_user_days(heartbeats, catalog).select("show_key", "user_id", "local_date")
             .join(F.broadcast(launches), "show_key")
             .filter((F.col("local_date") >= F.col("launch_date"))
                     & (F.col("local_date") <= F.date_add("launch_date", days - 1)))
             .select("show_key", "user_id").distinct()
             .groupBy("show_key").agg(F.count(F.lit(1)).alias("viewers")))
    return launches.join(views, "show_key", "left").select(
        "show_key", F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint").alias("viewers"))


def _hinge_columns(df: DataFrame, numeric: list[str]) -> tuple[DataFrame, list[str]]:
    """Add piecewise-linear spline bases: x and max(0, x - knot) at quantile knots of x."""
    names = []
    qs = df.approxQuantile(numeric, KNOT_QUANTILES, 0.001)
    out = df
    for col, knots in zip(numeric, qs):
        filled = F.coalesce(F.col(col), F.lit(0.0))
        out = out.withColumn(f"{col}__s0", filled)
        names.append(f"{col}__s0")
        for i, knot in enumerate(sorted(set(knots))):
            name = f"{col}__s{i + 1}"
            out = out.withColumn(name, F.greatest(filled - F.lit(float(knot)), F.lit(0.0)))
            names.append(name)
    return out, names


def title_hours_gam(features: DataFrame, viewers: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold predictions of log2(viewers + 1) from an additive spline model, per training show."""
    rows = (features.join(viewers, "show_key")
            .withColumn("label", F.log2(F.col("viewers") + 1.0)))
    rows, basis = _hinge_columns(rows, SPLINE_NUMERIC)
    rows = rows.cache()

    def model() -> Pipeline:
        stages = feature_pipeline(["content_category", "genre", "medal"], [], basis)
        stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=SPLINE_PENALTY,
                                       elasticNetParam=0.0, standardization=True))
        return Pipeline(stages=stages)

    held_out = out_of_fold(rows, group_folds(rows, "show_key", folds), "show_key", model, "prediction", folds)
    return held_out.select("show_key", F.col("label").alias("actual"), F.col("oof").alias("predicted"))


def training_mean_baseline(rows: DataFrame, folds: DataFrame, key: str, target: str) -> DataFrame:
    """Out-of-fold prediction by the training folds' mean target: the bar a model must beat."""
    with_fold = rows.join(F.broadcast(folds), key)
    per_fold = with_fold.groupBy("fold").agg(F.sum(target).alias("s"), F.count(F.lit(1)).alias("n"))
    total = per_fold.agg(F.sum("s"), F.sum("n")).first()
    ts, tn = F.lit(float(total[0])), F.lit(float(total[1]))
    return (with_fold.join(F.broadcast(per_fold), "fold")
            .select(key, target, ((ts - F.col("s")) / (tn - F.col("n"))).alias("baseline")))
