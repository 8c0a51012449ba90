"""Two-stage value of shows that have not been seen long enough: will a show matter, and how many hours will it draw?

Both stages know only what is known before a launch.  They learn from shows
seen for 60 days, one row each.  Hours are learned on a log scale, since a
few hits would otherwise set the level of all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.models.common import feature_pipeline

VALUE_DAYS = 60
SIGNIFICANT_HOURS = 0.01
DEFAULT_RUN_TIME = 2.0
CATEGORICAL = ["content_category", "program_type", "genre", "medal"]


def show_facts(launches: DataFrame, labels: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per launched or announced show: launch date, category, program type, genre, medal and run time (null if unknown)."""
    return (launches.select("show_key", "launch_date").join(labels.select("show_key", "content_category", "program_type"), "show_key")
            .join(metadata.select("show_key", "genre", "medal", "run_time_hours"), "show_key")
            .withColumn("run_time_hours", F.when(F.col("run_time_hours") > 0, F.col("run_time_hours"))))


def fill_run_time(shows: DataFrame) -> DataFrame:
    """Unknown run times from the mean of the shows alike in genre, medal and category, else two hours."""
    alike = Window.partitionBy("genre", "medal", "content_category")
    return shows.withColumn("run_time_hours", F.coalesce("run_time_hours", F.avg("run_time_hours").over(alike), F.lit(DEFAULT_RUN_TIME)))


def learning_shows(shows: DataFrame, hours_by_day: DataFrame) -> DataFrame:
    """Shows seen on their first and sixtieth day, with the hours per subscriber up to then as ``target``."""
    targets = hours_by_day.filter(F.col("day").isin(0, VALUE_DAYS - 1)).groupBy("show_key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("day") == VALUE_DAYS - 1, F.col("hours_per_sub"))).alias("target"))
    return fill_run_time(shows.join(targets.filter("n = 2 and target is not null").drop("n"), "show_key"))


def fit(learning: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``significant`` (0 or 1) and ``predicted_hours`` (null unless significant) to shows."""
    rows = learning.withColumns({"matters": (F.col("target") >= SIGNIFICANT_HOURS).cast("double"),
                                 "log_hours": F.when(F.col("target") > 0, F.ln("target"))}).cache()
    share = rows.agg(F.avg("matters")).first()[0]
    nothing = F.lit(None).cast("double")
    if not share:  # nothing to learn from, or no show ever mattered
        return lambda shows: shows.withColumns({"significant": F.lit(0), "predicted_hours": nothing})
    first = None
    if share < 1:
        first = Pipeline(stages=[*feature_pipeline(CATEGORICAL, ["run_time_hours"]), LogisticRegression(
            featuresCol="features", labelCol="matters", predictionCol="matters_too", regParam=0.05)]).fit(rows)
    second = Pipeline(stages=[*feature_pipeline(CATEGORICAL, ["run_time_hours"]), LinearRegression(
        featuresCol="features", labelCol="log_hours", predictionCol="log_predicted", regParam=0.3)]).fit(rows.filter("matters = 1"))

    def score(shows: DataFrame) -> DataFrame:
        names = shows.columns
        judged = first.transform(shows).select(*names, F.col("matters_too").cast("int").alias("significant")) if first \
            else shows.withColumn("significant", F.lit(1))
        return second.transform(judged).select(*names, "significant", F.when(
            F.col("significant") == 1, F.exp("log_predicted")).alias("predicted_hours"))

    return score


def score_shows(shows: DataFrame, hours_by_day: DataFrame, after) -> DataFrame:
    """Scores of the shows launched after the date ``after``, learned from the shows in ``hours_by_day``."""
    score = fit(learning_shows(shows, hours_by_day))
    return score(fill_run_time(shows.filter(F.col("launch_date") > F.lit(after)))).select(
        "show_key", "launch_date", "run_time_hours", "significant", "predicted_hours")
