"""What a show not yet commissioned would bring, by kind of show, scored with a stored model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.models.common import feature_pipeline
from viewpulse.models.slate import CATEGORICAL, DEFAULT_RUN_TIME, SIGNIFICANT_HOURS

FLOOR = 1e-6  # hours per subscriber; shows that nobody watched count as this much


def fit_hours(learning: DataFrame) -> PipelineModel:
    """Hours per subscriber (``target``) on a log scale from the four attributes of a kind and the run time."""
    rows = learning.withColumn("log_hours", F.ln(F.greatest("target", F.lit(FLOOR))))
    return Pipeline(stages=[*feature_pipeline(CATEGORICAL, ["run_time_hours"]), LinearRegression(
        featuresCol="features", labelCol="log_hours", predictionCol="log_predicted", regParam=0.3)]).fit(rows)


def kinds_of_show(learning: DataFrame) -> DataFrame:
    """The kinds that occur among the learning shows, with their number and the usual run time of their category."""
    usual = learning.groupBy("content_category").agg(F.avg("known_run_time").alias("usual"))
    return learning.groupBy(*CATEGORICAL).agg(F.count("*").alias("shows")).join(usual, "content_category").select(
        *CATEGORICAL, "shows", F.coalesce("usual", F.lit(DEFAULT_RUN_TIME)).alias("run_time_hours"))


def score_kinds(kinds: DataFrame, model: PipelineModel) -> DataFrame:
    names = kinds.columns
    hours = F.exp("log_predicted")
    return model.transform(kinds).select(*names, (hours >= SIGNIFICANT_HOURS).cast("int").alias("significant"), hours.alias("predicted_hours"))
