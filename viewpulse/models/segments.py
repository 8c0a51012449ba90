"""Which audience segments a coming show will reach, learned from the shows seen so far."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.models.common import feature_pipeline, group_folds, out_of_fold

FOLDS = 10
CATEGORICAL = ["segment", "content_category", "program_type", "genre", "medal"]
NUMERIC = ["run_time_hours", "season"]


def _regression() -> Pipeline:
    return Pipeline(stages=[*feature_pipeline(CATEGORICAL, NUMERIC), LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="log_predicted", regParam=0.1)])


def _percent() -> Column:
    return F.least(F.greatest(F.expm1("log_predicted"), F.lit(0.0)), F.lit(100.0))


def _filled(rows: DataFrame) -> DataFrame:
    """A missing number counts as the usual one, also where no show has any."""
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(1.0)) for c in NUMERIC})


def held_out_reach(learning: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Rows (show_key, segment, pct_viewers, predicted, error), predicted by models that haven't seen the show in any segment."""
    rows = _filled(learning).withColumn("label", F.log1p("pct_viewers")).cache()
    found = out_of_fold(rows, group_folds(rows, "show_key", folds), "show_key", _regression, _percent(), folds)
    return found.select("show_key", "segment", "pct_viewers", F.col("oof").alias("predicted"), (F.col("oof") - F.col("pct_viewers")).alias("error"))


def forecast_segments(learning: DataFrame, coming: DataFrame, segments: list[str | None]) -> DataFrame:
    """Percent of the subscribers of each of ``segments`` that each coming show will reach, with the segment's rank for the show."""
    rows = _filled(learning).withColumn("label", F.log1p("pct_viewers"))
    each = _filled(coming).withColumn("segment", F.explode(F.array(*[F.lit(s) for s in segments])))
    best = Window.partitionBy("show_key").orderBy(F.desc("predicted"), "segment")
    return _regression().fit(rows).transform(each).select("show_key", "segment", _percent().alias("predicted")).withColumn(
        "segment_rank", F.row_number().over(best))
