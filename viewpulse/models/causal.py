"""Causal estimates of viewing on cancellation: a two-model (T-learner) effect and per-step effects.

Both use pre-period attributes as confounders (tenure, subscription
number, provider and product).  The two-model effect uses MLlib fits
over the period rows; the per-step effects come from one aggregation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.models.common import feature_pipeline

CONFOUNDERS_CAT = ["provider", "sku"]
CONFOUNDERS_NUM = ["tenure", "sub_number"]
# Periods that a level of new titles viewed must hold to be compared with the next.
LEAST_PERIODS = 30


def period_table(features: DataFrame, periods: DataFrame, skus: DataFrame) -> DataFrame:
    """Periods with outcome, titles and new titles viewed, and confounders.

    ``features`` are the period features with ``new_titles``, null for none.
    """
    keys = ["sub_id", "cycle_start"]
    return (features.join(periods.select(*keys, "provider", "sub_number"), keys).join(skus, keys)
            .select(*keys, "sku", "provider", F.col("tenure").cast("double").alias("tenure"),
                    F.col("sub_number").cast("double").alias("sub_number"),
                    F.col("titles_viewed").cast("double").alias("titles_viewed"),
                    F.coalesce("new_titles", F.lit(0)).cast("bigint").alias("new_titles"),
                    F.col("is_cancel").cast("double").alias("label")))


def _outcome_model(seed: int = 42) -> Pipeline:
    """A forest whose trees may split on every confounder: one that is left out by chance is not adjusted for."""
    stages = feature_pipeline(CONFOUNDERS_CAT, CONFOUNDERS_NUM)
    stages.append(RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6,
                                        featureSubsetStrategy="all", seed=seed))
    return Pipeline(stages=stages)


def tlearner_ate(rows: DataFrame) -> DataFrame:
    """Per product and overall: plain difference in cancel rates and the T-learner average effect.

    Treated periods view more titles than their product's mean.  One outcome
    model is fitted on treated and one on control periods; every period is
    scored by both, and the effect is the mean difference.
    """
    means = rows.groupBy("sku").agg(F.avg("titles_viewed").alias("mean_titles"))
    flagged = rows.join(F.broadcast(means), "sku").withColumn(
        "treated", (F.col("titles_viewed") > F.col("mean_titles")).cast("int")).cache()
    m1 = _outcome_model().fit(flagged.filter(F.col("treated") == 1))
    m0 = _outcome_model().fit(flagged.filter(F.col("treated") == 0))
    keys = ["sub_id", "cycle_start"]
    s1 = m1.transform(flagged).select(*keys, F.col("prediction").alias("mu1"))
    s0 = m0.transform(flagged).select(*keys, F.col("prediction").alias("mu0"))
    scored = flagged.join(s1, keys).join(s0, keys)

    def summary(df: DataFrame, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("bigint").alias("periods"),
            F.sum("treated").cast("bigint").alias("treated"),
            (F.avg(F.when(F.col("treated") == 1, F.col("label")))
             - F.avg(F.when(F.col("treated") == 0, F.col("label")))).alias("plain_diff"),
            F.avg(F.col("mu1") - F.col("mu0")).alias("ate"))

    per_sku = summary(scored, "sku")
    overall = summary(scored).select(F.lit("ALL").alias("sku"), "*")
    return per_sku.unionByName(overall)


def title_levels(counts: list[tuple[int, int]], least: int) -> list[int]:
    """Lower bounds of levels of a title count, each with at least ``least`` periods.

    ``counts`` holds (titles, periods).  A rest that is too small joins the last level.
    """
    bounds, held = [], least
    for titles, periods in sorted(counts):
        if held >= least:
            bounds.append(titles)
            held = 0
        held += periods
    return bounds[:-1] if held < least and len(bounds) > 1 else bounds


def _moments(cell, treated: bool, groups: list[list], pairs: list[tuple[int, int]]) -> np.ndarray:
    """Sums of products of (1, treated, group flags, numbers, outcome) over the periods of one cell."""
    flags = [float(cell[c] == v) for c, values in zip(CONFOUNDERS_CAT, groups) for v in values]
    fixed, sums = np.array([1.0, float(treated), *flags]), np.array(cell["sums"])
    products = np.zeros((len(sums), len(sums)))
    for (i, j), total in zip(pairs, cell["products"]):
        products[i, j] = products[j, i] = total
    return np.block([[cell["n"] * np.outer(fixed, fixed), np.outer(fixed, sums)], [np.outer(sums, fixed), products]])


def _treatment_effect(moments: np.ndarray) -> tuple[float | None, float | None]:
    """Least-squares coefficient of the treatment and its standard error; None where confounders explain it fully."""
    scale = np.sqrt(np.diag(moments)[:-1])
    scale[scale == 0] = 1.0
    gram, target = moments[:-1, :-1] / np.outer(scale, scale), moments[:-1, -1] / scale
    inverse = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    fitted = inverse @ gram
    if abs(fitted[1, 1] - 1) > 1e-6:
        return None, None
    weights = inverse @ target
    spare = max(moments[0, 0] - round(np.trace(fitted)), 1)
    variance = max(moments[-1, -1] - weights @ target, 0.0) / spare
    return float(weights[1] / scale[1]), float(np.sqrt(variance * inverse[1, 1]) / scale[1])


def churn_steps(rows: DataFrame, least: int = LEAST_PERIODS) -> DataFrame:
    """Effect of more new titles viewed on cancel probability, step by step, accumulated into a curve.

    Periods are put into levels of new titles viewed: one level per count,
    wider where fewer than ``least`` periods have a count, so every period
    takes part.  Each step compares two neighbouring levels by least squares
    with the confounders held fixed.  The curve starts from the cancel rate of
    the lowest level.  One aggregation gives the sums that all steps need: a
    row per level, provider and product.
    """
    counts = [(r.new_titles, r["count"]) for r in rows.groupBy("new_titles").count().collect()]
    bounds = title_levels(counts, least)
    level = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("new_titles"))) - 1
    numbers = [*[F.coalesce(F.col(c), F.lit(0.0)) for c in CONFOUNDERS_NUM], F.col("label")]
    pairs = list(combinations_with_replacement(range(len(numbers)), 2))
    cells = [] if not bounds else rows.groupBy(level.alias("level"), *CONFOUNDERS_CAT).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in numbers]).alias("sums"),
        F.array(*[F.sum(numbers[i] * numbers[j]) for i, j in pairs]).alias("products")).collect()
    groups = [sorted({c[name] for c in cells}, key=lambda v: (v is None, v))[1:] for name in CONFOUNDERS_CAT]
    by_level = [[c for c in cells if c["level"] == i] for i in range(len(bounds))]
    out = []
    churn = sum(c["sums"][-1] for c in by_level[0]) / sum(c["n"] for c in by_level[0]) if cells else 0.0
    for i, (lower, upper) in enumerate(zip(by_level, by_level[1:])):
        moments = sum(_moments(c, treated, groups, pairs) for side, treated in ((lower, False), (upper, True)) for c in side)
        effect, error = _treatment_effect(moments)
        churn += effect or 0.0
        out.append((i, bounds[i], bounds[i + 1], int(moments[0, 0]), effect, error, churn))
    return rows.sparkSession.createDataFrame(
        out, "step int, from_titles bigint, to_titles bigint, periods bigint, effect double, std_error double, churn double")
