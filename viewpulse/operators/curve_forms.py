"""Candidate curves of churn by titles viewed, each fitted to the same points.

There is one point per number of titles viewed, so the points are few however
many periods there are; Spark counts the periods, and one small task fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.curves import fit_exp_decay

MAX_HOURS = 60.0
MIN_POINTS = 3
HILL_SHIFT, HILL_POWER = (0.0, 100.0), (0.0, 10.0)
FORM_SCHEMA = "form string, p1 double, p2 double, p3 double"


def churn_points(features: DataFrame, max_hours: float = MAX_HOURS) -> DataFrame:
    """(x, y): share of cancelled periods by number of titles viewed; periods of very long viewing are left out."""
    return (features.filter((F.col("hours_total") <= max_hours) & (F.col("titles_viewed") >= 1))
            .groupBy(F.col("titles_viewed").cast("double").alias("x"))
            .agg((F.coalesce(F.sum("is_cancel"), F.lit(0)) / F.count(F.lit(1))).alias("y")))


def _narrow(loss, low: np.ndarray, high: np.ndarray, steps: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Least loss per row, and where: a grid over [low, high] that closes in on its best point."""
    first, last = low.copy(), high.copy()
    rows = np.arange(len(low))
    for _ in range(rounds):
        grid = np.linspace(low, high, steps, axis=1)
        found = loss(grid)
        best = found.argmin(axis=1)
        width = (high - low) / (steps - 1)
        at = grid[rows, best]
        low, high = np.maximum(at - width, first), np.minimum(at + width, last)
    return found[rows, best], at


def fit_hill(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Shift and power of y = x / (x + shift) ** power with the least squared error."""
    def best_powers(shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logs = np.log(x + shifts[:, None])

        def loss(powers: np.ndarray) -> np.ndarray:
            return np.stack([((x * np.exp(-p[:, None] * logs) - y) ** 2).sum(axis=1) for p in powers.T], axis=1)

        return _narrow(loss, np.full(len(shifts), HILL_POWER[0]), np.full(len(shifts), HILL_POWER[1]), 101, 5)

    shifts = np.concatenate(([0.0], np.geomspace(0.001, HILL_SHIFT[1], 120)))
    for _ in range(6):
        errors, powers = best_powers(shifts)
        best = int(errors.argmin())
        found = float(shifts[best]), float(powers[best])
        shifts = np.linspace(shifts[max(0, best - 1)], shifts[min(len(shifts) - 1, best + 1)], 21)
    return found


def fit_hyperbola(x: np.ndarray, y: np.ndarray) -> float:
    """Scale of y = scale / (scale + x) with the least squared error."""
    scales = np.concatenate(([0.0], np.geomspace(1e-6, 1e12, 2000)))
    for _ in range(6):
        errors = ((scales[:, None] / (scales[:, None] + x) - y) ** 2).sum(axis=1)
        best = int(errors.argmin())
        found = float(scales[best])
        scales = np.linspace(scales[max(0, best - 1)], scales[min(len(scales) - 1, best + 1)], 101)
    return found


def _two_forms(points: pd.DataFrame) -> pd.DataFrame:
    ordered = points.sort_values("x")
    x, y = ordered["x"].to_numpy(), ordered["y"].to_numpy()
    return pd.DataFrame([("hill", *fit_hill(x, y), None), ("hyperbola", fit_hyperbola(x, y), None, None)],
                        columns=["form", "p1", "p2", "p3"]).astype({"p1": float, "p2": float, "p3": float})


def churn_curve_forms(points: DataFrame) -> DataFrame:
    """Parameters, squared error and number of points of each form; no rows for fewer than three points.

    hill: x / (x + p1) ** p2; hyperbola: p1 / (p1 + x); exponential: p1 exp(p2 x) + p3.
    """
    named = points.withColumn("grp", F.lit("all")).cache()
    enough = named.groupBy("grp").agg(F.count(F.lit(1)).alias("points")).filter(F.col("points") >= MIN_POINTS)
    two = named.join(enough, "grp", "left_semi").groupBy("grp").applyInPandas(_two_forms, FORM_SCHEMA)
    third = fit_exp_decay(named, MIN_POINTS).select(F.lit("exponential").alias("form"), F.col("a").alias("p1"),
                                                    F.col("b").alias("p2"), F.col("c").alias("p3"))
    fits = two.select("form", "p1", *[F.nanvl(p, F.lit(None).cast("double")).alias(p) for p in ("p2", "p3")]).unionByName(third)
    x = F.col("x")
    fitted = (F.when(F.col("form") == "hill", x * F.exp(-F.col("p2") * F.ln(x + F.col("p1"))))
              .when(F.col("form") == "hyperbola", F.col("p1") / (F.col("p1") + x))
              .otherwise(F.col("p1") * F.exp(F.col("p2") * x) + F.col("p3")))
    return (fits.withColumn("grp", F.lit("all")).join(named, "grp")
            .groupBy("form", "p1", "p2", "p3").agg(F.sum((F.col("y") - fitted) ** 2).alias("sse"), F.count(F.lit(1)).alias("points")))
