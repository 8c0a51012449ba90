"""Churn curves: bounded fits of churn = a * exp(b * hours) + c, their slope point and value.

The fit is by variable projection, entirely in Spark SQL aggregates: for
a fixed b the model is linear in (a, c), so each (group, b) needs only six
sums over the points (n, sum y, sum z, sum y^2, sum z^2, sum y z with
z = exp(b x)).  With the box a, c in [0, 1] the best (a, c) for that b is the
best of the interior least-squares solution (when it lies in the box) and
the clamped one-variable solutions on the four edges; the problem is convex
in (a, c), so this is exact.  b is searched on a grid over its bounds, then
on two finer grids around the best b of each group.  Every step is a small
aggregate over (group, b); the point tables are one row per bin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.churn import HOUR_BIN_EDGES
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read

A_BOUNDS, B_BOUNDS, C_BOUNDS = (0.0, 1.0), (-5.0, 0.0), (0.0, 1.0)
# Grid of b: 501 points over the bounds, then two refinements of 101 points each.
GRID_POINTS, REFINE_POINTS, REFINE_STEPS = 501, 101, 2
TENURE_BUCKETS = [(1, 3, "1-3"), (4, 6, "4-6"), (7, 12, "7-12"), (13, None, "13+")]
# Width given to the open last bin when taking its midpoint.
OPEN_BIN_WIDTH = 100.0
# The slope point: where the curve's slope falls below this share of its slope at one hour.
SLOPE_SHARE = 1.0 / 50.0
SLOPE_STEP = 0.5


def tenure_bucket(c: Column | str = "tenure") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("string")
    for lo, hi, name in reversed(TENURE_BUCKETS):
        cond = (c >= lo) if hi is None else ((c >= lo) & (c <= hi))
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def grouped_bins(features: DataFrame, edges=HOUR_BIN_EDGES, extra_groups: tuple = ()) -> DataFrame:
    """Churn by hours bin for all periods ('ALL'), per tenure bucket and per extra group label, in one pass."""
    h = F.col("hours_total")
    lower = F.lit(float(edges[-1]))
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        lower = F.when(h <= F.lit(float(hi)), F.lit(float(lo))).otherwise(lower)
    upper = F.lit(None).cast("double")
    for lo, hi in zip(edges[:-1], edges[1:]):
        upper = F.when(F.col("bin_lower") == F.lit(float(lo)), F.lit(float(hi))).otherwise(upper)
    groups = F.filter(F.array(F.lit("ALL"), tenure_bucket(), *extra_groups), lambda g: g.isNotNull())
    rows = features.select(F.explode(groups).alias("grp"), lower.alias("bin_lower"), "is_cancel")
    return (rows.groupBy("grp", "bin_lower").agg(F.count(F.lit(1)).cast("bigint").alias("periods"),
                                                 F.sum("is_cancel").cast("bigint").alias("cancels"))
            .select("grp", "bin_lower", upper.alias("bin_upper"), "periods", "cancels",
                    (F.col("cancels") / F.col("periods")).alias("churn_rate")))


def curve_points(bins: DataFrame) -> DataFrame:
    """(grp, x, y): bin midpoints (open last bin given a fixed width) against churn rate."""
    upper = F.coalesce(F.col("bin_upper"), F.col("bin_lower") + F.lit(OPEN_BIN_WIDTH))
    return bins.select("grp", ((F.col("bin_lower") + upper) / 2).alias("x"), F.col("churn_rate").alias("y"))


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _best_for_b(stats: DataFrame) -> DataFrame:
    """Best bounded (a, c) and its SSE for each (grp, b) from the six sums."""
    n, sy, sz, syy, szz, syz = (F.col(c) for c in ("n", "sy", "sz", "syy", "szz", "syz"))

    def sse(a: Column, c: Column) -> Column:
        return syy + a * a * szz + n * c * c - 2 * a * syz - 2 * c * sy + 2 * a * c * sz

    def cand(a: Column, c: Column) -> Column:
        return F.struct(sse(a, c).alias("sse"), a.alias("a"), c.alias("c"))

    det = n * szz - sz * sz
    a_free = (n * syz - sz * sy) / det
    c_free = (sy - a_free * sz) / n
    inside = (det > 1e-12) & a_free.between(*A_BOUNDS) & c_free.between(*C_BOUNDS)
    lo_a, hi_a = (F.lit(v) for v in A_BOUNDS)
    lo_c, hi_c = (F.lit(v) for v in C_BOUNDS)
    cands = F.array(
        F.when(inside, cand(a_free, c_free)),
        cand(lo_a, _clamp((sy - lo_a * sz) / n, *C_BOUNDS)),
        cand(hi_a, _clamp((sy - hi_a * sz) / n, *C_BOUNDS)),
        F.when(szz > 0, cand(_clamp((syz - lo_c * sz) / szz, *A_BOUNDS), lo_c)),
        F.when(szz > 0, cand(_clamp((syz - hi_c * sz) / szz, *A_BOUNDS), hi_c)))
    best = F.array_min(F.filter(cands, lambda s: s.isNotNull()))
    return stats.select("grp", "b", best.alias("best"))


def _search(points: DataFrame, b_values: DataFrame) -> DataFrame:
    """Best (sse, b, a, c) per group over the (grp, b) candidates in ``b_values``."""
    z = F.exp(F.col("b") * F.col("x"))
    stats = (points.join(b_values, "grp").withColumn("z", z).groupBy("grp", "b").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").alias("sy"), F.sum("z").alias("sz"),
        F.sum(F.col("y") * F.col("y")).alias("syy"), F.sum(F.col("z") * F.col("z")).alias("szz"),
        F.sum(F.col("y") * F.col("z")).alias("syz")))
    per_b = _best_for_b(stats)
    return per_b.groupBy("grp").agg(F.min(F.struct("best.sse", "b", "best.a", "best.c")).alias("fit")).select(
        "grp", "fit.sse", "fit.b", "fit.a", "fit.c")


def fit_exp_decay(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Bounded least-squares fit of y = a exp(b x) + c per group with at least ``min_points`` points.

    The points are few but may come from all viewing, so they are stored once for all passes of the search.
    """
    points = write_then_read(points, f"{run_folder(points.sparkSession, 'curve-fit')}/points")
    counts = points.groupBy("grp").agg(F.count(F.lit(1)).cast("bigint").alias("points"))
    groups = counts.filter(F.col("points") >= min_points)
    pts = points.join(groups.select("grp"), "grp", "left_semi").cache()
    lo, hi = B_BOUNDS
    step = (hi - lo) / (GRID_POINTS - 1)
    grid = groups.select("grp", F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("i")).select(
        "grp", (F.lit(lo) + F.col("i") * F.lit(step)).alias("b"))
    best = _search(pts, grid)
    half = REFINE_POINTS // 2
    for _ in range(REFINE_STEPS):
        fine = step * 2 / (REFINE_POINTS - 1)
        grid = best.select("grp", F.explode(F.sequence(F.lit(-half), F.lit(half))).alias("i"), "b").select(
            "grp", _clamp(F.col("b") + F.col("i") * F.lit(fine), lo, hi).alias("b")).distinct()
        best = _search(pts, grid)
        step = fine
    return best.join(counts, "grp").select("grp", "a", "b", "c", "sse", "points")


def slope_point(fits: DataFrame, share: float = SLOPE_SHARE, step: float = SLOPE_STEP) -> DataFrame:
    """Smallest x on a ``step`` grid where |slope| < ``share`` x |slope at 1 hour|.

    The slope is a b exp(b x); the ratio to the slope at one hour is
    exp(b (x - 1)), below ``share`` exactly when x > 1 + ln(1/share) / -b.
    Flat curves (a = 0 or b = 0) have no such point.
    """
    bound = 1.0 + F.lit(math.log(1.0 / share)) / (-F.col("b"))
    first = F.floor(bound / step) * step + step
    slope = F.col("a") * F.col("b") * F.exp(F.col("b") * F.col("x"))
    out = fits.withColumn("x", F.when((F.col("a") > 0) & (F.col("b") < 0), first))
    return out.select("grp", "a", "b", "c", F.col("x").alias("slope_point"),
                      slope.alias("slope_at_point"),
                      (F.col("a") * F.col("b") * F.exp(F.col("b"))).alias("slope_at_one_hour"))


def curve_value(a: Column, b: Column, c: Column, x: Column) -> Column:
    return a * F.exp(b * x) + c


def churn_impact(fit: DataFrame, features: DataFrame, title_hours: DataFrame, day: int = 27) -> DataFrame:
    """Accounts saved per show: churn at mean hours minus churn with the show's hours per subscriber added.

    ``fit`` is one row (a, b, c); ``title_hours`` has show_key, day, subs and
    hours_per_sub; the show's added hours are its hours per subscriber by
    ``day`` days after launch, and the saved accounts are the churn change
    times the subscribers on that day.
    """
    p = fit.select("a", "b", "c").first()
    mean_hours = features.agg(F.avg("hours_total")).first()[0]
    a, b, c, m = F.lit(p["a"]), F.lit(p["b"]), F.lit(p["c"]), F.lit(mean_hours)
    shows = title_hours.filter((F.col("day") == day) & F.col("hours_per_sub").isNotNull()).select(
        "show_key", F.col("hours_per_sub").alias("added_hours"), "subs")
    base = curve_value(a, b, c, m)
    with_show = curve_value(a, b, c, m + F.col("added_hours"))
    return shows.select(
        "show_key", m.alias("mean_hours"), "added_hours", base.alias("churn_base"),
        with_show.alias("churn_with_show"), "subs", ((base - with_show) * F.col("subs")).alias("accounts_saved"))
