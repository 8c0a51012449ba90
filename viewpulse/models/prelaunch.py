"""Reach of a show before its launch, from its metadata and marketing budget.

A ridge regression that grows in launch order: every show is forecast from the
shows launched up to its own date.  All that such a regression needs are sums
of products of two features.  They are added up per launch date and run up
over the dates, so the features are read once, not once per show, and each
show solves a small system of its own.

Reach is learned on a log scale.  Most shows reach few accounts and some reach
very many, and a forecast on the plain scale would follow those few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_SHOWS = 10
PENALTY = 5.0
_TARGET = "reach"


def named_features(shows: DataFrame) -> DataFrame:
    """``shows`` with ``features``, a map of what is known before a launch (name to number).

    Missing facts have a feature of their own.
    """
    def is_(c: str) -> Column:
        return F.struct(F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit("?"))).alias("name"), F.lit(1.0).alias("x"))

    def number(name: str, x: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), x.cast("double").alias("x"))

    known = F.col("budget") > 0
    return shows.withColumn("features", F.map_from_entries(F.array(
        number("any show", F.lit(1)), is_("medal"), is_("content_category"), is_("genre"), number("season", F.log1p("season_number")),
        number("earlier seasons", F.log1p("earlier_seasons")), number("has budget", F.coalesce(known.cast("int"), F.lit(0))),
        number("budget", F.when(known, F.log1p(F.col("budget") / 1e5)).otherwise(0)))))


def _products(rows: DataFrame) -> DataFrame:
    """Rows (launch_date, a, b, sum) over the shows with a known outcome."""
    outcome = F.map_from_arrays(F.array(F.lit(_TARGET)), F.array(F.log1p("actual")))
    learned = rows.filter("actual is not null").select("launch_date", F.map_entries(F.map_concat("features", outcome)).alias("x"))
    pairs = F.flatten(F.transform("x", lambda a: F.transform("x", lambda b: F.struct(
        a["key"].alias("a"), b["key"].alias("b"), (a["value"] * b["value"]).alias("v")))))
    return learned.select("launch_date", F.explode(pairs).alias("p")).filter("p.a <= p.b").groupBy("launch_date", "p.a", "p.b").agg(
        F.sum("p.v").alias("v"))


def _solve(sums: list[dict], own: dict[str, float] | None, penalty: float = PENALTY) -> dict[str, float] | None:
    """The weight of each feature, learned without the show ``own``; null with too few shows."""
    names = sorted({s[c] for s in sums for c in "ab"} - {_TARGET})
    place = {name: i for i, name in enumerate([*names, _TARGET])}
    total = np.zeros((len(place), len(place)))
    for s in sums:
        total[place[s["a"]], place[s["b"]]] = total[place[s["b"]], place[s["a"]]] = s["v"]
    if own:
        row = np.array([own.get(name, 0.0) for name in place])
        total -= np.outer(row, row)
    if "any show" not in place or round(total[place["any show"], place["any show"]]) < LEAST_SHOWS:
        return None
    ridge = np.diag([1e-6 if name == "any show" else penalty for name in names])
    return dict(zip(names, np.linalg.solve(total[:-1, :-1] + ridge, total[:-1, -1])))


def forecast_reach(shows: DataFrame) -> DataFrame:
    """``shows`` with ``predicted``: percent actives at day 28, from 0 to 100, learned from earlier launches.

    ``shows``: show_key, launch_date, actual (null if not observed), medal,
    content_category, genre, season_number, earlier_seasons, budget.  Other
    shows of the same date count as earlier.  Null with fewer than
    ``LEAST_SHOWS`` of them.
    """
    rows = named_features(shows)
    products = _products(rows)
    dates = rows.select("launch_date").distinct()
    grid = dates.join(products.select("a", "b").distinct().hint("broadcast"))  # launch dates by pairs of features, both few
    upto = Window.partitionBy("a", "b").orderBy("launch_date")
    running = (grid.join(products, ["launch_date", "a", "b"], "left").withColumn("v", F.sum("v").over(upto)).filter("v is not null")
               .groupBy("launch_date").agg(F.collect_list(F.struct("a", "b", "v")).alias("sums")))

    @F.arrow_udf("double")
    def predict(sums: pa.Array, features: pa.Array, actual: pa.Array) -> pa.Array:
        found = []
        for s, x, y in zip(sums.to_pylist(), features.to_pylist(), actual.to_pylist()):
            x = dict(x)
            weights = _solve(s or [], None if y is None else x | {_TARGET: float(np.log1p(y))})
            found.append(None if weights is None else float(np.clip(np.expm1(sum(weights.get(k, 0.0) * v for k, v in x.items())), 0, 100)))
        return pa.array(found, pa.float64())

    return rows.join(running, "launch_date", "left").withColumn("predicted", predict("sums", "features", "actual")).drop("sums", "features")


def importances(shows: DataFrame) -> DataFrame:
    """Rows (feature, weight, importance) of the regression on all observed shows; importance is the effect of a usual difference."""
    sums = _products(named_features(shows)).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()
    weights = _solve([r.asDict() for r in sums], None) or {}
    own, with_all = {r.a: r.v for r in sums if r.a == r.b}, {x: r.v for r in sums for x in (r.a, r.b) if "any show" in (r.a, r.b)}
    n = own.get("any show", 1.0)
    rows = [(name, float(w), float(abs(w) * np.sqrt(max(0.0, own[name] / n - (with_all[name] / n) ** 2)))) for name, w in weights.items() if name != "any show"]
    return shows.sparkSession.createDataFrame(rows, "feature string, weight double, importance double")
