"""Which shows keep subscribers: the adjusted effect of viewing a show on voluntary cancellation.

Each show has its own linear regression over all periods, yet no period is
read once per show.  The sums behind a regression are taken once over all
periods as if nobody had viewed the show; the periods that did view it then
correct these sums.  The work grows with the viewing, not with shows x periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.churn import PERIOD_KEY, PROVIDERS, SKUS
from viewpulse.operators.views import catalog_assets

MAX_TENURE = 12
MIN_PERIODS = 30  # with no more treated or other periods than this there is no estimate
EFFECT_SCHEMA = ("show_key string, treated long, others long, churn_treated double, churn_others double, "
                 "effect double, std_error double")


def period_rows(features: DataFrame, periods: DataFrame, skus: DataFrame) -> DataFrame:
    """Per period: the fixed regressors with the outcome last, and the titles and hours viewed."""
    def is_one(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    lost = is_one((F.col("is_cancel") == 1) & (F.col("is_voluntary") == 1))
    fixed = [F.lit(1.0), *[is_one(F.least("tenure", F.lit(MAX_TENURE)) == n) for n in range(2, MAX_TENURE + 1)],
             *[is_one(F.col("provider") == p) for p in PROVIDERS[1:]], *[is_one(F.col("sku") == s) for s in SKUS[1:]],
             F.coalesce(F.col("sub_number").cast("double"), F.lit(1.0)), F.log1p("weeks_viewed"), lost]
    return (features.join(periods.select(*PERIOD_KEY, "provider", "sub_number"), PERIOD_KEY).join(skus, PERIOD_KEY, "left")
            .select(*PERIOD_KEY, F.array(*fixed).alias("fixed"), "titles_viewed", "hours_total"))


def period_shows(engagement: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles and hours of each show viewed in each period; promos are no views of a show."""
    shows = F.broadcast(catalog_assets(catalog).select("title_id", "show_key"))
    return (engagement.select(*PERIOD_KEY, "title_id", "hours").join(shows, "title_id")
            .groupBy(*PERIOD_KEY, "show_key", "title_id").agg(F.sum("hours").alias("hours"))
            .groupBy(*PERIOD_KEY, "show_key").agg(F.count(F.lit(1)).alias("show_titles"), F.sum("hours").alias("show_hours")))


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0.0
    for batch in batches:
        if len(batch):
            x = np.column_stack([np.stack(batch["fixed"].to_numpy()), batch["a"], batch["b"]])
            total = total + x.T @ x
    if np.ndim(total):
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def show_effects(rows: DataFrame, viewed: DataFrame) -> DataFrame:
    """Per show viewed in any period: periods, plain churn rates, adjusted effect and its standard error.

    ``rows`` comes from ``period_rows``, ``viewed`` from ``period_shows``.
    Titles and hours of the show itself don't count as other viewing.
    """
    rows = rows.withColumns({"a": F.log1p("titles_viewed"), "b": F.log1p("hours_total")})
    cells = rows.select("fixed", "a", "b").mapInPandas(_products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = {r["cell"]: r["value"] for r in cells.collect()}  # one number per pair of regressors
    if not found:
        return rows.sparkSession.createDataFrame([], EFFECT_SCHEMA)
    width = round(len(found) ** 0.5)
    base = np.array([found[i] for i in range(len(found))]).reshape(width, width)
    n_fixed, y = width - 2, width - 3

    new_a = F.log1p(F.greatest(F.col("titles_viewed") - F.col("show_titles"), F.lit(0)))
    new_b = F.log1p(F.greatest(F.col("hours_total") - F.col("show_hours"), F.lit(0.0)))
    pairs = viewed.join(rows, PERIOD_KEY).withColumns({"new_a": new_a, "new_b": new_b})
    a, b, new_a, new_b = (F.col(c) for c in ("a", "b", "new_a", "new_b"))
    fixed = [F.col("fixed")[i] for i in range(n_fixed)]
    sums = [*fixed, new_a, new_b, *[f * (new_a - a) for f in fixed], *[f * (new_b - b) for f in fixed],
            new_a * new_a - a * a, new_b * new_b - b * b, new_a * new_b - a * b]
    per_show = pairs.groupBy("show_key").agg(F.array(*[F.sum(s) for s in sums]).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(show, *_effect(base, np.asarray(s), n_fixed, y)) for show, s in zip(batch["show_key"], batch["sums"])],
                               columns=[c.split()[0] for c in EFFECT_SCHEMA.split(", ")])

    out = per_show.mapInPandas(solve, EFFECT_SCHEMA)
    return out.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c) if kind == "double" else F.col(c) for c, kind in out.dtypes])


def _effect(base: np.ndarray, sums: np.ndarray, n_fixed: int, y: int) -> tuple:
    width = n_fixed + 2
    with_show, by_a, by_b, rest = np.split(sums, [width, width + n_fixed, width + 2 * n_fixed])
    full = np.zeros((width + 1, width + 1))
    full[:width, :width] = base
    for at, change in ((n_fixed, by_a), (n_fixed + 1, by_b)):
        full[at, :n_fixed] += change
        full[:n_fixed, at] += change
    full[n_fixed, n_fixed] += rest[0]
    full[n_fixed + 1, n_fixed + 1] += rest[1]
    full[n_fixed, n_fixed + 1] += rest[2]
    full[n_fixed + 1, n_fixed] += rest[2]
    treated, n = with_show[0], base[0, 0]
    full[width, :width] = full[:width, width] = with_show
    full[width, width] = treated
    others, lost = n - treated, with_show[y]
    rates = (lost / treated, (base[0, y] - lost) / others if others else np.nan)
    if min(treated, others) <= MIN_PERIODS:
        return round(treated), round(others), *rates, np.nan, np.nan
    keep = [i for i in range(width + 1) if i != y and full[i, i] > 0]
    scale = np.sqrt(full[keep, keep])
    inverse = np.linalg.pinv(full[np.ix_(keep, keep)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) / np.outer(scale, scale)
    weights = inverse @ full[keep, y]
    spread = max(0.0, full[y, y] - weights @ full[keep, y]) / max(1.0, n - len(keep))
    return round(treated), round(others), *rates, float(np.clip(weights[-1], -1, 1)), float(np.sqrt(spread * max(0.0, inverse[-1, -1])))
