"""Post-launch reach forecast: decay multipliers, as-of forecast, backtest, errors.

A show's percent-actives curve grows after launch.  The growth from a start
day to a target day is summarised, per show type and category, by the
median ratio over shows that have been on offer long enough.  A young show
is forecast by multiplying its latest value by that median, using only
shows launched no later than it ("as of" its launch).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from viewpulse.functions.stats import student_t_quantile
from viewpulse.operators.reach import PCT_ACTIVES_DAILY_SQL
from viewpulse.operators.views import catalog_assets

TRAIN_MIN_DAY = 28


def title_type_label(catalog: DataFrame, originals_from_year: int = 2020) -> DataFrame:
    """Per show: dominant category and program type, and the forecast grouping label."""
    assets = catalog_assets(catalog)
    return assets.groupBy("show_key").agg(
        F.mode("content_category", True).alias("content_category"),
        F.mode("program_type", True).alias("program_type"),
        F.max((F.col("program_type") == F.lit("original")).cast("int")).alias("has_original"),
        F.year(F.min("air_date")).alias("first_year"),
    ).select(
        "show_key", "content_category", "program_type",
        F.when((F.col("has_original") == 1) & (F.col("first_year") >= originals_from_year),
               F.lit("originals_after_launch")).otherwise(F.col("program_type")).alias("originals_type"))


def _labelled(pct: DataFrame, labels: DataFrame) -> DataFrame:
    last = pct.groupBy("show_key").agg(F.max("day").alias("last_day"))
    return (pct.join(labels.select("show_key", "originals_type", "content_category"), "show_key")
            .join(last, "show_key"))


def day_pair_ratios(labelled: DataFrame) -> DataFrame:
    """Ratios to_day / from_day within each training show (both days 0..90)."""
    train = labelled.filter(F.col("last_day") >= TRAIN_MIN_DAY)
    a = train.filter(F.col("pct_actives").isNotNull() & (F.col("pct_actives") != 0)).select(
        "show_key", "originals_type", "content_category", "launch_date",
        F.col("day").alias("from_day"), F.col("pct_actives").alias("v_from"))
    b = train.filter(F.col("pct_actives").isNotNull()).select(
        "show_key", F.col("day").alias("to_day"), F.col("pct_actives").alias("v_to"))
    return a.join(b, "show_key").select(
        "show_key", "originals_type", "content_category", "launch_date", "from_day", "to_day",
        (F.col("v_to") / F.col("v_from")).alias("ratio"))


def decay_multipliers(pct: DataFrame, labels: DataFrame) -> DataFrame:
    """Median growth multiplier per show type, category, start day and target day."""
    ratios = day_pair_ratios(_labelled(pct, labels))
    return ratios.groupBy("originals_type", "content_category", "from_day", "to_day").agg(
        F.median("ratio").alias("multiplier"), F.count(F.lit(1)).cast("bigint").alias("shows"))


def decay_forecast(pct: DataFrame, labels: DataFrame, max_day: int = 90) -> DataFrame:
    """Forecast young shows (observed < 28 days) from their latest value, as of launch."""
    labelled = _labelled(pct, labels)
    scored = labelled.filter((F.col("last_day") < TRAIN_MIN_DAY) & (F.col("day") == F.col("last_day"))).select(
        "show_key", "originals_type", "content_category", "launch_date",
        F.col("day").alias("start_day"), F.col("pct_actives").alias("observed"))
    ratios = day_pair_ratios(labelled).select(
        "originals_type", "content_category", "from_day", "to_day", "ratio",
        F.col("launch_date").alias("train_launch"))
    mult = (scored.join(ratios, (scored.originals_type == ratios.originals_type)
                        & (scored.content_category == ratios.content_category)
                        & (scored.start_day == ratios.from_day)
                        & (ratios.train_launch <= scored.launch_date))
            .groupBy(scored.show_key, ratios.to_day).agg(F.median("ratio").alias("multiplier")))
    grid = scored.select("show_key", "start_day", "observed",
                         F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("to_day"))
    return (grid.join(mult, ["show_key", "to_day"], "left")
            .select("show_key", "start_day", F.col("to_day").cast("int").alias("to_day"), "observed",
                    F.when(F.col("start_day") > F.col("to_day"), F.lit(None).cast("double"))
                    .otherwise(F.col("observed") * F.col("multiplier")).alias("prediction")))


def _median_skipping(pool: Column, own: Column) -> Column:
    """Exact median of the sorted array ``pool`` with one copy of ``own`` left out.

    ``own`` may be null or absent from the pool, in which case nothing is
    left out.  Pure array arithmetic, so it stays inside generated code.
    """
    pos = F.when(own.isNull(), F.lit(0)).otherwise(F.array_position(pool, own))
    skip = F.when(pos > 0, pos - 1).otherwise(F.lit(2 ** 31 - 2))
    n = F.size(pool) - F.when(pos > 0, 1).otherwise(0)

    def kth(k: Column) -> Column:
        return F.element_at(pool, (F.when(k < skip, k).otherwise(k + 1) + 1).cast("int"))
    half = (n / 2).cast("int")
    return (F.when(n <= 0, F.lit(None).cast("double"))
            .when(n % 2 == 1, kth(half))
            .otherwise((kth(half - 1) + kth(half)) / 2.0))


def decay_backtest(pct: DataFrame, labels: DataFrame, max_start: int = 28, max_day: int = 90,
                   min_day28: float = 1.0) -> DataFrame:
    """Leave-one-show-out, as-of backtest of the decay forecast.

    Per (type, category, start day, target day) the shows are ordered by
    launch date; a growing window frame gathers the sorted ratios of every
    show launched on or before each show, and the test show's own ratio is
    skipped inside that sorted pool.  A window partition holds at most one
    row per show, so its size is bounded by the catalog, not by the data.
    """
    labelled = _labelled(pct, labels).filter(F.col("last_day") >= TRAIN_MIN_DAY)
    day28 = labelled.filter(F.col("day") == TRAIN_MIN_DAY).select(
        "show_key", (F.col("pct_actives") > F.lit(min_day28)).alias("is_test"))
    starts = labelled.filter(F.col("day") <= max_start).select(
        "show_key", "originals_type", "content_category", "launch_date",
        F.col("day").alias("start_day"), F.col("pct_actives").alias("v_start"))
    targets = labelled.select("show_key", F.col("day").alias("target_day"),
                              F.col("pct_actives").alias("v_target"))
    rows = (starts.join(targets, "show_key")
            .filter((F.col("target_day") >= F.col("start_day")) & (F.col("target_day") <= max_day))
            .join(day28, "show_key", "left")
            .withColumn("ratio", F.when(F.col("v_start") != 0, F.col("v_target") / F.col("v_start"))))
    asof = (Window.partitionBy("originals_type", "content_category", "start_day", "target_day")
            .orderBy("launch_date").rangeBetween(Window.unboundedPreceding, 0))
    pooled = rows.withColumn("pool", F.array_sort(F.collect_list("ratio").over(asof)))
    tested = pooled.filter(F.coalesce("is_test", F.lit(False))).withColumn(
        "multiplier", _median_skipping(F.col("pool"), F.col("ratio")))
    prediction = F.col("v_start") * F.col("multiplier")
    return tested.select(
        "show_key", F.col("start_day").cast("int").alias("start_day"),
        F.col("target_day").cast("int").alias("target_day"),
        prediction.alias("prediction"), F.col("v_target").alias("actual"),
        F.when(F.col("v_target") != 0, (prediction - F.col("v_target")) / F.col("v_target")).alias("pct_error"))


def forecast_errors(backtest: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean absolute and signed percent error by show type, start day and target day."""
    rows = (backtest.filter(F.col("prediction").isNotNull() & (F.col("actual") > 0))
            .join(labels.select("show_key", "originals_type"), "show_key"))
    err = (F.col("prediction") - F.col("actual")) / F.col("actual")
    return rows.groupBy("originals_type", "start_day", "target_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("shows"),
        F.avg(F.abs(err)).alias("mape"), F.avg(err).alias("mpe"))


@F.pandas_udf(DoubleType())
def t_quantile(p: pd.Series, dof: pd.Series) -> pd.Series:
    """Student-t quantile, computed once per distinct (p, dof) in the batch."""
    cache: dict = {}
    out = []
    for pv, dv in zip(p, dof):
        key = (float(pv), float(dv))
        if key not in cache:
            cache[key] = student_t_quantile(*key)
        out.append(cache[key])
    return pd.Series(out, dtype="float64")


def error_interval(backtest: DataFrame, confidences=(0.95, 0.99)) -> DataFrame:
    """Student-t interval of the backtest percent error and its coverage."""
    errs = backtest.filter(F.col("pct_error").isNotNull()).select("start_day", "target_day", "pct_error")
    stats = (errs.groupBy("start_day", "target_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("pct_error").alias("mean_error"),
        F.stddev_samp("pct_error").alias("sd"))
        .filter(F.col("n") >= 2)
        .select("start_day", "target_day", "n", "mean_error",
                (F.col("sd") / F.sqrt(F.col("n"))).alias("sem"),
                F.explode(F.array(*[F.lit(float(c)) for c in confidences])).alias("confidence")))
    bounds = (stats.withColumn("t", t_quantile((1.0 + F.col("confidence")) / 2.0,
                                               (F.col("n") - 1).cast("double")))
              .withColumn("lower", F.col("mean_error") - F.col("t") * F.col("sem"))
              .withColumn("upper", F.col("mean_error") + F.col("t") * F.col("sem")))
    cover = (errs.join(bounds.select("start_day", "target_day", "confidence", "lower", "upper"),
                       ["start_day", "target_day"])
             .groupBy("start_day", "target_day", "confidence").agg(F.avg(
                 F.col("pct_error").between(F.col("lower"), F.col("upper")).cast("double")).alias("coverage")))
    return bounds.join(cover, ["start_day", "target_day", "confidence"]).select(
        "start_day", "target_day", "confidence", "n", "mean_error", "sem", "lower", "upper", "coverage")


def day_ratio_profile(pct: DataFrame, labels: DataFrame, days=(1, 4, 7, 31, 90)) -> DataFrame:
    """Mean ratio of percent actives on listed days to day 28, by content category."""
    base = pct.filter((F.col("day") == 28) & (F.col("pct_actives") > 0)).select(
        "show_key", F.col("pct_actives").alias("v28"))
    other = pct.filter(F.col("day").isin(*days)).select("show_key", "day", "pct_actives")
    rows = (other.join(base, "show_key").join(labels.select("show_key", "content_category"), "show_key")
            .select("content_category", "day", (F.col("pct_actives") / F.col("v28")).alias("ratio"))
            .filter(F.col("ratio").isNotNull()))
    return rows.groupBy("content_category", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("shows"), F.avg("ratio").alias("mean_ratio"))


TITLE_TYPE_LABEL_SQL = """
WITH a AS (
  SELECT CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
              ELSE title_id END AS show_key, content_category, program_type, air_date
  FROM title_catalog WHERE asset_type <> 'promo'),
cc AS (SELECT show_key, content_category, ROW_NUMBER() OVER (PARTITION BY show_key ORDER BY COUNT(*) DESC, content_category) AS r
       FROM a GROUP BY show_key, content_category),
pt AS (SELECT show_key, program_type, ROW_NUMBER() OVER (PARTITION BY show_key ORDER BY COUNT(*) DESC, program_type) AS r
       FROM a GROUP BY show_key, program_type),
s AS (SELECT show_key, BOOL_OR(program_type = 'original') AS has_orig, year(MIN(air_date)) AS y FROM a GROUP BY show_key)
SELECT s.show_key, cc.content_category, pt.program_type,
       CASE WHEN s.has_orig AND s.y >= 2020 THEN 'originals_after_launch' ELSE pt.program_type END AS originals_type
FROM s JOIN cc ON cc.show_key = s.show_key AND cc.r = 1 JOIN pt ON pt.show_key = s.show_key AND pt.r = 1
"""

DECAY_MULTIPLIERS_SQL = """
WITH p AS ({pct}),
lab AS ({labels}),
lp AS (SELECT p.*, lab.originals_type, lab.content_category, MAX(p.day) OVER (PARTITION BY p.show_key) AS last_day
       FROM p JOIN lab USING (show_key))
SELECT a.originals_type, a.content_category, a.day AS from_day, b.day AS to_day,
       MEDIAN(b.pct_actives / a.pct_actives) AS multiplier, COUNT(*) AS shows
FROM lp a JOIN lp b ON a.show_key = b.show_key
WHERE a.last_day >= 28 AND a.pct_actives IS NOT NULL AND a.pct_actives <> 0 AND b.pct_actives IS NOT NULL
GROUP BY ALL
""".format(pct=PCT_ACTIVES_DAILY_SQL, labels=TITLE_TYPE_LABEL_SQL)

_LABELLED_PCT_SQL = """
p AS ({pct}),
lab AS ({labels}),
lp AS (SELECT p.*, lab.originals_type, lab.content_category, MAX(p.day) OVER (PARTITION BY p.show_key) AS last_day
       FROM p JOIN lab USING (show_key)),
ratios AS (
  SELECT a.show_key, a.originals_type, a.content_category, a.launch_date, a.day AS from_day, b.day AS to_day,
         b.pct_actives / a.pct_actives AS ratio
  FROM lp a JOIN lp b ON a.show_key = b.show_key
  WHERE a.last_day >= 28 AND a.pct_actives IS NOT NULL AND a.pct_actives <> 0 AND b.pct_actives IS NOT NULL)
""".format(pct=PCT_ACTIVES_DAILY_SQL, labels=TITLE_TYPE_LABEL_SQL)

DECAY_FORECAST_SQL = """
WITH {common},
scored AS (SELECT show_key, originals_type, content_category, launch_date, day AS start_day, pct_actives AS observed
           FROM lp WHERE last_day < 28 AND day = last_day),
grid AS (SELECT s.*, CAST(k.k AS INTEGER) AS to_day FROM scored s, range(0, 91) k(k))
SELECT g.show_key, g.start_day, g.to_day, g.observed,
       CASE WHEN g.start_day > g.to_day THEN NULL ELSE g.observed * MEDIAN(r.ratio) END AS prediction
FROM grid g LEFT JOIN ratios r
  ON r.originals_type = g.originals_type AND r.content_category = g.content_category
 AND r.from_day = g.start_day AND r.to_day = g.to_day AND r.launch_date <= g.launch_date
GROUP BY g.show_key, g.start_day, g.to_day, g.observed
""".format(common=_LABELLED_PCT_SQL)

DECAY_BACKTEST_SQL = """
WITH {common},
tests AS (SELECT show_key FROM lp WHERE last_day >= 28 AND day = 28 AND pct_actives > 1),
pairs AS (
  SELECT a.show_key, a.originals_type, a.content_category, a.launch_date, a.day AS start_day, b.day AS target_day,
         a.pct_actives AS v_start, b.pct_actives AS v_target
  FROM lp a JOIN lp b ON a.show_key = b.show_key
  WHERE a.show_key IN (SELECT show_key FROM tests) AND a.day <= 28 AND b.day >= a.day),
scored AS (
  SELECT t.show_key, t.start_day, t.target_day, t.v_start, t.v_target, MEDIAN(r.ratio) AS m
  FROM pairs t LEFT JOIN ratios r
    ON r.originals_type = t.originals_type AND r.content_category = t.content_category
   AND r.from_day = t.start_day AND r.to_day = t.target_day AND r.show_key <> t.show_key
   AND r.launch_date <= t.launch_date
  GROUP BY ALL)
SELECT show_key, start_day, target_day, v_start * m AS prediction, v_target AS actual,
       CASE WHEN v_target <> 0 THEN (v_start * m - v_target) / v_target END AS pct_error
FROM scored
""".format(common=_LABELLED_PCT_SQL)

FORECAST_ERRORS_SQL = """
WITH bt AS ({backtest}), lab AS ({labels})
SELECT lab.originals_type, bt.start_day, bt.target_day, COUNT(*) AS shows,
       AVG(ABS(bt.prediction - bt.actual) / bt.actual) AS mape, AVG((bt.prediction - bt.actual) / bt.actual) AS mpe
FROM bt JOIN lab USING (show_key)
WHERE bt.prediction IS NOT NULL AND bt.actual > 0
GROUP BY ALL
""".format(backtest=DECAY_BACKTEST_SQL, labels=TITLE_TYPE_LABEL_SQL)

DAY_RATIO_PROFILE_SQL = """
WITH p AS ({pct}), lab AS ({labels})
SELECT lab.content_category, p.day, COUNT(*) AS shows, AVG(p.pct_actives / b.pct_actives) AS mean_ratio
FROM p JOIN p b ON b.show_key = p.show_key AND b.day = 28 AND b.pct_actives > 0
JOIN lab ON lab.show_key = p.show_key
WHERE p.day IN (1, 4, 7, 31, 90) AND p.pct_actives IS NOT NULL
GROUP BY ALL
""".format(pct=PCT_ACTIVES_DAILY_SQL, labels=TITLE_TYPE_LABEL_SQL)


def kpi_curves(pct: DataFrame, forecast: DataFrame, labels: DataFrame) -> DataFrame:
    """One KPI curve per show and day from three sources, labelled by phase.

    actual: observed percent actives; post_launch: the decay forecast of a
    young show; pre_launch: the mean of what shows of the same type and
    category had reached by that day, as far as it was observed before the
    show's own launch.  ``is_latest`` marks, per show
    and day, the most informed value: actual, else post-launch, else
    pre-launch.  All groups are per show or per (type, category, day).
    """
    typed = pct.join(F.broadcast(labels.select("show_key", "originals_type", "content_category")), "show_key")
    # Observations by their date and questions by the launch date, on one time line: no show meets another in a join.
    kind = ["originals_type", "content_category", "day"]
    epoch = F.to_date(F.lit("1970-01-01"))
    seen = typed.select(*kind, F.datediff(F.date_add("launch_date", F.col("day")), epoch).alias("at"), "pct_actives",
                        F.lit(None).cast("string").alias("show_key"))
    last_day = typed.groupBy("originals_type", "content_category").agg(F.max("day").alias("last_day"))
    asked = (typed.select("show_key", "launch_date", "originals_type", "content_category").distinct()
             .join(last_day, ["originals_type", "content_category"])
             .withColumn("day", F.explode(F.sequence(F.lit(0), "last_day")))
             .select(*kind, F.datediff("launch_date", epoch).alias("at"), F.lit(None).cast("double").alias("pct_actives"), "show_key"))
    before = Window.partitionBy(*kind).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    pre = (seen.unionByName(asked).withColumn("value", F.avg("pct_actives").over(before)).filter(F.col("show_key").isNotNull())
           .select("show_key", F.col("day").cast("int").alias("day"), F.lit("pre_launch").alias("phase"), "value"))
    actual = pct.select("show_key", F.col("day").cast("int").alias("day"), F.lit("actual").alias("phase"),
                        F.col("pct_actives").alias("value"))
    post = forecast.filter(F.col("prediction").isNotNull()).select(
        "show_key", F.col("to_day").cast("int").alias("day"), F.lit("post_launch").alias("phase"),
        F.col("prediction").alias("value"))
    rows = actual.unionByName(post).unionByName(pre).filter(F.col("value").isNotNull())
    order = F.when(F.col("phase") == "actual", 0).when(F.col("phase") == "post_launch", 1).otherwise(2)
    w = Window.partitionBy("show_key", "day").orderBy(order)
    return rows.withColumn("is_latest", F.row_number().over(w) == 1)
