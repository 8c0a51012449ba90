"""Subscription periods, their viewing, and the churn reports built on them.

A paid period is one (sub_id, cycle_start) after collapsing the billing
extract's repeated and conflicting copies.  Viewing is attached to periods
by an equi-join on the account plus a date-range condition; views are
first reduced to one row per (account, asset, date), so the join input is
far smaller than the raw reports and a heavy account's many reports are
folded map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import qualified_play
from viewpulse.operators.ranks import interpolated_quantiles, ranked_histogram, value_histogram
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read

PERIOD_KEY = ["sub_id", "cycle_start"]
MICROS_PER_HOUR = 3.6e9
HOUR_BIN_EDGES = (0.0, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0)
SKUS = ("ad_monthly", "adfree_monthly", "adfree_annual", "ultimate_monthly")
PROVIDERS = ("web", "apple", "google", "roku", "amazon", "partner_telco")
FEATURES = ("weeks_viewed", "titles_viewed", "series_viewed", "movies_viewed", "live_titles",
            "hours_total", "tenure")


def collapse_extract(extract: DataFrame) -> DataFrame:
    """One row per (sub_id, cycle_start): greatest value of each field over the row's copies.

    Greatest values merge the same way whatever the order or repetition of
    the extracts they come from, which makes the collapsed state upsertable.
    Rows are dealt by subscription, as whatever orders its periods needs them so.
    """
    return extract.repartition("sub_id").groupBy(*PERIOD_KEY).agg(
        F.max("user_id").alias("user_id"),
        F.max(F.lower(F.trim("provider"))).alias("provider"),
        F.max("tenure").alias("tenure"),
        F.max("sub_number").alias("sub_number"),
        F.max("cycle_expire").alias("cycle_expire"),
        F.max("is_cancel").alias("is_cancel"),
        F.max("is_voluntary").alias("is_voluntary"),
        F.max((F.col("signup_offer") == F.lit("free_trial")).cast("int")).alias("free_trial"))


def clean_periods(collapsed: DataFrame, min_paid_days: int = 7) -> DataFrame:
    """Paid periods from collapsed rows: short and free-trial first periods dropped, previous expiry added."""
    short = F.col("cycle_expire").isNotNull() & (
        F.datediff("cycle_expire", "cycle_start") <= F.lit(min_paid_days))
    trial = (F.col("free_trial") == 1) & (F.col("tenure") == 1)
    kept = collapsed.filter(~(short | trial))
    by_sub = Window.partitionBy("sub_id").orderBy("cycle_start")
    return kept.select(
        "sub_id", "cycle_start", "user_id", "provider", F.col("tenure").cast("int").alias("tenure"),
        F.col("sub_number").cast("int").alias("sub_number"), "cycle_expire",
        F.col("is_cancel").cast("int").alias("is_cancel"), F.col("is_voluntary").cast("int").alias("is_voluntary"),
        F.lag("cycle_expire").over(by_sub).alias("prev_expire"))


def churn_list(cycles: DataFrame, min_paid_days: int = 7) -> DataFrame:
    """One clean row per paid period with cancel flags and the previous period's expiry."""
    return clean_periods(collapse_extract(cycles), min_paid_days)


def period_sku(cycles: DataFrame) -> DataFrame:
    """Product of each period: the greatest sku text among its copies."""
    return cycles.groupBy(*PERIOD_KEY).agg(F.max("sku").alias("sku"))


def account_views(heartbeats: DataFrame, catalog: DataFrame | None = None, min_seconds: int = 120) -> DataFrame:
    """Qualified viewing per (user_id, title_id, local_date): hours and plays, reports counted once.

    With ``catalog`` only catalog assets count (promos included).  Reports are
    shuffled once, by account: copies of a report are of the same account, and
    periods join on it too.
    """
    rows = heartbeats.filter(qualified_play(min_seconds))
    if catalog is not None:
        rows = rows.join(F.broadcast(catalog.select("title_id")), "title_id", "left_semi")
    keys = ["user_id", "title_id", "local_date"]
    once = rows.select(*keys, "heartbeat_id", "play_seconds").repartition("user_id").groupBy(*keys, "heartbeat_id").agg(
        F.max("play_seconds").alias("play_seconds"))
    return once.groupBy(*keys).agg(
        (F.sum("play_seconds") / 3600.0).alias("hours"), F.count(F.lit(1)).cast("bigint").alias("plays"))


def _in_period(views: DataFrame, periods: DataFrame) -> Column:
    return ((views.user_id == periods.user_id) & (views.local_date >= periods.cycle_start)
            & (periods.cycle_expire.isNull() | (views.local_date < periods.cycle_expire)))


def engagement_fact(periods: DataFrame, heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each period's qualified viewing by asset and date, with asset metadata.

    Periods grow with the accounts, so they are merged with the views at any size rather than broadcast.
    """
    views = account_views(heartbeats, catalog)
    carried = [c for c in ("region",) if c in periods.columns]
    p = periods.select("sub_id", "cycle_start", "user_id", "cycle_expire", *carried)
    joined = views.join(p.hint("merge"), _in_period(views, p)).select(
        "sub_id", "cycle_start", views.user_id, "title_id", "local_date", "hours", "plays", *carried)
    meta = catalog.select("title_id", "series_id", "content_category", "program_type", "asset_type")
    return joined.join(F.broadcast(meta), "title_id").select(
        "sub_id", "cycle_start", "user_id", "title_id", "local_date", "series_id", "content_category",
        "program_type", "asset_type", "hours", "plays", *carried)


def period_regions(cycles: DataFrame) -> DataFrame:
    """Region of each period (greatest value over the period's copies)."""
    return cycles.groupBy(*PERIOD_KEY).agg(F.max("region").alias("region"))


def period_features(periods: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per period: weeks, titles, series, movies, live events and hours by category.

    Distinct counts are taken in layers (period x asset, then period) rather
    than as several DISTINCT aggregates at once, which Spark would run by
    copying every row once per distinct column.  A week counts with its first
    view.  The account is part of all keys, so that viewing which is already
    dealt by account isn't shuffled again.  Hours are summed as whole
    microseconds: such sums are the same in any order, so periods with equal
    viewing tie exactly when they are ranked or binned.
    """
    cat, week = F.col("content_category"), F.trunc("local_date", "week")
    keys = ["user_id", *PERIOD_KEY]
    last_week = F.lag(week).over(Window.partitionBy(*keys).orderBy("local_date"))
    per_title = engagement.withColumn("new_week", (~week.eqNullSafe(last_week)).cast("int")).groupBy(*keys, "title_id").agg(
        F.max("series_id").alias("series_id"), F.max(cat).alias("cat"), F.max("asset_type").alias("asset_type"),
        F.sum("new_week").alias("new_weeks"), F.sum(F.round(F.col("hours") * MICROS_PER_HOUR).cast("bigint")).alias("micros"))
    by_period = per_title.groupBy(*keys).agg(
        F.sum("new_weeks").alias("weeks_viewed"),
        F.count(F.lit(1)).alias("titles_viewed"),
        F.count_distinct("series_id").alias("series_viewed"),
        F.sum((F.col("cat") == "movies").cast("int")).alias("movies_viewed"),
        F.sum((F.col("asset_type") == "event").cast("int")).alias("live_titles"),
        F.sum("micros").alias("hours_total"),
        *[F.sum(F.when(F.col("cat") == c, F.col("micros")).otherwise(0)).alias(f"hours_{c}")
          for c in ("series", "movies", "sports")]).drop("user_id")
    counts = ["weeks_viewed", "titles_viewed", "series_viewed", "movies_viewed", "live_titles"]
    hours = ["hours_total", "hours_series", "hours_movies", "hours_sports"]
    out = periods.select(*PERIOD_KEY, "tenure", "is_cancel", "is_voluntary").join(by_period, PERIOD_KEY, "left")
    return out.select(
        *PERIOD_KEY, "tenure",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[(F.coalesce(F.col(c), F.lit(0)) / MICROS_PER_HOUR).alias(c) for c in hours],
        "is_cancel", "is_voluntary")


def new_titles_viewed(engagement: DataFrame, catalog: DataFrame, library_days: int = 365) -> DataFrame:
    """Per period with any: titles viewed less than ``library_days`` after they first aired (no air date counts as new)."""
    aired = engagement.join(F.broadcast(catalog.select("title_id", "air_date")), "title_id")
    age = F.coalesce(F.datediff("local_date", "air_date"), F.lit(0))
    return aired.filter(age < library_days).groupBy("user_id", *PERIOD_KEY).agg(
        F.count_distinct("title_id").alias("new_titles")).drop("user_id")


def views_before_expiry(periods: DataFrame, heartbeats: DataFrame, days: int = 60) -> DataFrame:
    """Hours per period and asset in the ``days`` before expiry; one null row if none."""
    views = account_views(heartbeats)
    p = periods.filter(F.col("cycle_expire").isNotNull()).select(
        "sub_id", "cycle_start", "user_id", "cycle_expire", "is_cancel")
    cond = ((views.user_id == p.user_id) & (views.local_date >= F.date_sub(p.cycle_expire, days))
            & (views.local_date < p.cycle_expire))
    hours = (views.join(p, cond)
             .groupBy("sub_id", "cycle_start", p.user_id, "title_id", "is_cancel")
             .agg(F.sum("hours").alias("hours")))
    silent = p.join(hours.select(*PERIOD_KEY), PERIOD_KEY, "left_anti").select(
        "sub_id", "cycle_start", "user_id", F.lit(None).cast("string").alias("title_id"),
        F.lit(None).cast("double").alias("hours"), "is_cancel")
    return hours.select("sub_id", "cycle_start", "user_id", "title_id", "hours", "is_cancel").unionByName(silent)


def churn_rate_by_tenure(periods: DataFrame, max_tenure: int = 24) -> DataFrame:
    """Cancel rate and mix of periods by start month and tenure."""
    rows = periods.filter(F.col("tenure") <= max_tenure).withColumn("month", F.trunc("cycle_start", "month"))
    grid = rows.groupBy("month", "tenure").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("is_cancel").alias("cancels"),
        F.sum(((F.col("is_cancel") == 1) & (F.col("is_voluntary") == 1)).cast("int")).alias("voluntary"))
    month = Window.partitionBy("month")
    return grid.select(
        "month", F.col("tenure").cast("int").alias("tenure"), F.col("periods").cast("bigint").alias("periods"),
        F.col("cancels").cast("bigint").alias("cancels"), F.col("voluntary").cast("bigint").alias("voluntary"),
        (F.col("cancels") / F.col("periods")).alias("churn_rate"),
        (F.col("periods") / F.sum("periods").over(month)).alias("share"))


def _cancel_counts(rows: DataFrame) -> list:
    return [F.count(F.lit(1)).cast("bigint").alias("periods"),
            F.sum("is_cancel").cast("bigint").alias("cancels")]


def churn_bins(features: DataFrame, edges=HOUR_BIN_EDGES) -> DataFrame:
    """Churn and voluntary split of periods binned by hours viewed (lower < h <= upper)."""
    h = F.col("hours_total")
    lower = F.lit(float(edges[-1]))
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        lower = F.when(h <= F.lit(float(hi)), F.lit(float(lo))).otherwise(lower)
    uppers = {float(lo): float(hi) for lo, hi in zip(edges[:-1], edges[1:])}
    upper = F.lit(None).cast("double")
    for lo, hi in uppers.items():
        upper = F.when(F.col("bin_lower") == F.lit(lo), F.lit(hi)).otherwise(upper)
    vol = (F.col("is_cancel") == 1) & (F.col("is_voluntary") == 1)
    invol = (F.col("is_cancel") == 1) & (F.col("is_voluntary") == 0)
    return (features.withColumn("bin_lower", lower).groupBy("bin_lower").agg(
        *_cancel_counts(features),
        F.sum(vol.cast("int")).cast("bigint").alias("voluntary"),
        F.sum(invol.cast("int")).cast("bigint").alias("involuntary"))
        .select("bin_lower", upper.alias("bin_upper"), "periods", "cancels", "voluntary", "involuntary",
                (F.col("cancels") / F.col("periods")).alias("churn_rate")))


def rank_deciles(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add decile ``name`` = floor(10 (r - 1) / n) + 1 with r = 1 + rows with a smaller value."""
    ranked = ranked_histogram(value_histogram(df, value)).select(
        F.col("value").alias(value), (F.floor(10 * F.col("below") / F.col("n")) + 1).cast("int").alias(name))
    return df.join(ranked, value)


def decile_grid(features: DataFrame) -> DataFrame:
    """Periods and churn on a title-count decile by hours decile grid."""
    rows = features.filter(F.col("titles_viewed") > 0)
    rows = rank_deciles(rank_deciles(rows, "titles_viewed", "title_decile"), "hours_total", "hour_decile")
    return rows.groupBy("title_decile", "hour_decile").agg(*_cancel_counts(rows)).withColumn(
        "churn_rate", F.col("cancels") / F.col("periods"))


def weeks_vs_titles(features: DataFrame, cap: int = 30) -> DataFrame:
    """Mean weeks viewed and churn by titles viewed, capped at ``cap``."""
    rows = features.filter(F.col("titles_viewed") >= 1).withColumn(
        "titles_bin", F.least(F.col("titles_viewed"), F.lit(cap)).cast("int"))
    return rows.groupBy("titles_bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"), F.avg("weeks_viewed").alias("mean_weeks"),
        F.avg("is_cancel").alias("churn_rate"))


def treat_flag(features: DataFrame, skus: DataFrame) -> DataFrame:
    """Treated = titles viewed above the product mean; plain cancel-rate difference per product."""
    rows = features.join(skus, PERIOD_KEY)
    means = rows.groupBy("sku").agg(F.avg("titles_viewed").alias("mean_titles"))
    flagged = rows.join(F.broadcast(means), "sku").withColumn(
        "treated", (F.col("titles_viewed") > F.col("mean_titles")).cast("int"))
    out = flagged.groupBy("sku", "mean_titles").agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"),
        F.sum("treated").cast("bigint").alias("treated_n"),
        F.avg(F.when(F.col("treated") == 1, F.col("is_cancel"))).alias("treated_churn"),
        F.avg(F.when(F.col("treated") == 0, F.col("is_cancel"))).alias("control_churn"))
    return out.select("sku", "periods", "mean_titles", "treated_n", "treated_churn", "control_churn",
                      (F.col("treated_churn") - F.col("control_churn")).alias("diff"))


def quantile_bins(features: DataFrame, bins: int = 99, value: str = "hours_total") -> DataFrame:
    """Churn per quantile bin of ``value`` with edges at i/bins, duplicate edges merged."""
    spark = features.sparkSession
    hist = value_histogram(features, value, {"cancels": F.col("is_cancel")})
    ranked = ranked_histogram(hist)
    probs = spark.range(bins + 1).select(F.col("id").cast("int").alias("i"), (F.col("id") / bins).alias("p"))
    # At most bins + 1 distinct edges: a constant sorted array.  A value v falls in bin j
    # (edges e[j-1] < v <= e[j], the first bin closed at e[0]) where j = edges below v.
    edges = sorted(r.q for r in interpolated_quantiles(ranked, probs).select("q").distinct().collect())
    if len(edges) < 2:
        return spark.createDataFrame([], "lower double, upper double, mid double, periods bigint, cancels bigint, "
                                         "churn_rate double")
    arr = F.array(*[F.lit(float(e)) for e in edges])
    v = F.col("value")
    below = F.size(F.filter(arr, lambda e: e < v))
    j = (F.when(v == F.lit(float(edges[0])), F.lit(1))
         .when((v > F.lit(float(edges[0]))) & (v <= F.lit(float(edges[-1]))), below))
    joined = (hist.withColumn("j", j).filter(F.col("j").isNotNull())
              .withColumn("lower", F.element_at(arr, F.col("j")))
              .withColumn("upper", F.element_at(arr, F.col("j") + 1)))
    return joined.groupBy("lower", "upper").agg(
        F.sum("cnt").cast("bigint").alias("periods"), F.sum("cancels").cast("bigint").alias("cancels")
    ).select("lower", "upper", ((F.col("lower") + F.col("upper")) / 2).alias("mid"), "periods", "cancels",
             (F.col("cancels") / F.col("periods")).alias("churn_rate"))


def corr_features(features: DataFrame, skus: DataFrame, names=FEATURES) -> DataFrame:
    """Pearson correlation of each feature with cancellation, overall and per product."""
    rows = features.join(skus, PERIOD_KEY)
    scoped = rows.select(F.explode(F.array(F.lit("ALL"), F.col("sku"))).alias("scope"), "is_cancel",
                         *[F.col(c).cast("double").alias(c) for c in names])
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in names:
        aggs += [F.corr(c, "is_cancel").alias(f"r_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    aggs.append(F.stddev_pop("is_cancel").alias("s_cancel"))
    wide = scoped.groupBy("scope").agg(*aggs)
    long = wide.select("scope", "n", "s_cancel", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"r_{c}").alias("r"), F.col(f"s_{c}").alias("s"))
        for c in names])).alias("f"))
    ok = (F.col("n") >= 2) & (F.col("f.s") > 0) & (F.col("s_cancel") > 0)
    return long.select("scope", F.col("f.feature").alias("feature"), F.col("n").cast("bigint").alias("n"),
                       F.when(ok, F.col("f.r")).alias("corr"))


def model_feature_matrix(features: DataFrame, skus: DataFrame, periods: DataFrame) -> DataFrame:
    """One-hot product and provider columns and min-max scaled counts per period.

    The unscaled rows are stored, so that taking their bounds doesn't read all viewing a second time.
    """
    scaled = ("weeks_viewed", "titles_viewed", "hours_total", "tenure")
    rows = write_then_read(
        features.join(skus, PERIOD_KEY).join(periods.select(*PERIOD_KEY, "provider"), PERIOD_KEY)
        .select(*PERIOD_KEY, "sku", "provider", *scaled, "is_cancel"), f"{run_folder(features.sparkSession, 'feature-matrix')}/rows")
    # Column minima and maxima: one small aggregate, used as constants.
    bounds = rows.agg(*[F.min(c).alias(f"lo_{c}") for c in scaled],
                      *[F.max(c).alias(f"hi_{c}") for c in scaled]).first()

    def minmax(c):
        lo, hi = F.lit(bounds[f"lo_{c}"]), F.lit(bounds[f"hi_{c}"])
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)).cast("double").alias(f"{c}_s")
    return rows.select(
        *PERIOD_KEY,
        *[(F.col("sku") == F.lit(v)).cast("int").alias(f"sku_{v}") for v in SKUS],
        *[F.coalesce((F.col("provider") == F.lit(v)).cast("int"), F.lit(0)).alias(f"prov_{v}") for v in PROVIDERS],
        *[minmax(c) for c in scaled], "is_cancel")


def sample_balanced(periods: DataFrame, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Repeatable balanced sample: up to ``n`` voluntary-cancel and ``n`` other periods.

    Each period gets a uniform key from a seeded hash of its id; a class
    keeps its ``n`` smallest keys.  Candidates are first cut with a
    threshold that keeps slightly more than ``n`` rows per class (checked,
    and widened if short), so the ranking window only ever sees about ``n``
    rows per class rather than the whole class.
    """
    cls = F.when((F.col("is_cancel") == 1) & (F.col("is_voluntary") == 1), F.lit("voluntary_cancel")) \
        .otherwise(F.lit("other"))
    keyed = periods.select(*PERIOD_KEY, cls.alias("sample_class"),
                           (F.abs(F.xxhash64(F.lit(seed), "sub_id", "cycle_start")) / F.lit(float(2 ** 63)))
                           .alias("u"))
    sizes = {r["sample_class"]: r["cnt"] for r in keyed.groupBy("sample_class").agg(
        F.count(F.lit(1)).alias("cnt")).collect()}
    slack = 1.0
    while True:
        fractions = {c: min(1.0, slack * (n + 10 * n ** 0.5 + 100) / size) for c, size in sizes.items()}
        frac = F.lit(0.0)
        for c, f in fractions.items():
            frac = F.when(F.col("sample_class") == F.lit(c), F.lit(f)).otherwise(frac)
        candidates = keyed.filter(F.col("u") <= frac)
        got = {r["sample_class"]: r["cnt"] for r in candidates.groupBy("sample_class").agg(
            F.count(F.lit(1)).alias("cnt")).collect()}
        if all(got.get(c, 0) >= min(n, size) for c, size in sizes.items()):
            break
        slack *= 2
    order = Window.partitionBy("sample_class").orderBy("u", "sub_id", "cycle_start")
    return (candidates.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= n)
            .select(*PERIOD_KEY, "sample_class"))


CHURN_LIST_SQL = """
WITH c AS (
  SELECT sub_id, cycle_start, MAX(user_id) AS user_id, MAX(lower(trim(provider))) AS provider, MAX(tenure) AS tenure,
         MAX(sub_number) AS sub_number, MAX(cycle_expire) AS cycle_expire, MAX(is_cancel) AS is_cancel,
         MAX(is_voluntary) AS is_voluntary, BOOL_OR(signup_offer = 'free_trial') AS ft
  FROM subscription_cycles GROUP BY sub_id, cycle_start),
k AS (SELECT * FROM c WHERE NOT ((cycle_expire IS NOT NULL AND cycle_expire - cycle_start <= 7) OR (ft AND tenure = 1)))
SELECT sub_id, cycle_start, user_id, provider, tenure, sub_number, cycle_expire, is_cancel, is_voluntary,
       (SELECT k2.cycle_expire FROM k k2 WHERE k2.sub_id = k.sub_id AND k2.cycle_start < k.cycle_start
        ORDER BY k2.cycle_start DESC LIMIT 1) AS prev_expire
FROM k
"""

_PERIOD_VIEWS_SQL = """
periods AS ({periods}),
hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
v AS (SELECT * FROM hb WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120 AND title_id IS NOT NULL),
e AS (
  SELECT p.sub_id, p.cycle_start, p.user_id, v.title_id, v.local_date, c.series_id, c.content_category,
         c.program_type, c.asset_type, SUM(v.play_seconds) / 3600.0 AS hours, COUNT(*) AS plays
  FROM periods p JOIN v ON v.user_id = p.user_id AND v.local_date >= p.cycle_start
   AND (p.cycle_expire IS NULL OR v.local_date < p.cycle_expire)
  JOIN title_catalog c ON c.title_id = v.title_id
  GROUP BY ALL)
""".format(periods=CHURN_LIST_SQL)

ENGAGEMENT_FACT_SQL = """
WITH {views}
SELECT sub_id, cycle_start, user_id, title_id, local_date, series_id, content_category, program_type, hours, plays FROM e
""".format(views=_PERIOD_VIEWS_SQL)

USER_CYCLE_FEATURES_SQL = """
WITH {views}
SELECT p.sub_id, p.cycle_start, p.tenure,
       COUNT(DISTINCT isoyear(e.local_date) * 100 + week(e.local_date)) AS weeks_viewed,
       COUNT(DISTINCT e.title_id) AS titles_viewed, COUNT(DISTINCT e.series_id) AS series_viewed,
       COUNT(DISTINCT CASE WHEN e.content_category = 'movies' THEN e.title_id END) AS movies_viewed,
       COUNT(DISTINCT CASE WHEN e.asset_type = 'event' THEN e.title_id END) AS live_titles,
       COALESCE(SUM(e.hours), 0) AS hours_total,
       COALESCE(SUM(CASE WHEN e.content_category = 'series' THEN e.hours END), 0) AS hours_series,
       COALESCE(SUM(CASE WHEN e.content_category = 'movies' THEN e.hours END), 0) AS hours_movies,
       COALESCE(SUM(CASE WHEN e.content_category = 'sports' THEN e.hours END), 0) AS hours_sports,
       p.is_cancel, p.is_voluntary
FROM periods p LEFT JOIN e ON e.sub_id = p.sub_id AND e.cycle_start = p.cycle_start
GROUP BY p.sub_id, p.cycle_start, p.tenure, p.is_cancel, p.is_voluntary
""".format(views=_PERIOD_VIEWS_SQL)

STREAM_60D_SQL = """
WITH periods AS ({periods}),
hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
v AS (SELECT * FROM hb WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120 AND title_id IS NOT NULL),
m AS (
  SELECT p.sub_id, p.cycle_start, p.user_id, v.title_id, SUM(v.play_seconds) / 3600.0 AS hours, p.is_cancel
  FROM periods p JOIN v ON v.user_id = p.user_id AND v.local_date >= p.cycle_expire - 60 AND v.local_date < p.cycle_expire
  WHERE p.cycle_expire IS NOT NULL GROUP BY ALL)
SELECT * FROM m
UNION ALL
SELECT p.sub_id, p.cycle_start, p.user_id, NULL, NULL, p.is_cancel FROM periods p
WHERE p.cycle_expire IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.sub_id = p.sub_id AND m.cycle_start = p.cycle_start)
""".format(periods=CHURN_LIST_SQL)

CHURN_RATE_BY_TENURE_SQL = """
WITH p AS ({periods}),
g AS (SELECT date_trunc('month', cycle_start) AS month, tenure, COUNT(*) AS periods, SUM(is_cancel) AS cancels,
             COUNT(*) FILTER (WHERE is_cancel = 1 AND is_voluntary = 1) AS voluntary
      FROM p WHERE tenure <= 24 GROUP BY ALL)
SELECT month, tenure, periods, cancels, voluntary, cancels / periods AS churn_rate,
       periods / (SELECT COUNT(*) FROM p p2 WHERE p2.tenure <= 24 AND date_trunc('month', p2.cycle_start) = g.month) AS share
FROM g
""".format(periods=CHURN_LIST_SQL)

CHURN_BINS_SQL = """
WITH f AS ({features}),
b AS (SELECT *, CASE WHEN hours_total <= 1 THEN 0 WHEN hours_total <= 2 THEN 1 WHEN hours_total <= 5 THEN 2
                     WHEN hours_total <= 10 THEN 5 WHEN hours_total <= 20 THEN 10 WHEN hours_total <= 50 THEN 20
                     WHEN hours_total <= 100 THEN 50 ELSE 100 END AS bin_lower FROM f)
SELECT CAST(bin_lower AS DOUBLE) AS bin_lower,
       CASE bin_lower WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 5 WHEN 5 THEN 10 WHEN 10 THEN 20 WHEN 20 THEN 50
                      WHEN 50 THEN 100 END AS bin_upper,
       COUNT(*) AS periods, SUM(is_cancel) AS cancels,
       COUNT(*) FILTER (WHERE is_cancel = 1 AND is_voluntary = 1) AS voluntary,
       COUNT(*) FILTER (WHERE is_cancel = 1 AND is_voluntary = 0) AS involuntary,
       SUM(is_cancel) / COUNT(*) AS churn_rate
FROM b GROUP BY bin_lower
""".format(features=USER_CYCLE_FEATURES_SQL)

DECILE_GRID_SQL = """
WITH f AS (SELECT * FROM ({features}) WHERE titles_viewed > 0),
r AS (SELECT *, RANK() OVER (ORDER BY titles_viewed) AS rt, RANK() OVER (ORDER BY hours_total) AS rh,
             COUNT(*) OVER () AS n FROM f)
SELECT CAST(floor(10 * (rt - 1) / n) + 1 AS INTEGER) AS title_decile,
       CAST(floor(10 * (rh - 1) / n) + 1 AS INTEGER) AS hour_decile,
       COUNT(*) AS periods, SUM(is_cancel) AS cancels, SUM(is_cancel) / COUNT(*) AS churn_rate
FROM r GROUP BY ALL
""".format(features=USER_CYCLE_FEATURES_SQL)

WEEKS_VS_TITLES_SQL = """
SELECT LEAST(titles_viewed, 30) AS titles_bin, COUNT(*) AS periods, AVG(weeks_viewed) AS mean_weeks,
       AVG(is_cancel) AS churn_rate
FROM ({features}) WHERE titles_viewed >= 1 GROUP BY ALL
""".format(features=USER_CYCLE_FEATURES_SQL)

_SKU_SQL = "SELECT sub_id, cycle_start, MAX(sku) AS sku FROM subscription_cycles GROUP BY ALL"

TREAT_FLAG_SQL = """
WITH f AS (SELECT f.*, s.sku FROM ({features}) f JOIN ({skus}) s USING (sub_id, cycle_start)),
m AS (SELECT sku, AVG(titles_viewed) AS mean_titles FROM f GROUP BY sku)
SELECT f.sku, COUNT(*) AS periods, m.mean_titles,
       COUNT(*) FILTER (WHERE f.titles_viewed > m.mean_titles) AS treated_n,
       AVG(f.is_cancel) FILTER (WHERE f.titles_viewed > m.mean_titles) AS treated_churn,
       AVG(f.is_cancel) FILTER (WHERE NOT f.titles_viewed > m.mean_titles) AS control_churn,
       AVG(f.is_cancel) FILTER (WHERE f.titles_viewed > m.mean_titles)
         - AVG(f.is_cancel) FILTER (WHERE NOT f.titles_viewed > m.mean_titles) AS diff
FROM f JOIN m USING (sku) GROUP BY f.sku, m.mean_titles
""".format(features=USER_CYCLE_FEATURES_SQL, skus=_SKU_SQL)

QUANTILE_BINS_SQL = """
WITH f AS ({features}),
q AS (SELECT UNNEST(quantile_cont(hours_total, [{probs}])) AS e FROM f),
d AS (SELECT DISTINCT e FROM q),
s AS (SELECT e AS lower, LEAD(e) OVER (ORDER BY e) AS upper, ROW_NUMBER() OVER (ORDER BY e) AS k FROM d)
SELECT s.lower, s.upper, (s.lower + s.upper) / 2 AS mid, COUNT(*) AS periods, SUM(f.is_cancel) AS cancels,
       SUM(f.is_cancel) / COUNT(*) AS churn_rate
FROM s JOIN f ON (f.hours_total > s.lower OR (s.k = 1 AND f.hours_total = s.lower)) AND f.hours_total <= s.upper
WHERE s.upper IS NOT NULL
GROUP BY s.lower, s.upper
""".format(features=USER_CYCLE_FEATURES_SQL, probs=", ".join(f"{i}/99" for i in range(100)))

CORR_FEATURES_SQL = """
WITH f AS (SELECT f.*, s.sku FROM ({features}) f JOIN ({skus}) s USING (sub_id, cycle_start)),
scoped AS (SELECT 'ALL' AS scope, * FROM f UNION ALL SELECT sku AS scope, * FROM f),
long AS (
  SELECT scope, is_cancel, k.feature,
         CAST(CASE k.feature WHEN 'weeks_viewed' THEN weeks_viewed WHEN 'titles_viewed' THEN titles_viewed
              WHEN 'series_viewed' THEN series_viewed WHEN 'movies_viewed' THEN movies_viewed
              WHEN 'live_titles' THEN live_titles WHEN 'hours_total' THEN hours_total ELSE tenure END AS DOUBLE) AS x
  FROM scoped, (VALUES ('weeks_viewed'), ('titles_viewed'), ('series_viewed'), ('movies_viewed'), ('live_titles'),
                       ('hours_total'), ('tenure')) k(feature))
SELECT scope, feature, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(is_cancel) > 0 THEN corr(x, is_cancel) END AS corr
FROM long GROUP BY scope, feature
""".format(features=USER_CYCLE_FEATURES_SQL, skus=_SKU_SQL)

MODEL_FEATURE_MATRIX_SQL = """
WITH f AS (SELECT f.*, s.sku, p.provider FROM ({features}) f JOIN ({skus}) s USING (sub_id, cycle_start)
           JOIN ({periods}) p USING (sub_id, cycle_start)),
b AS (SELECT MIN(weeks_viewed) a1, MAX(weeks_viewed) b1, MIN(titles_viewed) a2, MAX(titles_viewed) b2,
             MIN(hours_total) a3, MAX(hours_total) b3, MIN(tenure) a4, MAX(tenure) b4 FROM f)
SELECT sub_id, cycle_start,
  CAST(sku = 'ad_monthly' AS INT) AS sku_ad_monthly, CAST(sku = 'adfree_monthly' AS INT) AS sku_adfree_monthly,
  CAST(sku = 'adfree_annual' AS INT) AS sku_adfree_annual, CAST(sku = 'ultimate_monthly' AS INT) AS sku_ultimate_monthly,
  CAST(COALESCE(provider = 'web', FALSE) AS INT) AS prov_web, CAST(COALESCE(provider = 'apple', FALSE) AS INT) AS prov_apple,
  CAST(COALESCE(provider = 'google', FALSE) AS INT) AS prov_google, CAST(COALESCE(provider = 'roku', FALSE) AS INT) AS prov_roku,
  CAST(COALESCE(provider = 'amazon', FALSE) AS INT) AS prov_amazon,
  CAST(COALESCE(provider = 'partner_telco', FALSE) AS INT) AS prov_partner_telco,
  CASE WHEN b1 = a1 THEN 0 ELSE (weeks_viewed - a1) / (b1 - a1) END AS weeks_viewed_s,
  CASE WHEN b2 = a2 THEN 0 ELSE (titles_viewed - a2) / (b2 - a2) END AS titles_viewed_s,
  CASE WHEN b3 = a3 THEN 0 ELSE (hours_total - a3) / (b3 - a3) END AS hours_total_s,
  CASE WHEN b4 = a4 THEN 0 ELSE (tenure - a4) / (b4 - a4) END AS tenure_s,
  is_cancel
FROM f, b
""".format(features=USER_CYCLE_FEATURES_SQL, skus=_SKU_SQL, periods=CHURN_LIST_SQL)
