"""Show-level facts: season metadata, value tiers, content age, live rule, neighbours, costs.

Every table here is keyed by a show (series season or film); the catalog,
offer windows and tiers are fixed-size inputs, so these jobs broadcast them
freely.  Only the view-level labels touch the play reports, and those join
to the small tables by broadcast, without shuffling the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import MEDAL_RANKS, medal_rank, norm_code, show_key
from viewpulse.operators.forecast import TITLE_TYPE_LABEL_SQL
from viewpulse.operators.reach import LAUNCH_SQL, PCT_ACTIVES_DAILY_SQL
from viewpulse.operators.views import catalog_assets, unique_reports

DEFAULT_MEDAL = "Bronze"
LIBRARY_AGE_DAYS = 365
LIVE_LEAD_MINUTES = 120
RECENCY_TAIL_DAYS = 30


def _rank_to_medal(rank_col):
    expr = F.lit(None).cast("string")
    for name, rank in MEDAL_RANKS.items():
        expr = F.when(rank_col == F.lit(rank), F.lit(name)).otherwise(expr)
    return expr


def show_tiers(catalog: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tier rows matched to shows: (show_key, medal, predicted_medal), best tier on repeats.

    An asset matches a tier row when tiers.title_id is its series_id (or its
    own title_id for films) and coalesce(season_number, 0) agrees.
    """
    assets = catalog_assets(catalog).select(
        "show_key", F.coalesce("series_id", "title_id").alias("tier_id"),
        F.coalesce("season_number", F.lit(0)).alias("tier_season")).distinct()
    t = tiers.select(F.col("title_id").alias("tier_id"),
                     F.coalesce("season_number", F.lit(0)).alias("tier_season"), "medal", "predicted_medal")
    matched = assets.join(F.broadcast(t), ["tier_id", "tier_season"])
    return matched.groupBy("show_key").agg(
        _rank_to_medal(F.max(medal_rank("medal"))).alias("medal"),
        _rank_to_medal(F.max(medal_rank("predicted_medal"))).alias("predicted_medal"))


def season_metadata(catalog: DataFrame, windows: DataFrame, tiers: DataFrame) -> DataFrame:
    """One row per show: name, dominant genre, episodes, runtime, first offer, value tier."""
    assets = catalog_assets(catalog)
    first = windows.groupBy("title_id").agg(F.min("start_utc").alias("first_start"))
    shows = (assets.join(F.broadcast(first), "title_id", "left").groupBy("show_key").agg(
        F.min("title_name").alias("title_name"),
        F.mode(F.lower(F.trim("primary_genre")), True).alias("genre"),
        F.count(F.lit(1)).cast("bigint").alias("episodes"),
        (F.coalesce(F.sum("run_time_sec"), F.lit(0.0)) / 3600.0).alias("run_time_hours"),
        F.min("first_start").alias("first_offered_ts")))
    medal = F.coalesce(F.col("medal"), F.lit(DEFAULT_MEDAL))
    return shows.join(show_tiers(catalog, tiers).select("show_key", "medal"), "show_key", "left").select(
        "show_key", "title_name", "genre", "episodes", "run_time_hours", "first_offered_ts",
        medal.alias("medal"), medal_rank(medal).cast("int").alias("medal_rank"))


def season_release_years(catalog: DataFrame) -> DataFrame:
    """Each asset with the median release year of its season; the year of the air date stands in for a missing one."""
    year = F.coalesce("release_year", F.year("air_date"))
    return catalog.filter(F.col("asset_type") != "promo").select("title_id", show_key().alias("show_key"), year.alias("own_year")).withColumn(
        "season_year", F.floor(F.median("own_year").over(Window.partitionBy("show_key"))).cast("int"))


def duplicate_keys(windows: DataFrame, tiers: DataFrame) -> DataFrame:
    """Keys that must be unique but repeat; an empty result means the data passes."""
    w = windows.select(F.lit("offering_windows").alias("check_name"), F.concat_ws(
        "|", "title_id", "territory", "brand", "channel", F.col("start_utc").cast("string")).alias("key_text"))
    t = tiers.select(F.lit("title_tiers").alias("check_name"), F.concat_ws(
        "|", "title_id", F.coalesce("season_number", F.lit(0)).cast("string")).alias("key_text"))
    return (w.unionByName(t).groupBy("check_name", "key_text").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .filter(F.col("rows") > 1))


def require_unique(report: DataFrame) -> None:
    """Stop the run when the duplicate-key report has rows."""
    bad = report.limit(20).collect()
    if bad:
        listed = ", ".join(f"{r.check_name}:{r.key_text} x{r.rows}" for r in bad)
        raise ValueError(f"duplicate keys found: {listed}")


def qualified_catalog_views(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Qualified reports (once per id) of catalog assets, promos included, with asset attributes."""
    views = unique_reports(heartbeats.filter(
        (norm_code("video_type", upper=False) == F.lit("main")) & (F.col("play_seconds") >= 120)))
    meta = catalog.select("title_id", "air_date", "content_category")
    return views.join(F.broadcast(meta), "title_id")


def content_age_labels(heartbeats: DataFrame, catalog: DataFrame, library_days: int = LIBRARY_AGE_DAYS,
                       keep_attributes: bool = False) -> DataFrame:
    """Label each qualified view 'new' or 'library' by the asset's age on the view date."""
    views = qualified_catalog_views(heartbeats, catalog)
    age = F.datediff("local_date", "air_date")
    out = views.withColumn("age_days", age.cast("int")).withColumn(
        "content_age", F.when(F.col("age_days") >= library_days, F.lit("library")).otherwise(F.lit("new")))
    cols = ["heartbeat_id", "user_id", "title_id", "local_date", "age_days", "content_age"]
    if keep_attributes:
        cols += ["play_seconds", "content_category"]
    return out.select(*cols)


def live_rule_views(heartbeats: DataFrame, schedule: DataFrame, windows: DataFrame,
                    catalog: DataFrame) -> DataFrame:
    """Qualified views under the live rule.

    Live plays count from the pre-show (less a two-hour lead) to the end of
    the post-show; other plays count once the title was first offered.
    """
    views = unique_reports(heartbeats.filter(
        (norm_code("video_type", upper=False) == F.lit("main")) & (F.col("play_seconds") >= 120)
        & F.col("title_id").isNotNull()))
    first = windows.groupBy("title_id").agg(F.min("start_utc").alias("first_start"))
    runtime = catalog.select("title_id", F.coalesce("run_time_sec", F.lit(0.0)).alias("run_sec"))
    rows = (views.join(F.broadcast(schedule.select("title_id", "kick_off_ts", "pre_min", "post_min")),
                       "title_id", "left")
            .join(F.broadcast(first), "title_id", "left")
            .join(F.broadcast(runtime), "title_id", "left")
            .withColumn("is_live", norm_code("stream_type") == F.lit("LIVE")))
    ts = F.unix_micros("request_ts")
    minute = F.lit(60 * 1000000).cast("bigint")
    opens = F.unix_micros("kick_off_ts") - (F.col("pre_min").cast("bigint") + LIVE_LEAD_MINUTES) * minute
    closes = (F.unix_micros("kick_off_ts") + (F.coalesce("run_sec", F.lit(0.0)) * 1000000).cast("bigint")
              + F.col("post_min").cast("bigint") * minute)
    live_ok = F.col("kick_off_ts").isNull() | ((ts >= opens) & (ts < closes))
    vod_ok = F.col("first_start").isNull() | (F.col("request_ts") >= F.col("first_start"))
    return rows.filter(F.when(F.col("is_live"), live_ok).otherwise(vod_ok)).select(
        "heartbeat_id", "user_id", "title_id", "request_ts", "is_live", "play_seconds")


def recency_windows(catalog: DataFrame, windows: DataFrame, geo: DataFrame,
                    tail_days: int = RECENCY_TAIL_DAYS) -> DataFrame:
    """Per series season and country, the spans in which its viewing counts as new.

    A season's own span runs from its first offer in the country's territory
    to the last first offer of any of its episodes there plus ``tail_days``.
    While a newer season of the same series is in its own span, viewing of
    every older season also counts as new, so each season lists its own span
    and those of all newer seasons (``source_season`` names the season whose
    span it is).
    """
    eps = (catalog.filter(F.col("series_id").isNotNull() & (F.col("asset_type") != F.lit("promo")))
           .select("title_id", "series_id", F.coalesce("season_number", F.lit(1)).alias("season_number")))
    first = windows.groupBy("title_id", "territory").agg(F.min("start_utc").alias("first_start"))
    seasons = (eps.join(F.broadcast(first), "title_id")
               .groupBy("series_id", "season_number", "territory").agg(
                   F.to_date(F.min("first_start")).alias("span_start"),
                   F.date_add(F.to_date(F.max("first_start")), tail_days).alias("span_end")))
    newer = seasons.select("series_id", "territory", F.col("season_number").alias("source_season"),
                           F.col("span_start").alias("src_start"), F.col("span_end").alias("src_end"))
    spans = seasons.join(newer, ["series_id", "territory"]).filter(
        F.col("source_season") >= F.col("season_number"))
    countries = geo.select(F.col("country_iso_code").alias("country"), "territory")
    return spans.join(F.broadcast(countries), "territory").select(
        "series_id", F.col("season_number").cast("int").alias("season_number"), "country", "territory",
        F.col("source_season").cast("int").alias("source_season"),
        F.col("src_start").alias("recency_start"), F.col("src_end").alias("recency_end"))


def neighbour_counts(shows: DataFrame, horizon_days: int = 31) -> DataFrame:
    """Per show, other shows launched in [launch, launch + horizon], overall and sharing attributes.

    ``shows`` has show_key, launch_date, content_category, genre, medal and
    is_original.  Instead of pairing shows, each show looks up per-date
    launch counts for the ``horizon_days + 1`` dates of its horizon, so the
    work is linear in the number of shows whatever the launch density.
    """
    per_date = shows.groupBy("launch_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("is_original").cast("int")).alias("orig"))
    by = {c: shows.groupBy("launch_date", c).agg(F.count(F.lit(1)).alias(f"n_{c}"))
          for c in ("content_category", "genre", "medal")}
    horizon = shows.select("show_key", "content_category", "genre", "medal", "is_original",
                           F.col("launch_date").alias("own_launch"),
                           F.explode(F.sequence("launch_date", F.date_add("launch_date", horizon_days)))
                           .alias("launch_date"))
    looked = horizon.join(per_date, "launch_date", "left")
    for c, counts in by.items():
        looked = looked.join(counts, ["launch_date", c], "left")
    summed = looked.groupBy("show_key", "own_launch", "content_category", "genre", "medal", "is_original").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("n"), F.sum(F.coalesce("orig", F.lit(0))).alias("orig"),
        *[F.sum(F.coalesce(f"n_{c}", F.lit(0))).alias(f"n_{c}") for c in by])

    def less_self(total, own_value):
        return (F.col(total) - F.when(own_value, 1).otherwise(0)).cast("bigint")
    return summed.select(
        "show_key", F.col("own_launch").alias("launch_date"),
        less_self("n", F.lit(True)).alias("neighbours"),
        less_self("n_content_category", F.col("content_category").isNotNull()).alias("same_category"),
        less_self("n_genre", F.col("genre").isNotNull()).alias("same_genre"),
        less_self("n_medal", F.col("medal").isNotNull()).alias("same_medal"),
        less_self("orig", F.col("is_original")).alias("originals"))


def observed_medal(pct: DataFrame, catalog: DataFrame, tiers: DataFrame) -> DataFrame:
    """Observed tier from day-28 percent actives, beside the predicted tier."""
    reach = pct.filter(F.col("day") == 28).select("show_key", F.col("pct_actives").alias("reach"))
    r = F.col("reach")
    tier = (F.when(r >= 20, "Platinum").when(r >= 10, "Gold").when(r >= 5, "Silver").otherwise("Bronze"))
    return reach.join(show_tiers(catalog, tiers).select("show_key", "predicted_medal"), "show_key", "left").select(
        "show_key", "reach", tier.alias("observed_medal"), "predicted_medal")


def tier_show_key(tiers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tier rows keyed as shows: series rows as series_id-S<season>, film rows by title_id."""
    series_ids = catalog.filter(F.col("series_id").isNotNull()).select(
        F.col("series_id").alias("title_id")).distinct().withColumn("is_series", F.lit(True))
    t = tiers.join(F.broadcast(series_ids), "title_id", "left")
    key = F.when(F.col("is_series").isNotNull(), F.concat(
        F.col("title_id"), F.lit("-S"), F.coalesce("season_number", F.lit(1)).cast("string"))).otherwise(F.col("title_id"))
    return t.select(key.alias("show_key"), "title_id", "season_number", "medal", "predicted_medal",
                    "production_cost", "marketing_spend")


def medal_pairs(observed: DataFrame, tiers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of (predicted, observed) tier pairs over a full outer match on show_key."""
    predicted = (tier_show_key(tiers, catalog).filter(F.col("predicted_medal").isNotNull())
                 .select("show_key", "predicted_medal"))
    both = observed.select("show_key", "observed_medal").join(predicted, "show_key", "full_outer")
    return both.groupBy("predicted_medal", "observed_medal").agg(F.count(F.lit(1)).cast("bigint").alias("shows"))


def cost_table(tiers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cost per tier row with fallbacks: own, median of pillar and tier, median of tier."""
    pillars = (catalog.select(F.coalesce("series_id", "title_id").alias("title_id"), "content_category")
               .groupBy("title_id").agg(F.mode("content_category", True).alias("pillar")))
    rows = (tiers.join(F.broadcast(pillars), "title_id", "left")
            .withColumn("medal_filled", F.coalesce("medal", F.lit(DEFAULT_MEDAL))))
    pillar_med = rows.groupBy("pillar", "medal_filled").agg(F.median("production_cost").alias("pillar_median"))
    tier_med = rows.groupBy("medal_filled").agg(F.median("production_cost").alias("tier_median"))
    out = (rows.join(pillar_med, ["pillar", "medal_filled"], "left")
           .join(tier_med, "medal_filled", "left"))
    own, pm, tm = F.col("production_cost"), F.col("pillar_median"), F.col("tier_median")
    source = (F.when(own.isNotNull(), "own").when(pm.isNotNull(), "pillar_tier").when(tm.isNotNull(), "tier"))
    return out.select("title_id", "season_number", "pillar", "medal_filled",
                      F.coalesce(own, pm, tm).alias("cost"), source.alias("cost_source"))


_SHOW_KEY_SQL = ("CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR) "
                 "ELSE title_id END")

_SHOW_TIERS_SQL = """
SELECT a.show_key,
       CASE MAX(CASE t.medal WHEN 'Platinum' THEN 3 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 1 WHEN 'Bronze' THEN 0 END)
         WHEN 3 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 1 THEN 'Silver' WHEN 0 THEN 'Bronze' END AS medal,
       CASE MAX(CASE t.predicted_medal WHEN 'Platinum' THEN 3 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 1
                WHEN 'Bronze' THEN 0 END)
         WHEN 3 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 1 THEN 'Silver' WHEN 0 THEN 'Bronze' END AS predicted_medal
FROM (SELECT {key} AS show_key, COALESCE(series_id, title_id) AS tid, COALESCE(season_number, 0) AS sn
      FROM title_catalog WHERE asset_type <> 'promo') a
JOIN title_tiers t ON t.title_id = a.tid AND COALESCE(t.season_number, 0) = a.sn
GROUP BY a.show_key
""".format(key=_SHOW_KEY_SQL)

TITLE_SEASON_METADATA_SQL = """
WITH a AS (SELECT {key} AS show_key, * FROM title_catalog WHERE asset_type <> 'promo'),
g AS (SELECT show_key, lower(trim(primary_genre)) AS genre,
             ROW_NUMBER() OVER (PARTITION BY show_key ORDER BY COUNT(*) DESC, lower(trim(primary_genre))) AS r
      FROM a GROUP BY show_key, lower(trim(primary_genre))),
f AS (SELECT title_id, MIN(start_utc) AS first_start FROM offering_windows GROUP BY title_id),
s AS (SELECT a.show_key, MIN(title_name) AS title_name, COUNT(*) AS episodes,
             COALESCE(SUM(run_time_sec), 0) / 3600.0 AS run_time_hours, MIN(f.first_start) AS first_offered_ts
      FROM a LEFT JOIN f USING (title_id) GROUP BY a.show_key),
m AS ({tiers})
SELECT s.show_key, s.title_name, g.genre, s.episodes, s.run_time_hours, s.first_offered_ts,
       COALESCE(m.medal, 'Bronze') AS medal,
       CASE COALESCE(m.medal, 'Bronze') WHEN 'Platinum' THEN 3 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 1 ELSE 0 END
         AS medal_rank
FROM s JOIN g ON g.show_key = s.show_key AND g.r = 1 LEFT JOIN m ON m.show_key = s.show_key
""".format(key=_SHOW_KEY_SQL, tiers=_SHOW_TIERS_SQL)

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'offering_windows' AS check_name,
       title_id || '|' || territory || '|' || brand || '|' || channel || '|' || strftime(start_utc, '%Y-%m-%d %H:%M:%S')
         AS key_text, COUNT(*) AS rows
FROM offering_windows GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'title_tiers', title_id || '|' || CAST(COALESCE(season_number, 0) AS VARCHAR), COUNT(*)
FROM title_tiers GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

NEW_VS_LIBRARY_SQL = """
SELECT h.heartbeat_id, h.user_id, h.title_id, h.local_date, CAST(h.local_date - c.air_date AS INTEGER) AS age_days,
       CASE WHEN h.local_date - c.air_date >= 365 THEN 'library' ELSE 'new' END AS content_age
FROM (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats) h
JOIN title_catalog c ON c.title_id = h.title_id
WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120
"""

LIVE_VIEW_FILTER_SQL = """
WITH h AS (SELECT DISTINCT heartbeat_id, user_id, title_id, request_ts, play_seconds, video_type, stream_type
           FROM heartbeats WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120 AND title_id IS NOT NULL),
f AS (SELECT title_id, MIN(start_utc) AS first_start FROM offering_windows GROUP BY title_id)
SELECT h.heartbeat_id, h.user_id, h.title_id, h.request_ts, upper(trim(h.stream_type)) = 'LIVE' AS is_live,
       h.play_seconds
FROM h LEFT JOIN live_schedule s ON s.title_id = h.title_id LEFT JOIN f ON f.title_id = h.title_id
LEFT JOIN title_catalog c ON c.title_id = h.title_id
WHERE CASE WHEN upper(trim(h.stream_type)) = 'LIVE' THEN
        s.title_id IS NULL OR (
          h.request_ts >= s.kick_off_ts - to_minutes(s.pre_min + 120)
          AND epoch_us(h.request_ts) < epoch_us(s.kick_off_ts) + CAST(COALESCE(c.run_time_sec, 0) * 1000000 AS BIGINT)
                                        + CAST(s.post_min AS BIGINT) * 60000000)
      ELSE f.first_start IS NULL OR h.request_ts >= f.first_start END
"""

OBSERVED_MEDAL_SQL = """
WITH p AS ({pct}), m AS ({tiers})
SELECT p.show_key, p.pct_actives AS reach,
       CASE WHEN p.pct_actives >= 20 THEN 'Platinum' WHEN p.pct_actives >= 10 THEN 'Gold'
            WHEN p.pct_actives >= 5 THEN 'Silver' ELSE 'Bronze' END AS observed_medal, m.predicted_medal
FROM p LEFT JOIN m USING (show_key) WHERE p.day = 28
""".format(pct=PCT_ACTIVES_DAILY_SQL, tiers=_SHOW_TIERS_SQL)

MEDAL_CONFUSION_SQL = """
WITH o AS ({observed}),
series AS (SELECT DISTINCT series_id FROM title_catalog WHERE series_id IS NOT NULL),
p AS (SELECT CASE WHEN t.title_id IN (SELECT series_id FROM series)
                  THEN t.title_id || '-S' || CAST(COALESCE(t.season_number, 1) AS VARCHAR) ELSE t.title_id END AS show_key,
             t.predicted_medal
      FROM title_tiers t WHERE t.predicted_medal IS NOT NULL)
SELECT p.predicted_medal, o.observed_medal, COUNT(*) AS shows
FROM o FULL OUTER JOIN p ON p.show_key = o.show_key GROUP BY ALL
""".format(observed=OBSERVED_MEDAL_SQL)

COST_TABLE_SQL = """
WITH pc AS (SELECT COALESCE(series_id, title_id) AS title_id, content_category,
                   ROW_NUMBER() OVER (PARTITION BY COALESCE(series_id, title_id) ORDER BY COUNT(*) DESC, content_category) AS r
            FROM title_catalog GROUP BY 1, 2),
t AS (SELECT t.*, pc.content_category AS pillar, COALESCE(t.medal, 'Bronze') AS medal_filled
      FROM title_tiers t LEFT JOIN pc ON pc.title_id = t.title_id AND pc.r = 1),
pm AS (SELECT pillar, medal_filled, MEDIAN(production_cost) AS pillar_median FROM t GROUP BY ALL),
tm AS (SELECT medal_filled, MEDIAN(production_cost) AS tier_median FROM t GROUP BY ALL)
SELECT t.title_id, t.season_number, t.pillar, t.medal_filled,
       COALESCE(t.production_cost, pm.pillar_median, tm.tier_median) AS cost,
       CASE WHEN t.production_cost IS NOT NULL THEN 'own' WHEN pm.pillar_median IS NOT NULL THEN 'pillar_tier'
            WHEN tm.tier_median IS NOT NULL THEN 'tier' END AS cost_source
FROM t LEFT JOIN pm ON pm.pillar = t.pillar AND pm.medal_filled = t.medal_filled
LEFT JOIN tm ON tm.medal_filled = t.medal_filled
"""

CANNIBAL_COUNTS_SQL = """
WITH l AS ({launch}),
md AS ({meta}),
lab AS ({labels}),
s AS (SELECT l.show_key, l.launch_date, md.genre, md.medal, lab.content_category, lab.originals_type
      FROM l JOIN md USING (show_key) JOIN lab USING (show_key))
SELECT x.show_key, x.launch_date, COUNT(y.show_key) AS neighbours,
       COUNT(y.show_key) FILTER (WHERE y.content_category = x.content_category) AS same_category,
       COUNT(y.show_key) FILTER (WHERE y.genre = x.genre) AS same_genre,
       COUNT(y.show_key) FILTER (WHERE y.medal = x.medal) AS same_medal,
       COUNT(y.show_key) FILTER (WHERE y.originals_type = 'originals_after_launch') AS originals
FROM s x LEFT JOIN s y ON y.show_key <> x.show_key AND y.launch_date BETWEEN x.launch_date AND x.launch_date + 31
GROUP BY x.show_key, x.launch_date
""".format(launch=LAUNCH_SQL, meta=TITLE_SEASON_METADATA_SQL, labels=TITLE_TYPE_LABEL_SQL)

SEASON_RELEASE_YEARS_SQL = f"""
SELECT title_id, {_SHOW_KEY_SQL} AS show_key, coalesce(release_year, year(air_date)) AS own_year,
       CAST(floor(median(coalesce(release_year, year(air_date))) OVER (PARTITION BY {_SHOW_KEY_SQL})) AS INTEGER) AS season_year
FROM title_catalog WHERE asset_type <> 'promo'
"""
