"""Shows and films set beside outside sources: launch calendar, name matches, comparable films, vote shares.

The catalog, the offer windows and the outside sources are fixed in size.
Only the first views, the audience overlap and the hours per title read the
play reports, and these combine map-side before their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import clamp_launch, match_words, search_key
from viewpulse.operators.overlap import pair_scores, top_partners
from viewpulse.operators.releases import SEARCH_KEY_SQL
from viewpulse.operators.titles import LIBRARY_AGE_DAYS
from viewpulse.operators.views import catalog_assets, dedup_then_group, qualified_reports

COMPARABLES = 5
# Catalog names are looked up by pieces of up to this many letters.
PIECE = 3


def first_offers(catalog: DataFrame, windows: DataFrame) -> DataFrame:
    """Launch date and territory of each show's earliest offer, promos included; shows without offers are absent."""
    offers = windows.filter(F.col("start_utc").isNotNull()).groupBy("title_id").agg(
        F.min(F.struct("start_utc", F.col("territory").isNull().alias("unknown"), "territory")).alias("first"))
    return (catalog_assets(catalog, include_promos=True).select("title_id", "show_key").join(offers, "title_id")
            .groupBy("show_key").agg(F.min("first").alias("first"))
            .select("show_key", clamp_launch("first.start_utc").alias("launch_date"),
                    F.col("first.territory").alias("launch_territory")))


def launch_calendar(catalog: DataFrame, windows: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Per show: launch date and territory of its earliest offer, and the date of its first view.

    Offers of promos count, since a show is announced with them; a show that
    has only promos is left out.  Dates and territory are null without offers,
    the first view without views.
    """
    shows = catalog_assets(catalog).filter(F.col("show_key").isNotNull()).select("show_key").distinct()
    views = qualified_reports(heartbeats, catalog).groupBy("show_key").agg(F.min("local_date").alias("first_view_date"))
    return shows.join(first_offers(catalog, windows), "show_key", "left").join(views, "show_key", "left")


def title_match_candidates(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog titles whose name contains the search key of a cinema release without a catalog id.

    A name that contains a key also contains the key's first letters, so names
    and keys meet on such pieces, and only those pairs are compared in full.
    """
    whole = F.array_join(match_words("title"), " ")
    keys = (releases.filter(F.col("title_id").isNull()).select("title").distinct()
            .select("title", search_key("title").alias("search_key"), whole.alias("full_title"))
            .filter(F.col("search_key") != "").withColumn("piece", F.substring("search_key", 1, PIECE)))
    names = (catalog.filter(F.col("asset_type") != "promo")
             .select(F.coalesce("series_id", "title_id").alias("catalog_id"), "title_name").distinct()
             .withColumn("full_name", F.array_join(match_words("title_name"), " ")).filter(F.col("full_name") != ""))
    pieces = F.expr(f"array_distinct(flatten(transform(sequence(1, length(full_name)), "
                    f"i -> transform(sequence(1, {PIECE}), n -> substring(full_name, i, n)))))")
    return (names.withColumn("piece", F.explode(pieces)).join(keys, "piece")
            .filter(F.contains("full_name", "search_key"))
            .select("title", "search_key", "catalog_id", "title_name",
                    (F.col("full_name") == F.col("full_title")).alias("is_equal")))


def film_comparables(heartbeats: DataFrame, catalog: DataFrame, top: int = COMPARABLES) -> DataFrame:
    """(title_id, comp_id): the films whose audience overlaps most with each film's."""
    films = catalog.filter((F.col("asset_type") == "movie") & F.col("series_id").isNull())
    return top_partners(pair_scores(heartbeats, films), top).select(
        F.col("show_1").alias("title_id"), F.col("show_2").alias("comp_id"))


def comparable_averages(comparables: DataFrame, credits: DataFrame, releases: DataFrame) -> DataFrame:
    """Average rating, votes and cinema gross of each film's comparables, without the film itself.

    Comparables that lack a figure don't count towards its average.
    """
    known = credits.groupBy(F.col("title_id").alias("comp_id")).agg(F.max("rating").alias("rating"), F.max("votes").alias("votes"))
    gross = releases.groupBy(F.col("title_id").alias("comp_id")).agg(F.max("gross").alias("gross"))
    pairs = comparables.select("title_id", "comp_id").distinct().filter(F.col("title_id") != F.col("comp_id"))
    return (pairs.join(known, "comp_id", "left").join(gross, "comp_id", "left").groupBy("title_id").agg(
        F.count("comp_id").alias("comps"), F.avg("rating").alias("average_rating"),
        F.avg("votes").alias("average_votes"), F.avg("gross").alias("average_gross")))


def vote_share_vs_hours(heartbeats: DataFrame, catalog: DataFrame, windows: DataFrame, credits: DataFrame,
                        library_days: int = LIBRARY_AGE_DAYS) -> DataFrame:
    """Viewers and hours of each viewed series or film beside its percentage of all outside votes.

    A title that aired more than ``library_days`` before its first offer is
    library content.  The share is null for titles that the votes lack.
    """
    key = F.coalesce("asset_series_id", "title_id").alias("title_key")
    per_viewer = dedup_then_group(
        qualified_reports(heartbeats, catalog).select(key, "user_id", "heartbeat_id", "play_seconds"),
        ["title_key", "user_id"], [F.sum("play_seconds").alias("seconds")], ["play_seconds"])
    viewing = per_viewer.groupBy("title_key").agg(F.count("user_id").alias("viewers"),
                                                  (F.sum("seconds") / 3600).alias("hours"))
    offers = windows.groupBy("title_id").agg(F.min("start_utc").alias("start"))
    age = F.datediff(F.to_date(F.min("start")), F.min("air_date"))
    ages = (catalog_assets(catalog).join(offers, "title_id", "left")
            .groupBy(F.coalesce("series_id", "title_id").alias("title_key"))
            .agg(F.when(age > library_days, "library_content").otherwise("new_content").alias("release_window")))
    votes = credits.filter(F.col("title_id").isNotNull()).groupBy(F.col("title_id").alias("title_key")).agg(F.max("votes").alias("votes"))
    total = votes.agg(F.sum("votes")).first()[0]
    return viewing.join(ages, "title_key").join(votes, "title_key", "left").select(
        "title_key", "release_window", "viewers", "hours",
        F.when(F.col("viewers") > 0, F.col("hours") / F.col("viewers")).alias("average_hours"),
        (F.col("votes") * 100.0 / F.lit(total or None)).alias("vote_share"))


_SHOW_KEY_SQL = "CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || COALESCE(season_number, 1) ELSE title_id END"

LAUNCH_CALENDAR_SQL = f"""
WITH a AS (SELECT title_id, asset_type, {_SHOW_KEY_SQL} AS show_key FROM title_catalog),
w AS (SELECT show_key, start_utc, territory, row_number() OVER (PARTITION BY show_key ORDER BY start_utc, territory NULLS LAST) AS n
      FROM a JOIN offering_windows USING (title_id) WHERE start_utc IS NOT NULL),
v AS (SELECT show_key, MIN(local_date) AS first_view_date FROM heartbeats h JOIN a USING (title_id)
      WHERE a.asset_type <> 'promo' AND lower(trim(video_type)) = 'main' AND play_seconds >= 120 GROUP BY 1)
SELECT s.show_key, CASE WHEN start_utc IS NOT NULL THEN GREATEST(CAST(start_utc AS DATE), DATE '2022-01-11') END AS launch_date,
       territory AS launch_territory, first_view_date
FROM (SELECT DISTINCT show_key FROM a WHERE asset_type <> 'promo' AND show_key IS NOT NULL) s
LEFT JOIN (SELECT * FROM w WHERE n = 1) w USING (show_key) LEFT JOIN v USING (show_key)
"""
_FULL_SQL = SEARCH_KEY_SQL.replace(", 1, 3)", ", 1, 1000)")

TITLE_MATCH_CANDIDATES_SQL = f"""
WITH r AS (SELECT DISTINCT title, {SEARCH_KEY_SQL.format(c='title')} AS search_key, {_FULL_SQL.format(c='title')} AS full_title
           FROM theatrical_releases WHERE title_id IS NULL),
c AS (SELECT DISTINCT COALESCE(series_id, title_id) AS catalog_id, title_name, {_FULL_SQL.format(c='title_name')} AS full_name
      FROM title_catalog WHERE asset_type <> 'promo')
SELECT title, search_key, catalog_id, title_name, full_name = full_title AS is_equal
FROM r JOIN c ON contains(full_name, search_key) WHERE search_key <> ''
"""

COMPARABLE_AVERAGES_SQL = """
WITH v AS (SELECT DISTINCT h.title_id, user_id FROM heartbeats h JOIN title_catalog c USING (title_id)
           WHERE asset_type = 'movie' AND c.series_id IS NULL AND lower(trim(video_type)) = 'main' AND play_seconds >= 120
             AND user_id IS NOT NULL),
n AS (SELECT title_id, COUNT(*) AS n FROM v GROUP BY 1),
p AS (SELECT a.title_id, b.title_id AS comp_id, COUNT(*) AS common FROM v a JOIN v b USING (user_id)
      WHERE a.title_id <> b.title_id GROUP BY 1, 2),
s AS (SELECT p.*, row_number() OVER (PARTITION BY p.title_id ORDER BY common / (x.n + y.n - common) DESC, comp_id) AS place
      FROM p JOIN n x ON x.title_id = p.title_id JOIN n y ON y.title_id = comp_id),
k AS (SELECT title_id AS comp_id, MAX(rating) AS rating, MAX(votes) AS votes FROM credit_records GROUP BY 1),
g AS (SELECT title_id AS comp_id, MAX(gross) AS gross FROM theatrical_releases GROUP BY 1)
SELECT s.title_id, COUNT(*) AS comps, AVG(rating) AS average_rating, AVG(votes) AS average_votes, AVG(gross) AS average_gross
FROM s LEFT JOIN k USING (comp_id) LEFT JOIN g USING (comp_id) WHERE place <= 5 GROUP BY 1
"""

VOTE_SHARE_VS_HOURS_SQL = """
WITH a AS (SELECT title_id, air_date, COALESCE(series_id, title_id) AS title_key FROM title_catalog WHERE asset_type <> 'promo'),
h AS (SELECT DISTINCT heartbeat_id, user_id, title_id, play_seconds FROM heartbeats
      WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120),
v AS (SELECT title_key, COUNT(DISTINCT user_id) AS viewers, SUM(play_seconds) / 3600 AS hours FROM h JOIN a USING (title_id) GROUP BY 1),
t AS (SELECT title_key, CAST(MIN(start_utc) AS DATE) - MIN(air_date) AS age
      FROM a LEFT JOIN offering_windows USING (title_id) GROUP BY 1),
c AS (SELECT title_id AS title_key, MAX(votes) AS votes FROM credit_records WHERE title_id IS NOT NULL GROUP BY 1)
SELECT title_key, CASE WHEN age > 365 THEN 'library_content' ELSE 'new_content' END AS release_window, viewers, hours,
       hours / viewers AS average_hours, 100.0 * votes / (SELECT SUM(votes) FROM c) AS vote_share
FROM v JOIN t USING (title_key) LEFT JOIN c USING (title_key)
"""
