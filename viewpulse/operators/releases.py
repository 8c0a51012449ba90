"""Cinema releases, marketing spend and title matching across sources.

The inputs here (theatrical releases, the marketing sheet, the catalog) are
fixed in size, so they are joined by broadcast.  Only ``windowing_features``
touches the play reports: the films' launch dates (bounded by the number of
releases) are broadcast into the report scan, and the distinct
(film, account) pairs are combined map-side before the one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import clean_amount, gap_days, norm_name, qualified_play, search_key
from viewpulse.operators.reach import LAUNCH_SQL, show_launch_dates
from viewpulse.operators.titles import season_metadata
from viewpulse.operators.views import catalog_assets, unique_reports

NO_PLATFORM = "(none)"
ALL_PLATFORMS = "ALL"
WEEKS = 53


def _platform_names(col: str = "platforms", fold_case: bool = False):
    """Distinct trimmed, non-empty names of a comma-separated list (empty array for null)."""
    names = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: F.trim(x))
    if fold_case:
        names = F.transform(names, lambda x: F.lower(x))
    return F.array_distinct(F.filter(names, lambda x: x != F.lit("")))


def platform_count(releases: DataFrame) -> DataFrame:
    """Debut platforms per film (case-insensitive distinct names, at least one) and the gap in days."""
    n = F.size(_platform_names(fold_case=True))
    return releases.filter(F.col("title_id").isNotNull()).select(
        "title_id", "title",
        F.when(n > 0, n).otherwise(F.lit(1)).cast("int").alias("platforms_n"),
        gap_days("gap_text").alias("gap_days"))


def coverage_match(releases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of releases whose normalised name matches a catalog film, overall and per platform."""
    films = (catalog.filter(F.col("asset_type") == F.lit("movie"))
             .select(norm_name("title_name").alias("name_key")).distinct()
             .withColumn("found", F.lit(1)))
    rows = (releases.select(norm_name("title").alias("name_key"), _platform_names().alias("names"))
            .join(F.broadcast(films), "name_key", "left")
            .select(F.col("found").isNotNull().alias("matched"),
                    F.when(F.size("names") > 0, F.col("names"))
                    .otherwise(F.array(F.lit(NO_PLATFORM))).alias("names")))
    per_row = rows.select("matched", F.explode(F.array_union(F.array(F.lit(ALL_PLATFORMS)), "names"))
                          .alias("platform"))
    return per_row.groupBy("platform").agg(
        F.count(F.lit(1)).cast("bigint").alias("releases"),
        F.sum(F.col("matched").cast("int")).cast("bigint").alias("matched")).select(
        "platform", "releases", "matched", (F.col("matched") / F.col("releases")).alias("share"))


def search_keys(catalog: DataFrame, spend: DataFrame, releases: DataFrame) -> DataFrame:
    """Search key of every distinct name per source, to match titles across sources."""
    names = (catalog.select(F.lit("catalog").alias("source"), F.col("title_name").alias("name"))
             .unionByName(spend.select(F.lit("spend").alias("source"), F.col("campaign").alias("name")))
             .unionByName(releases.select(F.lit("theatrical").alias("source"), F.col("title").alias("name")))
             .filter(F.col("name").isNotNull()).distinct())
    return (names.withColumn("search_key", search_key("name"))
            .filter(F.col("search_key") != F.lit("")))


def campaign_key(c: str = "campaign"):
    """Campaign name lower case, blanks collapsed, a trailing season mark (' s2') removed."""
    return F.regexp_replace(norm_name(c), r" s[0-9]+$", "")


def spend_long(spend: DataFrame) -> DataFrame:
    """The wide weekly spend sheet as one row per campaign and week with spend."""
    weeks = F.inline(F.array(*[F.struct(F.lit(n).alias("week"), F.col(f"w{n}").alias("raw"))
                               for n in range(1, WEEKS + 1)]))
    long = spend.select("lob", "campaign", "tier", "fiscal_year", "current_year_budget", weeks)
    week_start = F.date_add(F.make_date("fiscal_year", F.lit(1), F.lit(1)), 7 * (F.col("week") - 1))
    return (long.withColumn("amount", clean_amount("raw"))
            .filter(F.col("amount").isNotNull() & (F.col("amount") != 0))
            .select("lob", "campaign", campaign_key().alias("campaign_key"), "tier", "fiscal_year",
                    F.col("week").cast("int").alias("week"), week_start.alias("week_start"),
                    F.date_add(week_start, 6).alias("week_end"), "amount",
                    clean_amount("current_year_budget").alias("current_budget")))


def spend_title_match(spend: DataFrame, catalog: DataFrame) -> DataFrame:
    """Yearly spend per campaign with the catalog title of the same search key (least name wins)."""
    titles = (catalog.filter(F.col("asset_type") != F.lit("promo"))
              .select(search_key("title_name").alias("skey"), "title_name")
              .filter(F.col("skey") != F.lit(""))
              .groupBy("skey").agg(F.min("title_name").alias("title_name")))
    rows = (spend_long(spend).withColumn("skey", search_key("campaign"))
            .join(F.broadcast(titles), "skey", "left"))
    return rows.groupBy("campaign_key", "fiscal_year").agg(
        F.min("title_name").alias("title_name"),
        F.sum("amount").alias("spend"),
        F.max("current_budget").alias("budget"),
        F.count_distinct("week").cast("bigint").alias("weeks"))


def windowing_features(releases: DataFrame, catalog: DataFrame, windows: DataFrame, tiers: DataFrame,
                       heartbeats: DataFrame, days: int = 28) -> DataFrame:
    """Training rows for the release-window model, one per release of a catalog title."""
    assets = catalog_assets(catalog, include_promos=True).select("title_id", "show_key")
    rel = (releases.join(F.broadcast(catalog.select("title_id").distinct()), "title_id", "left_semi")
           .join(F.broadcast(assets), "title_id", "left"))
    first = windows.groupBy("title_id").agg(F.to_date(F.min("start_utc")).alias("first_window"))
    medals = season_metadata(catalog, windows, tiers).select("show_key", "medal")
    launches = (show_launch_dates(catalog, windows)
                .join(rel.select("show_key").distinct(), "show_key", "left_semi"))
    views = (unique_reports(heartbeats.filter(qualified_play()).select("heartbeat_id", "title_id", "user_id",
                                                                       "local_date"))
             .join(F.broadcast(assets), "title_id")
             .join(F.broadcast(launches), "show_key")
             .filter((F.col("local_date") >= F.col("launch_date"))
                     & (F.col("local_date") <= F.date_add("launch_date", days - 1)))
             .select("show_key", "user_id").distinct()
             .groupBy("show_key").agg(F.count(F.lit(1)).alias("viewers_28")))
    out = (rel.join(F.broadcast(first), "title_id", "left")
           .join(F.broadcast(medals), "show_key", "left")
           .join(views, "show_key", "left"))
    one_hot = [F.coalesce((F.col("medal") == F.lit(m)).cast("int"), F.lit(0)).alias(f"is_{m.lower()}")
               for m in ("Platinum", "Gold", "Silver", "Bronze")]
    viewers = F.coalesce(F.col("viewers_28"), F.lit(0)).cast("bigint")
    return out.select(
        "title_id", "theatrical_date", gap_days("gap_text").alias("gap_days"), "first_window",
        F.datediff("first_window", "theatrical_date").alias("window_gap_days"), "gross", "budget",
        *one_hot, viewers.alias("viewers_28"), F.log2(viewers + 1).alias("log2_viewers"))


# Independent SQL (DuckDB) of the same tables.
_GAP_DAYS_SQL = ("CASE WHEN lower(trim(gap_text)) = 'day-and-date' THEN 0 "
                 "WHEN regexp_matches(lower(trim(gap_text)), '^-?[0-9]+\\s*days?$') "
                 "THEN CAST(regexp_extract(lower(trim(gap_text)), '^(-?[0-9]+)', 1) AS INTEGER) END")

_PLATFORMS_SQL = ("list_distinct(list_filter(list_transform(string_split(coalesce(platforms, ''), ','), "
                  "lambda x: {fold}(trim(x))), lambda x: x <> ''))")

PLATFORM_COUNT_SQL = f"""
SELECT title_id, title,
       CAST(CASE WHEN len({_PLATFORMS_SQL.format(fold='lower')}) > 0
                 THEN len({_PLATFORMS_SQL.format(fold='lower')}) ELSE 1 END AS INTEGER) AS platforms_n,
       {_GAP_DAYS_SQL} AS gap_days
FROM theatrical_releases WHERE title_id IS NOT NULL
"""

COVERAGE_MATCH_SQL = f"""
WITH films AS (SELECT DISTINCT regexp_replace(lower(trim(title_name)), '\\s+', ' ', 'g') AS k
               FROM title_catalog WHERE asset_type = 'movie'),
r AS (SELECT regexp_replace(lower(trim(title)), '\\s+', ' ', 'g') AS k, {_PLATFORMS_SQL.format(fold='')} AS names
      FROM theatrical_releases),
m AS (SELECT r.k IN (SELECT k FROM films) AS matched,
             CASE WHEN len(names) > 0 THEN names ELSE ['(none)'] END AS names FROM r),
p AS (SELECT matched, UNNEST(names) AS platform FROM m UNION ALL SELECT matched, 'ALL' FROM m)
SELECT platform, COUNT(*) AS releases, SUM(CASE WHEN matched THEN 1 ELSE 0 END) AS matched,
       SUM(CASE WHEN matched THEN 1 ELSE 0 END) / COUNT(*) AS share
FROM p GROUP BY platform
"""

# The search key in DuckDB's regular-expression dialect.
SEARCH_KEY_SQL = """
array_to_string(list_slice(string_split(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(lower(trim({c})), ',\\s*the\\s*$', ''), '\\s+s\\d+\\b', ' ', 'g'),
  'season\\s*\\d+', ' ', 'g'), '\\([^)]*\\)|\\[[^\\]]*\\]', ' ', 'g'), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'),
  '\\s+', ' ', 'g')), ' '), 1, 3), ' ')
"""

SEARCH_TITLE_KEY_SQL = f"""
WITH n AS (
  SELECT DISTINCT 'catalog' AS source, title_name AS name FROM title_catalog
  UNION SELECT DISTINCT 'spend', campaign FROM spend_sheets
  UNION SELECT DISTINCT 'theatrical', title FROM theatrical_releases),
k AS (SELECT source, name, {SEARCH_KEY_SQL.format(c='name')} AS search_key FROM n WHERE name IS NOT NULL)
SELECT * FROM k WHERE search_key <> ''
"""

_AMOUNT_SQL = """CASE WHEN {c} IS NULL OR regexp_replace({c}, '[\\$,\\s]', '', 'g') IN ('', '-') THEN NULL
  WHEN regexp_matches(regexp_replace({c}, '[\\$,\\s]', '', 'g'), '^\\(.*\\)$')
  THEN -TRY_CAST(regexp_replace(regexp_replace({c}, '[\\$,\\s]', '', 'g'), '^\\((.*)\\)$', '\\1') AS DOUBLE)
  ELSE TRY_CAST(regexp_replace({c}, '[\\$,\\s]', '', 'g') AS DOUBLE) END"""

_WEEKS_SQL = ", ".join(f"({n}, w{n})" for n in range(1, WEEKS + 1))

SPEND_LONG_CLEAN_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM spend_sheets),
l AS (SELECT s.lob, s.campaign, s.tier, s.fiscal_year, s.current_year_budget, v.week, v.raw
      FROM s, LATERAL (VALUES {", ".join(f"({n}, s.w{n})" for n in range(1, WEEKS + 1))}) AS v(week, raw)),
a AS (SELECT *, {_AMOUNT_SQL.format(c='raw')} AS amount FROM l)
SELECT lob, campaign,
       regexp_replace(regexp_replace(lower(trim(campaign)), '\\s+', ' ', 'g'), ' s[0-9]+$', '') AS campaign_key,
       tier, fiscal_year, CAST(week AS INTEGER) AS week,
       CAST(make_date(fiscal_year, 1, 1) + 7 * (week - 1) AS DATE) AS week_start,
       CAST(make_date(fiscal_year, 1, 1) + 7 * (week - 1) + 6 AS DATE) AS week_end,
       amount, {_AMOUNT_SQL.format(c='current_year_budget')} AS current_budget
FROM a WHERE amount IS NOT NULL AND amount <> 0
"""

SPEND_TITLE_MATCH_SQL = f"""
WITH sl AS ({SPEND_LONG_CLEAN_SQL}),
t AS (SELECT {SEARCH_KEY_SQL.format(c='title_name')} AS skey, MIN(title_name) AS title_name
      FROM title_catalog WHERE asset_type <> 'promo' GROUP BY 1),
j AS (SELECT sl.*, t.title_name FROM sl
      LEFT JOIN t ON t.skey = {SEARCH_KEY_SQL.format(c='sl.campaign')} AND t.skey <> '')
SELECT campaign_key, fiscal_year, MIN(title_name) AS title_name, SUM(amount) AS spend,
       MAX(current_budget) AS budget, COUNT(DISTINCT week) AS weeks
FROM j GROUP BY campaign_key, fiscal_year
"""

WINDOWING_FEATURES_SQL = """
WITH hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
assets AS (
  SELECT title_id, CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
                        ELSE title_id END AS show_key, asset_type
  FROM title_catalog),
launch AS (""" + LAUNCH_SQL + """),
tiers AS (
  SELECT a.show_key,
         MAX(CASE t.medal WHEN 'Platinum' THEN 3 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 1 WHEN 'Bronze' THEN 0 END) AS r
  FROM (SELECT DISTINCT show_key, COALESCE(c.series_id, c.title_id) AS tid, COALESCE(c.season_number, 0) AS sn
        FROM title_catalog c JOIN assets a USING (title_id) WHERE a.asset_type <> 'promo') a
  JOIN title_tiers t ON t.title_id = a.tid AND COALESCE(t.season_number, 0) = a.sn
  GROUP BY a.show_key),
meta AS (
  SELECT DISTINCT a.show_key,
         COALESCE(CASE ti.r WHEN 3 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 1 THEN 'Silver' WHEN 0 THEN 'Bronze' END,
                  'Bronze') AS medal
  FROM assets a LEFT JOIN tiers ti USING (show_key) WHERE a.asset_type <> 'promo'),
v AS (
  SELECT a.show_key, COUNT(DISTINCT h.user_id) AS viewers
  FROM hb h JOIN assets a ON a.title_id = h.title_id JOIN launch l ON l.show_key = a.show_key
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120
    AND h.local_date BETWEEN l.launch_date AND l.launch_date + 27
  GROUP BY a.show_key),
fw AS (SELECT title_id, CAST(MIN(start_utc) AS DATE) AS first_window FROM offering_windows GROUP BY title_id)
SELECT r.title_id, r.theatrical_date,
       CASE WHEN lower(trim(r.gap_text)) = 'day-and-date' THEN 0
            WHEN regexp_matches(lower(trim(r.gap_text)), '^-?[0-9]+\\s*days?$')
            THEN CAST(regexp_extract(lower(trim(r.gap_text)), '^(-?[0-9]+)', 1) AS INTEGER) END AS gap_days,
       fw.first_window, CAST(fw.first_window - r.theatrical_date AS INTEGER) AS window_gap_days, r.gross, r.budget,
       CASE WHEN m.medal = 'Platinum' THEN 1 ELSE 0 END AS is_platinum,
       CASE WHEN m.medal = 'Gold' THEN 1 ELSE 0 END AS is_gold,
       CASE WHEN m.medal = 'Silver' THEN 1 ELSE 0 END AS is_silver,
       CASE WHEN m.medal = 'Bronze' THEN 1 ELSE 0 END AS is_bronze,
       COALESCE(v.viewers, 0) AS viewers_28, log2(COALESCE(v.viewers, 0) + 1) AS log2_viewers
FROM theatrical_releases r
JOIN (SELECT DISTINCT title_id FROM title_catalog) c ON c.title_id = r.title_id
LEFT JOIN assets a ON a.title_id = r.title_id
LEFT JOIN fw ON fw.title_id = r.title_id
LEFT JOIN meta m ON m.show_key = a.show_key
LEFT JOIN v ON v.show_key = a.show_key
"""
