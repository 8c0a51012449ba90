"""Reports on a clustering of shows: relabelling, cohesion, monthly KPIs and genre flow.

A clustering is a table (show_key, cluster) with one row per show, so it is
catalog-sized and joins by broadcast.  Pair statistics are counted without
listing pairs: the number of member pairs of a cluster that share a cluster
in another clustering is the sum of n(n-1)/2 over the cross-tab cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import month_start
from viewpulse.operators.views import dedup_then_group, qualified_reports, unique_reports


def show_hours(heartbeats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Hours of qualified views per show, each report once.

    Copies are removed on the evenly spread report id first; the per-show sum
    then combines map-side, so a show holding a large share of all plays does
    not load one task.
    """
    rows = unique_reports(qualified_reports(heartbeats, catalog).select("heartbeat_id", "show_key", "play_seconds"))
    return rows.groupBy("show_key").agg((F.sum("play_seconds") / 3600.0).alias("hours"))


def relabel(clustering: DataFrame, hours: DataFrame) -> DataFrame:
    """Number clusters by total member hours (largest first) and name each cluster's top show."""
    members = (clustering.join(F.broadcast(hours), "show_key", "left")
               .withColumn("hours", F.coalesce(F.col("hours"), F.lit(0.0))))
    per_cluster = members.groupBy("cluster").agg(
        F.sum("hours").alias("cluster_hours"),
        F.min(F.struct(-F.col("hours"), F.col("show_key"))).alias("top"))
    ordered = per_cluster.select(
        "cluster", "cluster_hours", F.col("top.show_key").alias("top_show"),
        F.row_number().over(Window.orderBy(F.desc("cluster_hours"), "cluster")).cast("int").alias("new_cluster"))
    return clustering.join(F.broadcast(ordered), "cluster").select(
        "show_key", F.col("cluster").cast("int").alias("cluster"), "new_cluster", "cluster_hours", "top_show")


def cohesion(a: DataFrame, b: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per cluster of ``a``: members, mean pair score, and share of pairs kept together in ``b``."""
    members = a.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("members"))
    ca = a.withColumnRenamed("cluster", "ca")
    inside = (pairs.filter(F.col("show_1") < F.col("show_2"))
              .join(F.broadcast(ca.withColumnRenamed("show_key", "show_1")), "show_1")
              .join(F.broadcast(ca.withColumnRenamed("show_key", "show_2").withColumnRenamed("ca", "ca2")), "show_2")
              .filter(F.col("ca") == F.col("ca2"))
              .groupBy(F.col("ca").alias("cluster")).agg(F.sum("score").alias("score_sum")))
    cells = (ca.join(F.broadcast(b.withColumnRenamed("cluster", "cb")), "show_key")
             .groupBy("ca", "cb").agg(F.count(F.lit(1)).alias("n")))
    kept = cells.groupBy(F.col("ca").alias("cluster")).agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("same_pairs"),
        F.sum("n").alias("present"))
    m_pairs = F.col("members") * (F.col("members") - 1) / 2
    p_pairs = F.col("present") * (F.col("present") - 1) / 2
    return (members.join(inside, "cluster", "left").join(kept, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "members",
        F.when(F.col("members") > 1, F.coalesce(F.col("score_sum"), F.lit(0.0)) / m_pairs).alias("cohesion"),
        F.when(F.coalesce(p_pairs, F.lit(0)) > 0, F.col("same_pairs") / p_pairs).alias("stable_share")))


def monthly_kpis(heartbeats: DataFrame, catalog: DataFrame, clustering: DataFrame) -> DataFrame:
    """Shows, hours, viewers and first-time (account, show) viewers per cluster and month."""
    rows = (qualified_reports(heartbeats, catalog)
            .join(F.broadcast(clustering.select("show_key", "cluster")), "show_key")
            .select("cluster", "show_key", "user_id", month_start("local_date").alias("month"),
                    "heartbeat_id", "play_seconds"))
    per = dedup_then_group(rows, ["cluster", "show_key", "user_id", "month"],
                           [F.sum("play_seconds").alias("seconds")], ["play_seconds"]).cache()
    main = per.groupBy("cluster", "month").agg(
        F.count_distinct("show_key").cast("bigint").alias("shows"),
        (F.sum("seconds") / 3600.0).alias("hours"),
        F.count_distinct("user_id").cast("bigint").alias("viewers"))
    firsts = (per.groupBy("cluster", "show_key", "user_id").agg(F.min("month").alias("month"))
              .groupBy("cluster", "month").agg(F.count(F.lit(1)).cast("bigint").alias("first_viewers")))
    return main.join(firsts, ["cluster", "month"], "left").select(
        F.col("cluster").cast("int").alias("cluster"), "month", "shows", "hours", "viewers",
        F.coalesce(F.col("first_viewers"), F.lit(0)).cast("bigint").alias("first_viewers"))


def genre_flow(clustering: DataFrame, metadata: DataFrame) -> DataFrame:
    """Shows per (genre, cluster) and their share of the genre's shows."""
    counts = (clustering.join(F.broadcast(metadata.select("show_key", "genre")), "show_key")
              .groupBy("genre", "cluster").agg(F.count(F.lit(1)).cast("bigint").alias("shows")))
    return counts.select("genre", F.col("cluster").cast("int").alias("cluster"), "shows",
                         (F.col("shows") / F.sum("shows").over(Window.partitionBy("genre"))).alias("share_of_genre"))


# Independent SQL (DuckDB) of the reports.  They read the clustering as the
# views ``clustering`` (and ``clustering_b`` for the comparison), and the
# pair scores from the audience-overlap SQL.
_QUALIFIED_SHOW_VIEWS_SQL = """
hb AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds, video_type FROM heartbeats),
qv AS (
  SELECT CASE WHEN c.series_id IS NOT NULL THEN c.series_id || '-S' || CAST(COALESCE(c.season_number, 1) AS VARCHAR)
              ELSE c.title_id END AS show_key, h.user_id, h.local_date, h.play_seconds
  FROM hb h JOIN title_catalog c ON c.title_id = h.title_id AND c.asset_type <> 'promo'
  WHERE lower(trim(h.video_type)) = 'main' AND h.play_seconds >= 120)
"""

CLUSTER_RELABEL_SQL = "WITH" + _QUALIFIED_SHOW_VIEWS_SQL + """,
h AS (SELECT show_key, SUM(play_seconds) / 3600.0 AS hours FROM qv GROUP BY 1),
m AS (SELECT c.show_key, c.cluster, COALESCE(h.hours, 0.0) AS hours FROM clustering c LEFT JOIN h USING (show_key)),
pc AS (SELECT cluster, SUM(hours) AS cluster_hours, first(show_key ORDER BY hours DESC, show_key) AS top_show
       FROM m GROUP BY cluster),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY cluster_hours DESC, cluster) AS new_cluster FROM pc)
SELECT m.show_key, m.cluster, o.new_cluster, o.cluster_hours, o.top_show FROM m JOIN o USING (cluster)
"""

CLUSTER_KPIS_SQL = "WITH" + _QUALIFIED_SHOW_VIEWS_SQL + """,
cv AS (SELECT q.*, c.cluster, CAST(date_trunc('month', q.local_date) AS DATE) AS month
       FROM qv q JOIN clustering c USING (show_key)),
f AS (SELECT cluster, month, COUNT(*) AS first_viewers FROM (
        SELECT cluster, show_key, user_id, MIN(month) AS month FROM cv GROUP BY ALL) GROUP BY ALL),
g AS (SELECT cluster, month, COUNT(DISTINCT show_key) AS shows, SUM(play_seconds) / 3600.0 AS hours,
             COUNT(DISTINCT user_id) AS viewers FROM cv GROUP BY ALL)
SELECT g.*, COALESCE(f.first_viewers, 0) AS first_viewers FROM g LEFT JOIN f USING (cluster, month)
"""

GENRE_CLUSTER_FLOW_SQL = """
WITH a AS (
  SELECT CASE WHEN series_id IS NOT NULL THEN series_id || '-S' || CAST(COALESCE(season_number, 1) AS VARCHAR)
              ELSE title_id END AS show_key, lower(trim(primary_genre)) AS g
  FROM title_catalog WHERE asset_type <> 'promo'),
gc AS (SELECT show_key, g, COUNT(*) AS n FROM a GROUP BY ALL),
genre AS (SELECT show_key, first(g ORDER BY n DESC, g) AS genre FROM gc GROUP BY show_key),
x AS (SELECT genre, cluster, COUNT(*) AS shows FROM clustering JOIN genre USING (show_key) GROUP BY ALL)
SELECT genre, cluster, shows, shows / SUM(shows) OVER (PARTITION BY genre) AS share_of_genre FROM x
"""
