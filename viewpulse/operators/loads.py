"""Incremental loads: a resumable monthly backfill, the active base, an idempotent period upsert, a file export.

A rerun adds or replaces only what is missing or recomputed, which is what
makes a restart safe.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import qualified_play
from viewpulse.operators.churn import PERIOD_KEY, clean_periods, collapse_extract
from viewpulse.operators.reach import missing_active_cells
from viewpulse.operators.views import unique_reports
from viewpulse.sources.sinks import append_table, read_if_stored, write_table, write_then_read


# -- hours backfill ------------------------------------------------------------------------

def subscribed_views(heartbeats: DataFrame, cycles: DataFrame) -> DataFrame:
    """Qualified views of accounts inside one of their billing periods; repeated reports are still in.

    Periods grow with the accounts but take little room in their files, so they
    are merged with the views at any size rather than broadcast.
    """
    views = heartbeats.filter(qualified_play()).select("heartbeat_id", "user_id", "title_id", "local_date", "play_seconds")
    periods = cycles.select("user_id", "cycle_start", "cycle_expire").hint("merge")
    inside = ((views["local_date"] >= periods["cycle_start"])
              & (periods["cycle_expire"].isNull() | (views["local_date"] <= periods["cycle_expire"])))
    return views.join(periods, (views["user_id"] == periods["user_id"]) & inside, "left_semi")


def hours_by_date_asset(views: DataFrame) -> DataFrame:
    """Hours and distinct viewers per (local_date, title_id), each report counted once."""
    per_user = unique_reports(views).groupBy("local_date", "title_id", "user_id").agg(F.sum("play_seconds").alias("s"))
    return per_user.groupBy("local_date", "title_id").agg(
        (F.sum("s") / 3600.0).alias("hours"), F.count(F.lit(1)).cast("bigint").alias("viewers"))


def missing_dates(spark: SparkSession, heartbeats: DataFrame, target: str) -> list:
    """Dates with reports that the target table does not hold yet, in order; periods are not looked at."""
    have = read_if_stored(spark, target)
    wanted = heartbeats.filter(qualified_play()).select("local_date").distinct()
    if have is not None:
        wanted = wanted.join(have.select("local_date").distinct(), "local_date", "left_anti")
    return sorted(r.local_date for r in wanted.collect())


def backfill_hours(spark: SparkSession, heartbeats: DataFrame, cycles: DataFrame, target: str,
                   max_months: int | None = None) -> list:
    """Write hours by date and asset for the dates the target lacks, one month per write.

    Each month is one job that reads its own dates and the billing periods
    that touch them, and writes the dates as partitions; a rerun (after
    a stop or a crash) starts again at the first missing date and never
    rewrites a date that is already there.  Returns the months written.
    """
    dates = missing_dates(spark, heartbeats, target)
    months: dict[datetime.date, list] = {}
    for d in dates:
        months.setdefault(d.replace(day=1), []).append(d)
    done = []
    for month in sorted(months)[:max_months]:
        first, last = months[month][0], months[month][-1]
        periods = cycles.filter((F.col("cycle_start") <= F.lit(last))
                                & (F.col("cycle_expire").isNull() | (F.col("cycle_expire") >= F.lit(first))))
        # Filtered before repeats are removed, so the dates reach the scan.
        part = subscribed_views(heartbeats, periods).filter(F.col("local_date").isin(months[month]))
        write_table(hours_by_date_asset(part), target, ["local_date"])
        done.append(month)
    return done


# -- active base ---------------------------------------------------------------------------

ACTIVE_BASE_SCHEMA = "start_date date, day int, new_users bigint, cumulative_users bigint"


def extend_active_base(heartbeats: DataFrame, store: str) -> DataFrame:
    """Append the cells that the active base at ``store`` lacks; returns the whole stored base.

    Equals a full computation as long as later loads bring later dates only.
    """
    spark = heartbeats.sparkSession
    stored = read_if_stored(spark, store)
    if stored is None:
        stored = spark.createDataFrame([], ACTIVE_BASE_SCHEMA)
    append_table(missing_active_cells(heartbeats, stored), store)
    return spark.read.schema(ACTIVE_BASE_SCHEMA).parquet(store)


# -- period upsert -------------------------------------------------------------------------

STORE_BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("sub_id"), F.lit(STORE_BUCKETS)).cast("int")


def merge_extract(spark: SparkSession, extract: DataFrame, store: str) -> None:
    """Upsert an extract of billing rows into the period store at ``store``.

    The store keeps the collapsed state of every (sub_id, cycle_start): the
    greatest value per field, which merges the same way whatever the order or
    repetition of extracts, partitioned by a bucket of sub_id.  Only the
    buckets the extract touches are rebuilt: the new state is written beside
    the table first, then the buckets are replaced from it.  A failed run
    leaves the old buckets or the new ones in place; running it again finishes
    the work.
    """
    incoming = collapse_extract(extract).withColumn("bucket", _bucket())
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    old = read_if_stored(spark, f"{store}/state")
    rows = incoming
    if old is not None:
        rows = rows.unionByName(old.filter(F.col("bucket").isin(touched)))
    merged = rows.groupBy(*PERIOD_KEY, "bucket").agg(
        *[F.max(c).alias(c) for c in ("user_id", "provider", "tenure", "sub_number", "cycle_expire", "is_cancel",
                                      "is_voluntary", "free_trial")])
    write_table(write_then_read(merged, f"{store}/_staging-{uuid.uuid4().hex}"), f"{store}/state", ["bucket"])


def merge_extracts(spark: SparkSession, extracts: list[DataFrame], store: str) -> DataFrame:
    """Upsert billing extracts one after another into the store; returns its clean periods."""
    for extract in extracts:
        merge_extract(spark, extract, store)
    return read_periods(spark, store)


def read_periods(spark: SparkSession, store: str) -> DataFrame:
    """The clean periods of the store.

    Which periods are kept follows from the whole state, so a later extract
    can also remove one, for instance by shortening it.
    """
    return clean_periods(spark.read.parquet(f"{store}/state"))


# -- forecast export -----------------------------------------------------------------------

def forecast_rows(forecast: DataFrame, pct: DataFrame) -> DataFrame:
    """Actual percent actives per show and day (null where the base is empty), plus forecasts
    for days without an actual."""
    actual = pct.select(
        "show_key", F.col("day").cast("int").alias("day"), F.lit("actual").alias("kind"),
        F.col("pct_actives").alias("value"))
    predicted = forecast.filter(F.col("prediction").isNotNull()).select(
        "show_key", F.col("to_day").cast("int").alias("day"), F.lit("forecast").alias("kind"),
        F.col("prediction").alias("value"))
    predicted = predicted.join(actual.select("show_key", "day"), ["show_key", "day"], "left_anti")
    return actual.unionByName(predicted)


def export_csv(rows: DataFrame, root: str, run_date: datetime.date) -> str:
    """Write delimited text with a header (nulls as empty fields) to ``root/run_date=...``, replaced on rerun."""
    path = f"{root}/run_date={run_date.isoformat()}"
    rows.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", "") \
        .csv(path)
    return path


# Independent SQL (DuckDB) of the backfill's final table.
HOURS_BACKFILL_SQL = """
WITH v AS (SELECT DISTINCT heartbeat_id, user_id, title_id, local_date, play_seconds FROM heartbeats
           WHERE lower(trim(video_type)) = 'main' AND play_seconds >= 120 AND title_id IS NOT NULL),
s AS (SELECT * FROM v WHERE EXISTS (
        SELECT 1 FROM subscription_cycles c WHERE c.user_id = v.user_id AND c.cycle_start <= v.local_date
          AND (c.cycle_expire IS NULL OR v.local_date <= c.cycle_expire)))
SELECT local_date, title_id, SUM(play_seconds) / 3600.0 AS hours, COUNT(DISTINCT user_id) AS viewers
FROM s GROUP BY ALL
"""
