"""Exact ranks and order statistics of one numeric column, without a global sort window.

A window with no partition key runs in a single task.  Here the values are
first reduced to a histogram (value -> count; map-side combine folds a hot
value into one row early), the distinct values are cut into ranges by
approximate quantiles, and running counts are taken per range.  Only the
per-range totals (at most ``RANGES`` rows) need one ordered pass.  The
result is exact: approximate quantiles only decide which range a value
goes to, never its rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 512


def value_histogram(df: DataFrame, value: str, extra: dict | None = None) -> DataFrame:
    """Distinct non-null values with ``cnt`` and extra sums, e.g. ``{'cancels': col}``."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, col in (extra or {}).items():
        aggs.append(F.sum(col).alias(name))
    return df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(*aggs)


def ranked_histogram(hist: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Add ``below`` (rows with a smaller value) and ``n`` (all rows) to a histogram.

    ``hist`` has distinct ``value`` and ``cnt``.
    """
    probs = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    # The range cut points (at most ``ranges`` values) become a constant array.
    cuts = hist.agg(F.array_distinct(F.percentile_approx("value", probs, 4 * ranges)).alias("cuts")).first()["cuts"]
    cut_array = F.array(*[F.lit(c) for c in (cuts or [])]) if cuts else F.array().cast("array<double>")
    with_range = hist.withColumn("rng", F.size(F.filter(cut_array, lambda c: c < F.col("value"))))
    in_range = Window.partitionBy("rng").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = with_range.withColumn("below_in_range", F.coalesce(F.sum("cnt").over(in_range), F.lit(0)))
    totals = with_range.groupBy("rng").agg(F.sum("cnt").alias("range_cnt"))
    ordered = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "rng", F.coalesce(F.sum("range_cnt").over(ordered), F.lit(0)).alias("offset"),
        F.sum("range_cnt").over(Window.partitionBy()).alias("n"))
    return (local.join(F.broadcast(offsets), "rng")
            .withColumn("below", (F.col("offset") + F.col("below_in_range")).cast("bigint"))
            .withColumn("n", F.col("n").cast("bigint"))
            .drop("rng", "below_in_range", "offset"))


def order_statistics(ranked: DataFrame, positions: DataFrame) -> DataFrame:
    """Value at each 0-based ``pos`` of the sorted column (``positions`` is small).

    A position p falls on the value whose rows occupy [below, below + cnt).
    """
    wanted = sorted({int(r.pos) for r in positions.collect()})
    if not wanted:
        return ranked.sparkSession.createDataFrame([], "pos bigint, value double")
    pos = F.array(*[F.lit(p).cast("bigint") for p in wanted])
    held = F.filter(pos, lambda p: (p >= F.col("below")) & (p < F.col("below") + F.col("cnt")))
    return ranked.select("value", F.explode(held).alias("pos")).select("pos", "value")


def interpolated_quantiles(ranked: DataFrame, probs: DataFrame) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (numpy's default rule).

    ``probs`` has ``i`` and ``p`` (a small table); returns ``i``, ``p``, ``q``.
    """
    n = ranked.agg(F.max("n")).first()[0] or 0
    spots = (probs.withColumn("n", F.lit(n).cast("bigint"))
             .withColumn("h", F.col("p") * (F.col("n") - 1))
             .withColumn("lo_pos", F.floor("h").cast("bigint"))
             .withColumn("hi_pos", F.least(F.ceil("h"), F.col("n") - 1).cast("bigint")))
    positions = (spots.select(F.col("lo_pos").alias("pos"))
                 .union(spots.select(F.col("hi_pos").alias("pos"))).distinct())
    stats = order_statistics(ranked, positions)
    lo = stats.select(F.col("pos").alias("lo_pos"), F.col("value").alias("lo_v"))
    hi = stats.select(F.col("pos").alias("hi_pos"), F.col("value").alias("hi_v"))
    interp = F.col("lo_v") + (F.col("h") - F.col("lo_pos")) * (F.col("hi_v") - F.col("lo_v"))
    return spots.join(lo, "lo_pos").join(hi, "hi_pos").select("i", "p", interp.alias("q"))
