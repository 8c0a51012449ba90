"""Exact positions of rows in a total order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.sources.sinks import write_then_read


def ranked(rows: DataFrame, group: str, order: list[str], path: str, name: str = "rank") -> DataFrame:
    """``rows`` with their position within ``group``, from 0, in the order of the columns ``order``.

    ``group`` must not be null.  The rows are dealt out by ranges of all these
    columns, sorted in their range and stored at ``path``, a new shared
    folder.  Only the sizes of the ranges are then summed up, so neither a
    large group nor a repeated value lands in one task.  Storing the ranges
    keeps positions the same for all that reads them, also after a lost task.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at"))
    placed = write_then_read(placed, path)
    parts = placed.groupBy(group, "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, [group, "_range"]).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
