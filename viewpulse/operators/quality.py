"""Data-quality reports over raw tables.

A report is one aggregation pass: every column's null count is a
conditional sum, and the overall scope comes from the same pass through a
rollup on the scope column, so the table is scanned once and only one tiny
partial row per scope and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_SCOPE = "ALL"


def null_shares(df: DataFrame, scope_col: str) -> DataFrame:
    """Per scope ('ALL' and each value of ``scope_col``) and column: rows, nulls and their share."""
    columns = df.columns
    sums = [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"n_{i}")
            for i, c in enumerate(columns)]
    per_scope = df.rollup(scope_col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                         F.grouping(scope_col).alias("is_all"), *sums)
    scoped = per_scope.select(
        F.when(F.col("is_all") == 1, F.lit(ALL_SCOPE)).otherwise(F.col(scope_col).cast("string")).alias("scope"),
        "rows", *[F.col(f"n_{i}") for i in range(len(columns))])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
                      for i, c in enumerate(columns)])
    return scoped.select("scope", "rows", F.inline(pairs)).select(
        "scope", "column_name", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_share"))


HEARTBEAT_COLUMNS = ["heartbeat_id", "user_id", "profile_id", "title_id", "series_id", "request_ts", "ingest_ts",
                     "local_date", "play_seconds", "stream_type", "video_type", "device", "user_agent", "country"]

# Independent SQL (DuckDB) of the heartbeat report.
NULL_SHARE_REPORT_SQL = "WITH s AS (\n" + "\nUNION ALL\n".join(
    f"SELECT 'ALL' AS scope, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls FROM heartbeats"
    f"\nUNION ALL SELECT device, '{c}', COUNT(*), COUNT(*) - COUNT({c}) FROM heartbeats GROUP BY device"
    for c in HEARTBEAT_COLUMNS) + "\n)\nSELECT scope, column_name, rows, nulls, nulls / rows AS null_share FROM s"
