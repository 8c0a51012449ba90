"""Writers for job outputs.

Outputs are Parquet folders.  Partitioned outputs replace only the partitions
that the new rows fall in.  The mode is set on each write, so it holds in any
session, whatever its own default.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, optionally partitioned; returns the path.

    Rows of one partition are brought together first, so that not every task
    writes a file for every partition; a partition with many rows is still
    spread over several tasks.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the Parquet table at ``path``."""
    return write_table(df, path, partition_by, mode="append")


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first load."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # a damaged table must not be taken for a new one
            raise
        return None


def write_then_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the job's table at ``path`` and return the stored table (same columns and types).

    Reading the stored table back cuts the lineage: whatever runs on the
    result reads files instead of recomputing the job.
    """
    schema = df.schema
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(schema).parquet(path).select(*schema.names)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of each write or other action as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, so
    that a job of many steps may hold the files of all of them on disk.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
