"""Credits from a vendor's filmography file: one JSON line per person, plain or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.sinks import write_then_read

BAD_LINE = "_bad_line"
PERSON = f"nameId string, filmography array<struct<titleId: string, category: string, billing: int>>, {BAD_LINE} string"


def load_filmography(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Store and return one row per person, title and category, with the least billing (null if none has one).

    Lines that don't parse are stored in ``rejected_lines``.  People without
    a filmography give no row; repeated lines change nothing.
    """
    lines = spark.read.text(path).select("value", F.from_json("value", PERSON, {"columnNameOfCorruptRecord": BAD_LINE}).alias("person"))
    bad = F.col("person").isNull() | F.col(f"person.{BAD_LINE}").isNotNull()
    write_then_read(lines.filter(bad & (F.trim("value") != "")).select("value"), f"{out_dir}/rejected_lines")
    credits = (lines.filter(~bad).select(F.col("person.nameId").alias("name_id"), F.inline("person.filmography"))
               .groupBy("name_id", F.col("titleId").alias("title_id"), "category").agg(F.min("billing").alias("billing")))
    return write_then_read(credits, f"{out_dir}/credits")
