"""Mixing of sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the text divided
by its present share.  A document's number of copies is a Poisson draw with
that mean, found by inverting the distribution at a uniform number hashed from
the document and the seed.  A draw needs no other row, so any task can make it
again with the same result, and sources of any size stay spread out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.rows import fields, packed

LARGEST_STEP = 500.0  # means beyond this are drawn as the sum of several draws


def poisson_count(uniform: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The smallest k whose cumulative Poisson probability exceeds ``uniform``; means up to ``LARGEST_STEP``."""
    k, term = np.zeros(len(mean), dtype=np.int64), np.exp(-mean)
    total, last = term.copy(), mean + 12 * np.sqrt(mean) + 40  # beyond lies less than a double can tell from one
    while (more := (uniform >= total) & (k < last)).any():
        k[more] += 1
        term[more] *= mean[more] / k[more]
        total[more] += term[more]
    return k


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Rows (source, rate).

    ``weights``: target share of the characters by source, in any unit; None
    weighs all sources alike.  Sources without a weight get rate 0.  The mix
    has ``epochs`` times the characters of ``docs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(F.length(F.coalesce(text_col, F.lit(""))) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        wanted = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["source"]), "left").select(
            sizes["source"], "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0) / (total["weight"] or math.inf)
    return sizes.select("source", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 0,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Copies of ``docs`` in random order, with ``copy`` counting those of a document from 0.

    A null source is a source of its own.  Rows that repeat an id and text get
    the same number of copies each.  A column called ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, epochs, source_col, text_col).withColumnRenamed("source", "known")
    own = [c for c in docs.columns if c != "copy"]

    @F.pandas_udf("int")
    def copies(draw: pd.Series, rate: pd.Series) -> pd.Series:
        rate, draw = rate.to_numpy(), draw.to_numpy().astype(np.uint64)
        steps = np.ceil(rate / LARGEST_STEP).astype(np.int64)  # by row, so that a draw doesn't depend on its neighbours
        total = np.zeros(len(rate), dtype=np.int64)
        for step in range(steps.max(initial=0)):
            more = steps > step
            bits = (draw + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            total[more] += poisson_count((bits[more] >> np.uint64(11)) / 2.0**53, rate[more] / steps[more])
        return pd.Series(total, dtype="int32")

    few = rates.limit(100_001).count() <= 100_000
    rows = packed(docs, source=source_col, draw=F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)),
                  place=F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col)))
    drawn = rows.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("known"))).withColumn("n", copies("draw", "rate"))
    return (drawn.select("doc", "place", F.explode(F.expr("if(n > 0, sequence(0, n - 1), array())")).alias("copy"))
            .withColumn("place", F.xxhash64("place", "copy"))
            .repartition("place").sortWithinPartitions("place").select(*fields(own), "copy"))
