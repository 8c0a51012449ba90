"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Rows (u, v, low): each pair with the smallest v of its u, or u itself if that is smaller.

    The minimum is combined before the shuffle and has one row per node, so
    the join streams the pairs of a node with many neighbours.
    """
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("low")), "u").withColumn("low", F.least("low", "u"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, component) for every node with a link to another; component is the smallest node reachable.

    Alternates two rewriting steps until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to its smallest neighbour.  Both
    keep the components and turn each into a star around its smallest node in
    a number of steps that grows with the logarithm of its size.  Only sums
    and counts reach the driver.  Every step is written to the shared folder,
    so a lost executor costs one step at most.  Null nodes and loops carry no
    link.
    """
    folder = run_folder(edges.sparkSession, "components")
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = write_then_read(edges, f"{folder}/0")
    before, step = None, 0
    while True:
        tally = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tally == before:
            break
        before, step = tally, step + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = _smallest_neighbour(larger)
        edges = (smaller.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(smaller.select("u", F.col("low").alias("v"))).where("u > v").distinct())
        edges = write_then_read(edges, f"{folder}/{step}")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
