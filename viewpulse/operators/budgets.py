"""Choice of title counts per pillar and value tier within a budget, by dynamic programming.

The kinds of title are taken in one after the other.  After each kind only the
best plan for every amount spent is kept, since a plan that costs the same and
adds less can't become the better one.  So the work grows with the number of
kinds and amounts, not with the number of plans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read

STEPS = 2000  # amounts that a budget is divided into; costs are rounded up to them


def best_plans(spark: SparkSession, kinds: list[dict], budget: float, discount: float, steps: int = STEPS) -> DataFrame:
    """For each amount up to ``budget`` the plan that adds most: rows (spent, added_hours, titles).

    ``kinds``: dicts (pillar, medal, cost, hours).  The n-th title of a kind
    adds ``discount`` ^ (n - 1) times its hours.  There is no limit to the
    titles of a kind but the budget.  ``titles`` lists (pillar, medal,
    titles) of the kinds chosen.
    """
    step, folder = budget / steps, run_folder(spark, "budget-plans")
    schema = "array<struct<pillar: string, medal: string, titles: int>>"
    plans = spark.range(1).select(F.lit(0).alias("spent"), F.lit(0.0).alias("added_hours"), F.array().cast(schema).alias("titles"))
    useful = [k for k in kinds if k["cost"] > 0 and k["hours"] > 0 and budget > 0]
    for i, kind in enumerate(sorted(useful, key=lambda k: (k["pillar"], k["medal"]))):
        units = max(1, math.ceil(kind["cost"] / step - 1e-9))
        more = plans.withColumn("n", F.explode(F.sequence(F.lit(0), F.expr(f"cast(({steps} - spent) div {units} as int)"))))
        added = F.col("added_hours") + kind["hours"] * (F.col("n") if discount == 1 else (1 - F.pow(F.lit(discount), "n")) / (1 - discount))
        chosen = F.when(F.col("n") > 0, F.concat("titles", F.array(F.struct(F.lit(kind["pillar"]).alias("pillar"), F.lit(kind["medal"]).alias("medal"),
                                                                            F.col("n").alias("titles"))))).otherwise(F.col("titles"))
        more = more.select((F.col("spent") + F.col("n") * units).cast("int").alias("spent"), added.alias("added_hours"), chosen.alias("titles"))
        best = more.groupBy("spent").agg(F.max(F.struct("added_hours", "titles")).alias("best"))
        plans = write_then_read(best.select("spent", "best.added_hours", "best.titles"), f"{folder}/{i}")
    return plans.withColumn("spent", F.col("spent") * step)


def accounts_saved(added: Column, groups: list[dict]) -> Column:
    """Accounts that stay when ``added`` hours join the mean viewing of each group, on the group's fitted churn curve.

    ``groups``: dicts (subs, mean_hours, a, b, c) with churn = a * exp(b * hours) + c.
    """
    saved = F.lit(0.0)
    for g in groups:
        saved = saved + F.lit(float(g["subs"] * g["a"])) * (math.exp(g["b"] * g["mean_hours"]) - F.exp(g["b"] * (g["mean_hours"] + added)))
    return saved
