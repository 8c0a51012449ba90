"""The slate's predicted value per month, set against the churn of the same months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_DAYS, EVERGREEN_DAYS = 60, 1095
MIN_VALUE = 0.01
# Last tenure month of each group, and the name of the group.
TENURE_GROUPS = [(1, "Month 1"), (2, "Month 2"), (3, "Month 3"), (6, "Month 4-6"), (12, "Month 7-12")]
LATER, EVERYONE = "Month 13+", "ALL"


def show_day_values(hours_by_day: DataFrame, evergreen: DataFrame) -> DataFrame:
    """(show_key, local_date, value): hours per subscriber of a show's first 60 days, spread evenly.

    Each day gets a sixtieth.  Evergreen shows keep adding it for three years.
    Shows below ``MIN_VALUE`` or not yet observed for 60 days are left out.
    """
    seen = hours_by_day.filter(F.col("day").isin(0, VALUE_DAYS - 1)).groupBy("show_key").agg(
        F.max(F.when(F.col("day") == 0, F.col("local_date"))).alias("launch_date"),
        F.max(F.when(F.col("day") == VALUE_DAYS - 1, F.col("hours_per_sub"))).alias("total"))
    days = F.when(F.col("lasting"), EVERGREEN_DAYS).otherwise(VALUE_DAYS)
    return (seen.filter(F.col("launch_date").isNotNull() & (F.col("total") >= MIN_VALUE))
            .join(evergreen.select("show_key", F.lit(True).alias("lasting")), "show_key", "left")
            .select("show_key", "launch_date", "total", F.explode(F.sequence(F.lit(0), days - 1)).alias("day"))
            .select("show_key", F.date_add("launch_date", F.col("day")).alias("local_date"),
                    (F.col("total") / VALUE_DAYS).alias("value")))


def label_months(day_values: DataFrame, first_date, last_date) -> DataFrame:
    """(month, value, label) of each whole month between two dates.

    The third of the months with most value is 'Retention', the third with
    least is 'Churn', the rest 'Norm'.
    """
    spark = day_values.sparkSession
    months = (spark.range(1).select(F.explode(F.sequence(F.trunc(F.lit(first_date), "month"), F.lit(last_date),
                                                         F.expr("interval 1 month"))).alias("month"))
              .filter((F.col("month") >= F.lit(first_date)) & (F.last_day("month") <= F.lit(last_date))))
    sums = day_values.groupBy(F.trunc("local_date", "month").alias("month")).agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.orderBy(F.desc("value"), "month"))  # a few dozen months
    third = F.floor(F.count(F.lit(1)).over(Window.partitionBy()) / 3)
    # Rounded, as sums of equal values may differ in the last digit.
    valued = months.join(sums, "month", "left").select("month", F.round(F.coalesce("value", F.lit(0.0)), 12).alias("value"))
    return valued.select("month", "value", place.alias("place"), third.alias("third"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n")).select(
        "month", "value", F.when(F.col("place") <= F.col("third"), "Retention")
        .when(F.col("place") > F.col("n") - F.col("third"), "Churn").otherwise("Norm").alias("label"))


def tenure_group() -> Column:
    name = F.when(F.col("tenure") > TENURE_GROUPS[-1][0], LATER)
    for last, group in reversed(TENURE_GROUPS):
        name = F.when(F.col("tenure") <= last, group).otherwise(name)
    return name


def value_churn_backtest(months: DataFrame, periods: DataFrame) -> DataFrame:
    """Per tenure group: correlation of monthly value and churn, and the mean churn of each kind of month.

    A month's churn is the share of the periods ending in it that end in a
    cancellation, 0 if none ends.
    """
    counts = (periods.filter(F.col("cycle_expire").isNotNull())
              .select(F.trunc("cycle_expire", "month").alias("month"), "is_cancel",
                      F.explode(F.array(F.lit(EVERYONE), tenure_group())).alias("tenure_group"))
              .groupBy("month", "tenure_group").agg(F.sum("is_cancel").alias("cancels"), F.count(F.lit(1)).alias("periods")))
    groups = F.array(*[F.lit(g) for g in (*[name for _, name in TENURE_GROUPS], LATER, EVERYONE)])
    rates = (months.withColumn("tenure_group", F.explode(groups)).join(counts, ["month", "tenure_group"], "left")
             .withColumn("rate", F.coalesce(F.col("cancels") / F.col("periods"), F.lit(0.0))))
    varies = (F.min("value") < F.max("value")) & (F.min("rate") < F.max("rate"))
    return rates.groupBy("tenure_group").agg(
        F.when(varies, F.corr("value", "rate")).alias("correlation"),
        *[F.avg(F.when(F.col("label") == kind, F.col("rate"))).alias(f"churn_{kind.lower()}") for kind in ("Retention", "Norm", "Churn")])


VALUE_CHURN_BACKTEST_SQL = """
WITH h AS ({hours}), e AS ({evergreen}),
s AS (SELECT a.show_key, a.local_date AS launch_date, b.hours_per_sub / 60 AS value,
             CASE WHEN e.show_key IS NULL THEN 60 ELSE 1095 END AS days
      FROM h a JOIN h b USING (show_key) LEFT JOIN e USING (show_key) WHERE a.day = 0 AND b.day = 59 AND b.hours_per_sub >= 0.01),
d AS (SELECT date_trunc('month', launch_date + CAST(i AS INTEGER)) AS month, SUM(value) AS value
      FROM s, range(1095) r(i) WHERE i < days GROUP BY 1),
b AS (SELECT MIN(local_date) AS lo, MAX(local_date) AS hi FROM heartbeats),
m AS (SELECT month, ROUND(COALESCE(value, 0), 12) AS value
      FROM (SELECT CAST(unnest(generate_series(date_trunc('month', lo), hi, INTERVAL 1 MONTH)) AS DATE) AS month, lo, hi FROM b)
      LEFT JOIN d USING (month) WHERE month >= lo AND last_day(month) <= hi),
k AS (SELECT month, value, row_number() OVER (ORDER BY value DESC, month) AS place, COUNT(*) OVER () AS n FROM m),
l AS (SELECT month, value, CASE WHEN place <= n // 3 THEN 'R' WHEN place > n - n // 3 THEN 'C' ELSE 'N' END AS label FROM k),
p AS (SELECT date_trunc('month', cycle_expire) AS month, is_cancel, CASE WHEN tenure <= 3 THEN 'Month ' || tenure
        WHEN tenure <= 6 THEN 'Month 4-6' WHEN tenure <= 12 THEN 'Month 7-12' ELSE 'Month 13+' END AS g FROM ({periods})),
c AS (SELECT month, g, AVG(is_cancel) AS rate FROM (SELECT * FROM p UNION ALL SELECT month, is_cancel, 'ALL' FROM p) GROUP BY 1, 2),
g AS (SELECT unnest(['Month 1', 'Month 2', 'Month 3', 'Month 4-6', 'Month 7-12', 'Month 13+', 'ALL']) AS g),
r AS (SELECT g, l.*, COALESCE(rate, 0) AS rate FROM g CROSS JOIN l LEFT JOIN c USING (month, g))
SELECT g AS tenure_group, CASE WHEN MIN(value) < MAX(value) AND MIN(rate) < MAX(rate) THEN corr(value, rate) END AS correlation,
       AVG(rate) FILTER (label = 'R') AS churn_retention, AVG(rate) FILTER (label = 'N') AS churn_norm,
       AVG(rate) FILTER (label = 'C') AS churn_churn
FROM r GROUP BY 1
"""
