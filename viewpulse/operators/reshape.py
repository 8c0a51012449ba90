"""Long tables made wide, whole or page by page, and values placed on a learned scale."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def days_as_columns(rows: DataFrame, value: str, days: Iterable[int], key: str = "show_key") -> DataFrame:
    """One row per ``key`` with the mean of ``value`` on each day as ``day_01``, ``day_02`` ...; null without any."""
    days = list(days)
    wide = rows.filter(F.col("day").isin(days)).groupBy(key).pivot("day", days).agg(F.avg(value))
    return wide.select(key, *[F.col(f"`{day}`").alias(f"day_{day:02d}") for day in days])


def pivot_page(rows: DataFrame, row: str, column: str, value: str, row_page: int = 0, column_page: int = 0,
               page_rows: int = 50, page_columns: int = 20) -> DataFrame:
    """One page of the wide table: (row, column_name_1 ...) for the ranks of this page.

    Rows and columns are ranked by name.  Only the names of one page of
    columns reach the driver, and only the cells of the page are made wide.
    """
    def page(name: str, number: int, size: int) -> DataFrame:
        place = F.row_number().over(Window.orderBy(name)) - 1
        return rows.select(name).distinct().withColumn("place", place).filter(
            (F.col("place") >= number * size) & (F.col("place") < (number + 1) * size)).drop("place")

    columns = [r[0] for r in page(column, column_page, page_columns).orderBy(column).collect()]
    cells = rows.filter(F.col(column).isin(columns)).groupBy(row).pivot(column, columns).agg(F.sum(value))
    return page(row, row_page, page_rows).join(cells, row, "left").orderBy(row)


def learn_scale(values: DataFrame, value: str = "value") -> DataFrame:
    """Rows (value, least, greatest): the positions, from 0 to 1, that each distinct value takes among all in order."""
    counts = values.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("value"))
    total = F.sum("n").over(Window.partitionBy()) - 1
    return counts.select("value", ((upto - F.col("n")) / total).alias("least"), ((upto - 1) / total).alias("greatest"))


def on_scale(value: str | Column, scale: DataFrame) -> Column:
    """The place of a value on a learned scale, between its neighbours where it is new; null if the scale has one value or none."""
    marks = np.array(sorted(map(tuple, scale.select("value", "least", "greatest").collect())), dtype=float).reshape(-1, 3)

    @F.arrow_udf("double")
    def place(column: pa.Array) -> pa.Array:
        x = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
        if len(marks) < 2:
            return pa.nulls(len(x), pa.float64())
        known, least, greatest = marks.T
        at = np.clip(np.searchsorted(known, x), 1, len(known) - 1)
        share = (x - known[at - 1]) / (known[at] - known[at - 1])
        found = greatest[at - 1] + share * (least[at] - greatest[at - 1])
        same = np.searchsorted(known, x).clip(0, len(known) - 1)
        found = np.where(known[same] == x, (least[same] + greatest[same]) / 2, found)
        found = np.where(x <= known[0], 0.0, np.where(x >= known[-1], 1.0, found))
        return pa.array(found, mask=np.isnan(x))

    return place(value)
