"""Counting what is open at each day from the ends of spans.

A span that is open from ``start`` up to, not including, ``end`` adds its amounts
on its first day and takes them away on its end day. A running total of these
changes gives every day's state without making a row per span and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def span_ends(spans: DataFrame, by: list[str], start: str, end: str, amount: Column) -> DataFrame:
    """Per ``by`` and ``day``, the ``change`` of the open amount. A span whose
    ``end`` is NULL stays open."""
    ends = F.array(F.struct(F.col(start).alias("day"), amount.alias("change")),
                   F.struct(F.col(end).alias("day"), (-amount).alias("change")))
    return (spans.select(*by, F.explode(ends).alias("e")).where(F.col("e")["day"].isNotNull())
            .groupBy(*by, F.col("e")["day"].alias("day")).agg(F.sum(F.col("e")["change"]).alias("change"))
            .where(F.col("change") != 0))


def running(by: list[str]) -> Window:
    """Rows of one group up to the current day."""
    return Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def merged_ends(ends: DataFrame, by: list[str]) -> DataFrame:
    """Count each group once while any of its spans is open: from the rows of
    :func:`span_ends`, keep +1 where its first opens and -1 where its last closes."""
    now = F.sum("change").over(running(by))
    return (ends.withColumn("_open", now)
            .withColumn("change", (F.col("_open") > 0).cast("int")
                        - (F.col("_open") - F.col("change") > 0).cast("int"))
            .where(F.col("change") != 0).drop("_open"))
