"""Overlapping date intervals: what is open on each day, without a row per interval and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_stretches(intervals: DataFrame, keys: list[str], start: str, n_days: str, values: list[str]) -> DataFrame:
    """Stretches of days on which the same intervals of a group are open.

    An interval opens on the date ``start`` and stays open for ``n_days`` days; those below 1 are
    ignored. Returns ``keys, first_day, n_days`` and, under their own names, the sums of
    ``values`` over the open intervals. Days without an open interval have no stretch.

    Each interval becomes two events, one that adds its values and one that takes them away
    again. Events are summed per group and day first, so a group of any size reaches the running
    sum as one row per calendar day at most. Values should be integers or decimals: sums of
    floating-point numbers don't return to zero exactly.
    """
    opened = intervals.where(F.col(n_days) > 0).select(
        *keys, F.col(start).alias("_from"), F.date_add(start, F.col(n_days)).alias("_to"), *values, F.lit(1).alias("_open"))
    sums = [*values, "_open"]
    events = opened.select(*keys, F.explode(F.array(
        F.struct(F.col("_from").alias("first_day"), *[F.col(v).alias(v) for v in sums]),
        F.struct(F.col("_to").alias("first_day"), *[(-F.col(v)).alias(v) for v in sums]))).alias("e")).select(*keys, "e.*")
    days = events.groupBy(*keys, "first_day").agg(*[F.sum(v).alias(v) for v in sums])
    order = Window.partitionBy(*keys).orderBy("first_day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.select(*keys, "first_day", F.datediff(F.lead("first_day").over(order), "first_day").alias("n_days"),
                        *[F.sum(v).over(running).alias(v) for v in sums])
            .where(F.col("_open") > 0).drop("_open"))
