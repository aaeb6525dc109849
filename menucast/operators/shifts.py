"""Weeks in which a series moved to another level of demand and stayed there.

Within a stretch of weeks, the sum of the counts so far is compared with what an even
level would have given by then. It strays furthest at the most likely shift. If it strays
further than chance allows, the stretch is cut there and both parts are searched in turn.
All series are searched together, and each round takes only the stretches that were just cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.operators.demand import SERIES

CHANCE_LIMIT = 1.358  # a steady level strays further in one of twenty series
MIN_WEEKS = 8


def cut_stretches(rows: DataFrame, min_weeks: int, limit: float) -> DataFrame:
    """``rows`` with ``cut``, the number of weeks before the shift in their stretch, null without one."""
    stretch = Window.partitionBy(*SERIES, "start")
    so_far = stretch.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks, seen = F.count(F.lit(1)).over(stretch), F.col("position") - F.col("start") + 1
    strays = F.abs(weeks * F.sum("total_orders").over(so_far) - seen * F.sum("total_orders").over(stretch))
    inside = (seen >= min_weeks) & (weeks - seen >= min_weeks)
    measured = rows.select(
        "*", weeks.alias("weeks"), F.stddev_pop("total_orders").over(stretch).alias("spread"),
        F.when(inside, F.struct(strays.alias("strays"), (-seen).alias("before"))).alias("place"))
    furthest = measured.withColumn("place", F.max("place").over(stretch))  # the earliest of equal ones
    by_chance = F.lit(limit) * F.pow("weeks", F.lit(1.5)) * F.col("spread")
    found = (F.col("place.strays") > 0) & (F.col("place.strays") >= by_chance)
    return furthest.select(*rows.columns, F.when(found, -F.col("place.before")).alias("cut"))


def demand_shifts(hist: DataFrame, min_weeks: int = MIN_WEEKS, limit: float = CHANCE_LIMIT) -> DataFrame:
    """One row per shift: the first week of the new level, and mean weekly demand before and after.

    ``hist`` holds zero-filled weekly ``counts`` per series. A level lasts at least ``min_weeks``; "before" and "after" reach
    to the neighbouring shifts or the ends of the history. A series that starts or stops selling shifts from or to about 0.
    """
    rows = hist.select(*SERIES, "weeks", F.posexplode("counts").alias("position", "total_orders")).select(
        *SERIES, F.get("weeks", F.col("position")).alias("week_starting"), "position", "total_orders", F.lit(0).alias("start"))
    levels = []
    while True:  # at most one round per ``min_weeks`` of history, as every cut leaves shorter stretches
        searched = cut_stretches(rows, min_weeks, limit).checkpoint()
        levels.append(searched.where("cut is null").groupBy(*SERIES, "start").agg(
            F.min("week_starting").alias("shift_week"), F.count(F.lit(1)).alias("weeks"), F.avg("total_orders").alias("level")))
        shifted = searched.where("cut is not null")
        if shifted.isEmpty():
            break
        second = F.col("position") >= F.col("start") + F.col("cut")
        rows = shifted.withColumn("start", (F.col("start") + F.when(second, F.col("cut")).otherwise(0)).cast("int")).drop("cut")
    in_order = Window.partitionBy(*SERIES).orderBy("start")
    return reduce(DataFrame.union, levels).select(
        *SERIES, "shift_week", F.lag("weeks").over(in_order).alias("weeks_before"), F.col("weeks").alias("weeks_after"),
        F.lag("level").over(in_order).alias("level_before"), F.col("level").alias("level_after")).where("weeks_before is not null")
