"""Forecasts for series that sell too rarely to fit a model.

The size of a sale and the chance of one are smoothed apart from each other: a
week without sales lowers the chance but says nothing about the size. Each
series is one fold over its weekly counts, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.operators.demand import SERIES

SMOOTHING = 0.1


def intermittent_demand(hist: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Expected weekly demand of every series of ``hist``: the size of its sales times the chance of a week with sales.

    Counts from the first week with sales on. Size and chance start at their means and
    move by ``smoothing`` of the way towards each new week.
    """
    first = F.array_position(F.transform("counts", lambda c: c > 0), True).cast("int")
    seen = hist.where(F.col("nonzero_weeks") > 0).select(
        *SERIES, "weeks", "nonzero_weeks", "counts", F.slice("counts", first, F.size("counts")).alias("since"))
    start = F.struct(
        (F.aggregate("since", F.lit(0).cast("bigint"), lambda total, c: total + c) / F.col("nonzero_weeks")).alias("size"),
        (F.col("nonzero_weeks") / F.size("since")).alias("chance"))

    def towards(value: Column, target: Column) -> Column:
        return value + (target - value) * F.lit(smoothing)

    def week(at: Column, count: Column) -> Column:
        sold = count > 0
        return F.struct(
            F.when(sold, towards(at["size"], count.cast("double"))).otherwise(at["size"]).alias("size"),
            towards(at["chance"], F.when(sold, F.lit(1.0)).otherwise(F.lit(0.0))).alias("chance"))

    last_sale = F.array_max(F.transform("counts", lambda c, i: F.when(c > 0, F.get("weeks", i))))
    return seen.select(*SERIES, "nonzero_weeks", last_sale.alias("last_sale_week"), F.aggregate("since", start, week).alias("end")).select(
        *SERIES, "nonzero_weeks", "last_sale_week", F.col("end.size").alias("size"), F.col("end.chance").alias("chance"),
        (F.col("end.size") * F.col("end.chance")).alias("weekly_forecast"))
