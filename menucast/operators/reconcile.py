"""Forecasts of items and of their place's total, brought to agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(base: Column) -> Column:
    """Negative and NaN forecasts count as 0."""
    return F.greatest(F.nanvl(base, F.lit(0.0)), F.lit(0.0))


def reconciled_forecasts(items: DataFrame, totals: DataFrame) -> DataFrame:
    """Item rows and total rows (null item_id) of each place and step, with ``reconciled`` items that add up to the total.

    ``items`` holds place_id, item_id, step and base; ``totals`` place_id, step and base. The total becomes the mean of
    its own forecast and the sum over the items, or that sum where it has no forecast. The items share
    it in proportion to their forecasts, evenly if all are 0.
    """
    items = items.withColumn("base", usable(F.col("base")))
    sums = items.groupBy("place_id", "step").agg(F.sum("base").alias("items_base"), F.count("*").alias("items"))
    agreed = sums.join(totals.select("place_id", "step", usable(F.col("base")).alias("total_base")), ["place_id", "step"], "left").withColumn(
        "total", F.coalesce((F.col("total_base") + F.col("items_base")) / 2, "items_base"))
    share = F.when(F.col("items_base") > 0, F.col("base") / F.col("items_base")).otherwise(F.lit(1.0) / F.col("items"))
    return items.join(agreed, ["place_id", "step"]).select(
        "place_id", "item_id", "step", "base", (F.col("total") * share).alias("reconciled")).unionByName(agreed.select(
            "place_id", F.lit(None).cast("bigint").alias("item_id"), "step", F.col("total_base").alias("base"), F.col("total").alias("reconciled")))
