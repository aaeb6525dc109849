"""Visits: purchases of one shopper that follow each other closely.

Time is cut into spans as long as the pause that ends a visit. No visit can end inside a span, so purchases
are first summed up per shopper and span. A shared till with a large part of all purchases is then no more than its spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.functions.numeric import MONEY_TOTAL

VISIT_PAUSE_MINUTES = 180  # purchases of one meal time belong together


def shopping_visits(clean: DataFrame, pause_minutes: int = VISIT_PAUSE_MINUTES) -> DataFrame:
    """One row per visit: its number for the shopper, first and last purchase, and what was bought.

    A purchase ``pause_minutes`` or more after the one before starts a new visit. Repeated
    rows count as often as they occur; purchases without a shopper or a time belong to no visit.
    """
    pause = pause_minutes * 60 * 1_000_000
    micros = F.unix_micros("event_time")
    spans = clean.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "user_id", F.floor(micros / pause).alias("span")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").alias("quantity"), F.sum("total_spent").alias("spent"))
    in_order = Window.partitionBy("user_id").orderBy("span")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = spans.withColumn("starts", F.when(waited < pause, 0).otherwise(1))
    return starts.withColumn("visit", F.sum("starts").over(in_order)).groupBy("user_id", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("purchases").alias("purchases"),
        F.sum("quantity").alias("quantity"), F.sum("spent").cast(MONEY_TOTAL).alias("total_spent"))
