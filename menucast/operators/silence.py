"""Silences: times in which a place has had no order for a number of days.

Times are cut into spans as long as the shortest silence. No silence fits inside
one span, so the first and the last order of each span are all that is needed
to find every silence. They can be kept up to date in any order of arrival, and repeated orders change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menucast.functions.time import SECONDS_PER_DAY


def order_spans(orders: DataFrame, limit_days: int) -> DataFrame:
    """The first and last order time of each place and span; orders without a time (null or 0) are left out."""
    timed = orders.where(F.col("created").isNotNull() & (F.col("created") != 0))
    return timed.groupBy("place_id", F.floor(F.col("created") / (limit_days * SECONDS_PER_DAY)).alias("span")).agg(
        F.min("created").alias("first"), F.max("created").alias("last"))


def silences(spans: DataFrame, now: Column, limit_days: int) -> DataFrame:
    """Order times after which a place had no order for ``limit_days`` or more, as known at ``now`` (epoch seconds).

    ``resumed_at`` is the next order time, null if there is none yet.
    """
    limit = limit_days * SECONDS_PER_DAY
    following = F.lead("first").over(Window.partitionBy("place_id").orderBy("span"))
    gaps = spans.select("place_id", "last", following.alias("next"))
    return gaps.where(F.coalesce("next", now) - F.col("last") >= limit).select(
        "place_id", F.timestamp_seconds("last").alias("silent_since"), F.timestamp_seconds(F.col("last") + limit).alias("alert_time"),
        F.timestamp_seconds("next").alias("resumed_at"))
