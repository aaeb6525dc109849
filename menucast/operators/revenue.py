"""What order lines were worth: each is valued at the last known price of its item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menucast.functions.numeric import MONEY_TOTAL
from menucast.functions.time import epoch_day, monday_of


def last_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """``lines`` (item_id, time, ...) with ``price``, that of the item's latest row in ``prices`` (item_id, time, price) at or before the line.

    Equal times give the greatest price. Lines and prices are lined up per item and
    day, so a popular item is spread over its days. A day starts with the last price of the days before, one row each.
    """
    columns = lines.columns
    both = lines.withColumns({"price": F.lit(None).cast("decimal(18,2)"), "is_line": F.lit(True)}).unionByName(
        prices.select("item_id", "time", "price", F.lit(False).alias("is_line")), allowMissingColumns=True).withColumn(
        "day", epoch_day(F.unix_seconds("time")))
    so_far = Window.partitionBy("item_id", "day").orderBy("time", "is_line", "price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_days = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    closing = both.groupBy("item_id", "day").agg(F.max(F.when(~F.col("is_line"), F.struct("time", "price")))["price"].alias("closing"))
    opening = closing.select("item_id", "day", F.last("closing", ignorenulls=True).over(earlier_days).alias("opening"))
    valued = both.withColumn("latest", F.last("price", ignorenulls=True).over(so_far)).where("is_line")
    return valued.join(opening, ["item_id", "day"]).select(*columns, F.coalesce("latest", "opening").alias("price"))


def place_revenue(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Weekly revenue per place: usable fulfilled ``lines`` at the last price that shoppers paid for the item before.

    Each line is one unit. Lines of items not yet bought by anyone are counted as ``unpriced_lines``.
    """
    prices = purchases.where(F.col("event_time").isNotNull() & F.col("item_id").isNotNull()).groupBy(
        "item_id", F.col("event_time").alias("time")).agg(F.max("original_price").alias("price"))
    sold = lines.select("place_id", "item_id", F.col("order_created").alias("time"))
    week = monday_of(F.unix_seconds("time")).alias("week_starting")
    return last_prices(sold, prices).groupBy("place_id", week).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("price").isNull()).alias("unpriced_lines"),
        F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
