"""Declared schemas of the input tables.

Readers apply these instead of inferring types, so a job fails fast on a
changed export and every downstream output schema stays fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PLACES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.LongType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

MENU_CATALOG = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("currency_code", T.StringType()),
    T.StructField("available_time", T.StringType()),
])

USER_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("original_price", MONEY),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("orders_count", T.LongType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("steps", T.IntegerType()),
])

RECOMMEND_REQUESTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("top_n", T.IntegerType()),
])

TABLES: dict[str, T.StructType] = {
    "places": PLACES,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "menu_catalog": MENU_CATALOG,
    "user_events": USER_EVENTS,
    "forecast_requests": FORECAST_REQUESTS,
    "recommend_requests": RECOMMEND_REQUESTS,
}
