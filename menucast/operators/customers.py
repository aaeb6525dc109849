"""Shopper features: cleaned events, profiles, the shopper-by-item matrix and
standardized features.

Everything stays long and sparse: the shopper-by-item matrix is a table of
non-zero cells, features are ``(user_id, feature_idx, value)`` rows, and the
clustering input is one sparse vector per shopper. Absent cells stand for 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from menucast.functions.numeric import MONEY_TOTAL, line_total
from menucast.functions.time import day_part, utc_date, utc_timestamp
from menucast.operators.ordinal import dense_ordinal

PROFILE_FIELDS = ["age_group", "area", "gender", "country"]
UNKNOWN_LABEL = "Unknown"
# Feature layout: 0-3 the profile codes, 4 orders_count, 5 total_spent, then items.
PROFILE_FEATURES = [f"{c}_code" for c in PROFILE_FIELDS] + ["orders_count", "total_spent"]
ITEM_FEATURE_OFFSET = len(PROFILE_FEATURES)
WIDE_CELLS = 1_000_000  # of the shopper-by-item matrix, zeros included, that a task writes out at once


def catalog_day_parts(catalog: DataFrame) -> DataFrame:
    """Priced catalog rows with the day part of their availability time."""
    return catalog.where(F.col("price") > 0).select(
        "item_id", "title", "price", "currency_code", "available_time",
        day_part(F.col("available_time")).alias("time_of_day"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Purchases with positive price and quantity, profile defaults and spend."""
    kept = events.where((F.col("original_price") > 0) & (F.col("quantity") > 0))
    filled = kept.fillna({**{c: UNKNOWN_LABEL for c in PROFILE_FIELDS}, "orders_count": 0})
    return filled.select(
        "user_id", "item_id", "quantity", "original_price", "event_time",
        *PROFILE_FIELDS, "orders_count",
        line_total(F.col("original_price"), F.col("quantity")).alias("total_spent"),
    )


def category_codes(clean: DataFrame) -> DataFrame:
    """Number each profile field's distinct labels from 0 in code-point order.

    Labels are exact text: nothing is trimmed or case-folded, and ``Unknown``
    sorts among the others. One window per field over its distinct labels.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in PROFILE_FIELDS])
    labels = clean.select(F.inline(fields)).distinct()
    order = Window.partitionBy("column").orderBy("label")
    return labels.select("column", "label", (F.dense_rank().over(order) - 1).cast("int").alias("code"))


def _earliest(value: str) -> Column:
    """The value on the earliest event; untimed events last, ties to the smallest value."""
    return F.min(F.struct(F.col("event_time").isNull(), F.col("event_time"), F.col(value)))[value]


def user_profiles(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per shopper: coded demographics and order count of the earliest
    event, and total spend over all clean rows."""
    per_user = clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[_earliest(c).alias(c) for c in PROFILE_FIELDS],
        _earliest("orders_count").alias("orders_count"),
        F.sum("total_spent").cast(MONEY_TOTAL).alias("total_spent"),
    )
    for c in PROFILE_FIELDS:
        lookup = codes.where(F.col("column") == F.lit(c)).select(
            F.col("label").alias(c), F.col("code").alias(f"{c}_code"))
        per_user = per_user.join(lookup, c, "left")
    return per_user.select("user_id", *[f"{c}_code" for c in PROFILE_FIELDS], "orders_count", "total_spent")


def user_item_matrix(clean: DataFrame) -> DataFrame:
    """Quantity per shopper and item: the non-zero cells of the shopper-by-item matrix."""
    return clean.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).groupBy(
        "user_id", "item_id").agg(F.sum("quantity").alias("total_purchases"))


def item_popularity(clean: DataFrame) -> DataFrame:
    """Per item: total quantity (shopperless events too) and distinct shoppers."""
    return clean.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.sum("quantity").alias("total_purchases"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def item_details(catalog_parts: DataFrame, clean: DataFrame) -> DataFrame:
    """Every priced catalog row with its popularity; unsold items get zeros."""
    joined = catalog_parts.join(item_popularity(clean), "item_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "item_id", "title", "price", "time_of_day",
        F.coalesce("total_purchases", zero).alias("total_purchases"),
        F.coalesce("unique_users", zero).alias("unique_users"),
    )


def item_features(matrix: DataFrame) -> DataFrame:
    """Feature index of every item in the matrix: 6 + its rank among the items."""
    ranked = dense_ordinal(matrix, "item_id", "rank")
    return ranked.select("item_id", (F.col("rank") + ITEM_FEATURE_OFFSET).cast("int").alias("feature_idx"))


def feature_cells(profiles: DataFrame, matrix: DataFrame, items: DataFrame) -> DataFrame:
    """Long feature table: six profile features per shopper plus one row per matrix cell."""
    profile_rows = profiles.select(
        "user_id",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("feature_idx"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(PROFILE_FEATURES)
        ])).alias("f"),
    ).select("user_id", "f.feature_idx", "f.value")
    item_rows = matrix.join(items, "item_id").select(
        "user_id", "feature_idx", F.col("total_purchases").cast("double").alias("value"))
    return profile_rows.unionByName(item_rows)


def feature_scaling(cells: DataFrame, users: Column) -> DataFrame:
    """Per feature: mean over all shoppers (absent cells 0) and population scale.

    A feature whose values are all equal, absent zeros included, has scale 1. One
    aggregate with partial sums per task gives all moments, so a feature that
    every shopper has is never gathered in one place.
    """
    stats = cells.groupBy("feature_idx").agg(
        F.count("value").cast("double").alias("cells"), F.avg("value").alias("own_mean"),
        F.var_pop("value").alias("own_var"), F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).withColumn("n", users.cast("double"))
    stats = stats.withColumn("mean", F.col("own_mean") * F.col("cells") / F.col("n"))
    absent = F.col("n") - F.col("cells")
    lo = F.when(absent > 0, F.least(F.col("lo"), F.lit(0.0))).otherwise(F.col("lo"))
    hi = F.when(absent > 0, F.greatest(F.col("hi"), F.lit(0.0))).otherwise(F.col("hi"))
    # Squares around the mean of all shoppers: of the stored cells, and of the absent zeros.
    var = (F.col("cells") * (F.col("own_var") + F.pow(F.col("own_mean") - F.col("mean"), 2))
           + absent * F.pow(F.col("mean"), 2)) / F.col("n")
    return stats.select(
        F.col("feature_idx").cast("int").alias("feature_idx"),
        "mean",
        F.when(lo == hi, F.lit(1.0)).otherwise(F.sqrt(var)).alias("scale"),
    )


def scaled_features(cells: DataFrame, scaling: DataFrame) -> DataFrame:
    """Standardized value of every stored feature cell.

    The six profile features, which every shopper has, meet their six scaling
    rows in a broadcast; only item cells are shuffled by feature.
    """
    of_profile = F.col("feature_idx") < ITEM_FEATURE_OFFSET
    joined = cells.where(of_profile).join(F.broadcast(scaling.where(of_profile)), "feature_idx").unionByName(
        cells.where(~of_profile).join(scaling.where(~of_profile), "feature_idx"))
    return joined.select(
        "user_id", "feature_idx", "value", "mean", "scale",
        ((F.col("value") - F.col("mean")) / F.col("scale")).alias("z"),
    )


def stored_space_cells(clean: DataFrame, codes: DataFrame, scaling: DataFrame) -> DataFrame:
    """Scaled feature cells of shoppers in the feature space of a stored bundle.

    Items that the bundle lacks are left out; a profile label that its
    dictionary lacks takes the code of ``Unknown``, or 0 without one.
    """
    profiles = user_profiles(clean, codes)
    for c in PROFILE_FIELDS:
        unknown = codes.where((F.col("column") == c) & (F.col("label") == UNKNOWN_LABEL)).agg(F.max("code")).scalar()
        profiles = profiles.withColumn(f"{c}_code", F.coalesce(f"{c}_code", unknown, F.lit(0)))
    items = scaling.where(F.col("item_id").isNotNull()).select("item_id", "feature_idx")
    return scaled_features(feature_cells(profiles, user_item_matrix(clean), items), scaling.drop("item_id"))


def feature_vectors(scaled: DataFrame, size: Column) -> DataFrame:
    """One sparse vector per shopper: ``value / scale`` at its non-zero features.

    Centring is left out so the vectors stay sparse; it does not change
    Euclidean distances between shoppers.
    """
    entries = scaled.where(F.col("value") != 0).select(
        "user_id", F.struct("feature_idx", (F.col("value") / F.col("scale")).alias("v")).alias("e"))
    per_user = scaled.select("user_id").distinct().join(
        entries.groupBy("user_id").agg(F.sort_array(F.collect_list("e")).alias("es")), "user_id", "left")
    es = F.coalesce(F.col("es"), F.array().cast("array<struct<feature_idx:int,v:double>>"))
    return per_user.select(
        "user_id",
        size.cast("int").alias("size"),
        F.transform(es, lambda e: e["feature_idx"]).alias("indices"),
        F.transform(es, lambda e: e["v"]).alias("values"),
    )


def user_item_pivot(matrix: DataFrame, items: list) -> DataFrame:
    """One wide row per shopper with a zero-filled quantity column per item.

    Wide rows are made a few at a time from each shopper's own purchases, so
    that no hash table or shuffle ever holds one for every shopper.
    """
    rows_at_once = max(1, WIDE_CELLS // max(1, len(items)))
    columns = ["user_id", *map(str, items)]

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                rows = batch.slice(start, rows_at_once)
                bought = rows.column("bought")
                row = np.repeat(np.arange(len(bought)), np.asarray(pa.compute.list_value_length(bought)))
                item_ids, quantities = bought.flatten().flatten()
                item = np.asarray(pa.compute.fill_null(pa.compute.index_in(item_ids, value_set=pa.array(items, item_ids.type)), -1))
                wide = np.zeros((len(items), len(bought)), np.int64)
                wide[item[item >= 0], row[item >= 0]] = np.asarray(pa.compute.fill_null(quantities, 0))[item >= 0]
                yield pa.RecordBatch.from_arrays([rows.column("user_id"), *map(pa.array, wide)], columns)

    schema = StructType([matrix.schema["user_id"], *[StructField(c, LongType()) for c in columns[1:]]])
    return matrix.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "total_purchases")).alias("bought")).mapInArrow(widen, schema)


def activity_partials(events: DataFrame, as_of: dt.datetime, days_back: int = 30) -> DataFrame:
    """Per shopper and item: mergeable sums and latest values of recent raw events.

    Grouping by item as well spreads a very active shopper over many groups;
    :func:`activity_from_partials` combines them per shopper.
    """
    start = utc_timestamp(as_of - dt.timedelta(days=days_back))
    rows = events.where(F.col("user_id").isNotNull() & (F.col("event_time") >= start))
    both = F.col("quantity").isNotNull() & F.col("original_price").isNotNull()
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("event_time", c))).alias(f"latest_{c}")
        for c in [*PROFILE_FIELDS, "orders_count"]
    ]
    return rows.groupBy("user_id", "item_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.when(both, line_total(F.col("original_price"), F.col("quantity")))).cast(MONEY_TOTAL).alias("spend"),
        F.sum("original_price").alias("price_sum"),
        F.count("original_price").alias("price_n"),
        F.max("event_time").alias("last_event"),
        *latest,
    )


def activity_from_partials(partials: DataFrame) -> DataFrame:
    """Combine per-item partials into one activity summary per shopper."""
    per_user = partials.groupBy("user_id").agg(
        F.count("item_id").alias("unique_items_purchased"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_TOTAL).alias("total_spent"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
        F.max("last_event").alias("last_purchase_date"),
        *[F.max(f"latest_{c}").alias(f"latest_{c}") for c in [*PROFILE_FIELDS, "orders_count"]],
    )
    return per_user.select(
        "user_id", "unique_items_purchased", "total_quantity", "total_spent",
        F.when(F.col("price_n") > 0, F.col("price_sum").cast("double") / F.col("price_n")).alias("avg_item_price"),
        "last_purchase_date",
        *[F.coalesce(F.col(f"latest_{c}")[c], F.lit(UNKNOWN_LABEL)).alias(c) for c in PROFILE_FIELDS],
        F.coalesce(F.col("latest_orders_count")["orders_count"], F.lit(0).cast("bigint")).alias("total_orders"),
    )


def recent_user_activity(events: DataFrame, as_of: dt.datetime, days_back: int = 30) -> DataFrame:
    """Each shopper's raw purchase events of the last ``days_back`` × 24 hours.

    No price or quantity filter; repeated rows count again; profile fields
    take the latest non-null value (the greatest on equal times), else
    ``Unknown`` and 0.
    """
    return activity_from_partials(activity_partials(events, as_of, days_back))


def shopper_retention(clean: DataFrame) -> DataFrame:
    """For the shoppers who first bought in a month: how many bought again in each later month.

    Every cohort has a row for each month up to the latest one with any purchase, also where nobody came back.
    """
    month = F.trunc(utc_date(F.unix_seconds("event_time")), "month")
    active = clean.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    counts = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_shoppers")).checkpoint()
    months = F.sequence("cohort_month", counts.agg(F.max("month")).scalar(), F.expr("INTERVAL 1 MONTH"))
    cohorts = counts.where("month = cohort_month").select("cohort_month", F.col("active_shoppers").alias("cohort_size"), F.posexplode(months).alias("months_since", "month"))
    back = F.coalesce("active_shoppers", F.lit(0).cast("bigint"))
    return cohorts.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "cohort_size", back.alias("active_shoppers"), (back / F.col("cohort_size")).alias("retention"))
