"""Weekly demand: order lines counted per place, item and week.

The series key is ``(place_id, item_id)``. Weekly tables stay long
(one row per series and week); a per-series array appears only where a model
fit needs the whole history at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.functions.time import (
    epoch_seconds,
    monday_of,
    sunday_week_number,
    utc_date,
    week_label,
)

SERIES = ["place_id", "item_id"]
FULFILLED = "Fulfilled"
FIRST_MILLIS = 100_000_000_000  # line times from here on are epoch milliseconds, smaller ones seconds


def line_time() -> Column:
    """The time of an order line from its ``created``, in seconds or milliseconds."""
    return F.when(F.col("created") >= FIRST_MILLIS, F.timestamp_millis("created")).otherwise(F.timestamp_seconds("created"))


def order_lines(orders: DataFrame, items: DataFrame, places: DataFrame) -> DataFrame:
    """One row per order line joined to its order and its place.

    Inner joins on ``orders.id = items.order_id`` and ``orders.place_id =
    places.id``: null keys never match and repeated rows on any side multiply.
    Times become UTC timestamps, line times from seconds or milliseconds; statuses and titles are copied unchanged.
    """
    o = orders.select(
        F.col("id").alias("order_id"),
        F.timestamp_seconds("created").alias("order_created"),
        "place_id",
        F.col("status").alias("order_status"),
    )
    i = items.select(
        F.col("id").alias("line_id"),
        line_time().alias("line_created"),
        F.col("title").alias("item_title"),
        "item_id",
        "order_id",
        F.col("status").alias("line_status"),
    )
    p = places.select(F.col("id").alias("place_id"), F.col("title").alias("place_title"))
    joined = o.join(i, "order_id").join(p, "place_id")
    return joined.select(
        "order_id", "order_created", "place_id", "order_status",
        "line_id", "line_created", "item_title", "item_id", "line_status", "place_title",
    )


def first_monday_after(day: dt.date) -> dt.date:
    """The first Monday strictly after ``day``."""
    return day + dt.timedelta(days=7 - day.weekday())


def weekly_demand(
    lines: DataFrame,
    fulfilled_only: bool = False,
    since: dt.date | None = None,
) -> DataFrame:
    """Count order lines per place, item and UTC Monday of the order time.

    Lines with a null item or order time are left out. ``fulfilled_only``
    keeps lines whose status is exactly ``Fulfilled``; ``since`` keeps weeks
    starting strictly after that date.
    """
    rows = lines.where(F.col("item_id").isNotNull() & F.col("order_created").isNotNull())
    if fulfilled_only:
        rows = rows.where(F.col("line_status") == F.lit(FULFILLED))
    if since is not None:
        rows = rows.where(
            F.unix_seconds("order_created") >= F.lit(epoch_seconds(first_monday_after(since)))
        )
    weekly = rows.groupBy(
        "place_id", "item_id",
        monday_of(F.unix_seconds("order_created")).alias("week_starting"),
    ).agg(F.count(F.lit(1)).alias("total_orders"))
    if since is not None:
        weekly = weekly.where(F.col("week_starting") > F.lit(since))
    return weekly


def demand_totals(weekly: DataFrame) -> DataFrame:
    """Weekly demand of every place and item, place and item alone, and all together, told apart by ``level``.

    ``series`` counts the place and item pairs behind a total. The key that a level sums over is null.
    """
    keys = ["place_id", "item_id"]
    sets = [[*kept, "week_starting"] for kept in (keys, keys[:1], keys[1:], [])]
    level = F.element_at(F.array(*map(F.lit, ("place and item", "place", "item", "all"))), (F.grouping_id() / 2).cast("int") + 1)
    return weekly.groupingSets(sets, *keys, "week_starting").agg(
        level.alias("level"), F.sum("total_orders").alias("total_orders"), F.count(F.lit(1)).alias("series")).select(
        "level", *keys, "week_starting", "total_orders", "series")


def weekly_demand_from_tables(
    orders: DataFrame,
    items: DataFrame,
    places: DataFrame,
    fulfilled_only: bool = False,
) -> DataFrame:
    """:func:`weekly_demand` of :func:`order_lines`, aggregated before the places join.

    Places only filter unknown ids and multiply by repeated place rows, so
    lines are counted per place, item and week first and then joined to the
    number of rows each place id has. A hot place's orders collapse into a
    few rows before any shuffle on the place key.
    """
    o = orders.where(F.col("created").isNotNull() & F.col("place_id").isNotNull()).select(
        F.col("id").alias("order_id"), "created", "place_id")
    i = items.where(F.col("item_id").isNotNull())
    if fulfilled_only:
        i = i.where(F.col("status") == F.lit(FULFILLED))
    per_week = o.join(i.select("order_id", "item_id"), "order_id").groupBy(
        "place_id", "item_id", monday_of(F.col("created")).alias("week_starting"),
    ).agg(F.count(F.lit(1)).alias("n"))
    copies = places.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("place_id")).agg(
        F.count(F.lit(1)).alias("copies"))
    return per_week.join(copies, "place_id").select(
        "place_id", "item_id", "week_starting", (F.col("n") * F.col("copies")).alias("total_orders"))


def observed_spine(weekly: DataFrame) -> Column:
    """Sorted array of the weeks in which any series sold, as a scalar subquery."""
    return weekly.select(F.sort_array(F.collect_set("week_starting"))).scalar()


def calendar_spine(first_week: dt.date, last_week: dt.date) -> Column:
    """Every Monday from ``first_week`` through ``last_week``."""
    return F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))


def history(weekly: DataFrame, spine: Column | None = None) -> DataFrame:
    """Per series: the spine ``weeks`` and the zero-filled ``counts`` on it.

    One shuffle by series; each series carries at most one entry per spine
    week, and the spine itself is a single small array shared by all series.
    """
    spine = observed_spine(weekly) if spine is None else spine
    per_series = weekly.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("week_starting", "total_orders"))).alias("by_week"),
    )
    counts = F.transform(
        "weeks",
        lambda w: F.coalesce(F.try_element_at(F.col("by_week"), w), F.lit(0).cast("bigint")),
    )
    return per_series.withColumn("weeks", spine).select(
        *SERIES, "weeks", counts.alias("counts"),
    ).withColumn("nonzero_weeks", F.size(F.filter("counts", lambda c: c > 0)).cast("bigint"))


def series_history(weekly: DataFrame, spine: Column | None = None) -> DataFrame:
    """Each series' zero-filled weekly counts in week order, as one list."""
    return history(weekly, spine).select(
        *SERIES,
        F.element_at("weeks", 1).alias("first_week"),
        "counts",
        "nonzero_weeks",
    )


def dense_from_history(hist: DataFrame) -> DataFrame:
    """Explode per-series histories back to one row per series and spine week."""
    exploded = hist.select(*SERIES, "weeks", F.posexplode("counts").alias("pos", "total_orders"))
    return exploded.select(
        *SERIES,
        F.element_at("weeks", F.col("pos") + 1).alias("week_starting"),
        "total_orders",
    )


def dense_weekly_demand(
    weekly: DataFrame,
    first_week: dt.date | None = None,
    last_week: dt.date | None = None,
) -> DataFrame:
    """Zero-fill every series on a spine of weeks.

    Without a range the spine is the observed one: the weeks in which any
    series sold, derived before any series filter. With ``first_week`` and
    ``last_week`` (Mondays) it is every calendar week of that range, and rows
    outside the range are dropped first.
    """
    if first_week is None:
        return dense_from_history(history(weekly))
    kept = weekly.where(F.col("week_starting").between(F.lit(first_week), F.lit(last_week)))
    return dense_from_history(history(kept, calendar_spine(first_week, last_week)))


def eligible_series(hist: DataFrame, min_observations: int = 20) -> DataFrame:
    """Series with at least ``min_observations`` non-zero spine weeks."""
    return hist.where(F.col("nonzero_weeks") >= F.lit(min_observations)).select(
        *SERIES,
        "nonzero_weeks",
        F.size("weeks").cast("bigint").alias("training_data_points"),
        F.element_at("weeks", -1).alias("last_week"),
    )


def fulfilled_week_counts(
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.datetime,
    weeks_back: int = 4,
) -> DataFrame:
    """Fulfilled lines per series, calendar year and Sunday-based week of the lookback.

    Orders count from midnight of ``as_of``'s date minus ``7 * weeks_back``
    days, with no upper bound; the bound is a plain comparison on the epoch
    column, so it reaches the Parquet scan. There is no places join, so
    orders at unknown places count.
    """
    start = epoch_seconds(dt.datetime.combine(
        as_of.date() - dt.timedelta(days=7 * weeks_back), dt.time()))
    o = orders.where(
        (F.col("created") >= F.lit(start)) & F.col("place_id").isNotNull()
    ).select(F.col("id").alias("order_id"), "created", "place_id")
    i = items.where(
        (F.col("status") == F.lit(FULFILLED)) & F.col("item_id").isNotNull()
    ).select("order_id", "item_id")
    day = utc_date(F.col("created"))
    return o.join(i, "order_id").groupBy(
        "place_id", "item_id",
        F.year(day).alias("year"),
        sunday_week_number(day).alias("week"),
    ).agg(F.count(F.lit(1)).alias("n"))


def latest_week_from_counts(per_week: DataFrame) -> DataFrame:
    """Each series' greatest (year, week) with its count and year-week label."""
    latest = per_week.groupBy(*SERIES).agg(F.max(F.struct("year", "week", "n")).alias("m"))
    return latest.select(
        *SERIES,
        F.col("m.n").alias("current_weekly_orders"),
        week_label(F.col("m.year"), F.col("m.week")).alias("latest_week"),
    )


def latest_week_demand(
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.datetime,
    weeks_back: int = 4,
) -> DataFrame:
    """Fulfilled lines of each series in its latest Sunday-based week with sales.

    Weeks are split at New Year by the calendar year.
    """
    return latest_week_from_counts(fulfilled_week_counts(orders, items, as_of, weeks_back))


def order_week_labels(orders: DataFrame) -> DataFrame:
    """Calendar year, Sunday-based week number and year-week label per order."""
    day = utc_date(F.col("created"))
    return orders.where(F.col("created").isNotNull()).select(
        "id",
        F.year(day).alias("year"),
        sunday_week_number(day).alias("week_number"),
        week_label(F.year(day), sunday_week_number(day)).alias("week_label"),
    )


def latest_week_by_report_date(orders: DataFrame, items: DataFrame, report_dates: list[dt.date],
                               weeks_back: int = 4) -> DataFrame:
    """``latest_week_demand`` as it read at midnight of each report date, without any later order.

    Lines are counted per series and day once; a day's counts then go to the
    few reports whose lookback holds it.
    """
    days = 7 * weeks_back
    start = epoch_seconds(min(report_dates) - dt.timedelta(days=days))
    end = epoch_seconds(max(report_dates))
    o = orders.where((F.col("created") >= start) & (F.col("created") < end) & F.col("place_id").isNotNull()).select(
        F.col("id").alias("order_id"), utc_date(F.col("created")).alias("day"), "place_id")
    i = items.where((F.col("status") == FULFILLED) & F.col("item_id").isNotNull()).select("order_id", "item_id")
    per_day = o.join(i, "order_id").groupBy(*SERIES, "day").agg(F.count(F.lit(1)).alias("n"))
    reports = F.filter(F.array(*map(F.lit, sorted(set(report_dates)))),
                       lambda r: (F.col("day") < r) & (F.col("day") >= F.date_sub(r, days)))
    latest = per_day.select("*", F.explode(reports).alias("report_date")).groupBy(
        "report_date", *SERIES, F.year("day").alias("year"), sunday_week_number(F.col("day")).alias("week")).agg(
        F.sum("n").alias("n")).groupBy("report_date", *SERIES).agg(F.max(F.struct("year", "week", "n")).alias("m"))
    return latest.select("report_date", *SERIES, F.col("m.n").alias("current_weekly_orders"),
                         week_label(F.col("m.year"), F.col("m.week")).alias("latest_week"))


def _differs(column: str) -> Column:
    """Whether a group's values of ``column`` differ, null being a value."""
    filled = F.count(column)
    return F.coalesce(F.min(column) != F.max(column), F.lit(False)) | ((filled > 0) & (filled < F.count(F.lit(1))))


def checked_order_lines(orders: DataFrame, items: DataFrame, places: DataFrame) -> DataFrame:
    """One row per line id: its order, item, place and time, or the ``reason`` why it is unusable.

    Rows with one id are one line or one order, so repeats never multiply.
    ``fulfilled`` says whether any row of the line is fulfilled.
    """
    o = orders.groupBy(F.col("id").alias("order_id")).agg(
        F.min("place_id").alias("place_id"), F.min("created").alias("created"),
        (_differs("place_id") | _differs("created")).alias("order_conflict"))
    known = places.select(F.col("id").alias("place_id"), F.lit(True).alias("known_place")).distinct()
    o = o.join(known, "place_id", "left").withColumn("known_order", F.lit(True))
    i = items.groupBy(F.col("id").alias("line_id")).agg(
        F.min("order_id").alias("order_id"), F.min("item_id").alias("item_id"),
        (_differs("order_id") | _differs("item_id")).alias("line_conflict"),
        F.coalesce(F.bool_or(F.col("status") == FULFILLED), F.lit(False)).alias("fulfilled"))
    reason = (
        F.when(F.col("line_conflict"), "line_conflict").when(F.col("item_id").isNull(), "no_item")
        .when(F.col("known_order").isNull(), "no_order").when(F.col("order_conflict"), "order_conflict")
        .when(F.coalesce("created", F.lit(0)) == 0, "no_time").when(F.col("known_place").isNull(), "no_place"))
    rows = i.join(o, "order_id", "left").withColumn("reason", reason)
    usable = F.col("reason").isNull()
    return rows.select(
        "line_id", *[F.when(usable, F.col(c)).alias(c) for c in ("order_id", "item_id", "place_id")],
        F.when(usable, F.timestamp_seconds("created")).alias("order_created"), "fulfilled", "reason")


def items_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of items that share fulfilled orders, with their ``lift`` over chance.

    An order is the set of its items. Orders with the same set are counted
    first, so pairs are formed once per different set; a set is at most as long as
    the list of items on sale.
    """
    lines = items.where((F.col("status") == FULFILLED) & F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")).groupBy("items").agg(
        F.count(F.lit(1)).alias("orders"))
    single = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    total = baskets.agg(F.sum("orders")).scalar()
    first = baskets.select("orders", "items", F.posexplode("items").alias("at", "item_a"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = first.select("orders", "item_a", F.explode(rest).alias("item_b")).groupBy("item_a", "item_b").agg(
        F.sum("orders").alias("orders_together"))
    a = single.toDF("item_a", "orders_a")
    b = single.toDF("item_b", "orders_b")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
