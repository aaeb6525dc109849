"""Exploratory analyses of weekly demand and data-quality checks.

Decomposition works on whole series, each in the row that holds it. The
histogram and the kernel density aggregate per bin or grid point with
map-side combining, so no step gathers the values in one place. Data-quality checks count equal rows first and scan each table twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menucast.functions.time import UNKNOWN, day_part
from menucast.operators.demand import SERIES
from menucast.sources.store import shared_dir

SERIES_PER_SPLIT = 256


def decompose(x: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Trend (NaN where its window leaves the series) and seasonal part of each row of ``x``; see :func:`seasonal_decomposition`."""
    rows, n = x.shape
    half = period // 2
    sums = np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1)
    window = sums[:, 2 * half + 1:] - sums[:, :n - 2 * half]
    if period % 2 == 0:
        window = window - 0.5 * (x[:, :n - 2 * half] + x[:, 2 * half:])
    trend = np.full((rows, n), np.nan)
    trend[:, half:n - half] = window / period
    periods = -(-n // period)
    phases = np.pad(x - trend, ((0, 0), (0, periods * period - n)), constant_values=np.nan).reshape(rows, periods, period)
    means = np.nanmean(phases, axis=1)
    means -= means.mean(axis=1, keepdims=True)
    return trend, np.tile(means, periods)[:, :n]


def seasonal_decomposition(hist: DataFrame, period: int = 52) -> DataFrame:
    """Additive split of every series into trend, seasonal and residual parts.

    ``hist`` holds per-series ``weeks`` and ``counts`` arrays. The trend is a
    centred moving average over ``period`` weeks (for an even period, over
    ``period + 1`` points with half weights at both ends), null where the
    window leaves the series. The seasonal term of phase ``i mod period`` is
    the mean detrended value of that phase, shifted so the phases average
    zero. Series shorter than two periods give no rows.

    A series is split where its row is, a few rows at a time, so nothing is shuffled or sorted.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("counts").value_lengths())
            for n in np.unique(lengths):
                alike = np.flatnonzero(lengths == n)
                for start in range(0, len(alike), SERIES_PER_SPLIT):
                    yield parts(batch.take(pa.array(alike[start:start + SERIES_PER_SPLIT])), n)

    def parts(series: pa.RecordBatch, n: int) -> pa.RecordBatch:
        x = np.asarray(series.column("counts").flatten(), dtype=float).reshape(-1, n)
        trend, seasonal = decompose(x, period)
        each = pa.array(np.repeat(np.arange(len(x)), n))
        values = [pa.array(v.ravel(), from_pandas=True) for v in (x, trend, seasonal, x - trend - seasonal)]
        return pa.RecordBatch.from_arrays([*(series.column(c).take(each) for c in SERIES), series.column("weeks").flatten(), *values],
                                          [*SERIES, "week_starting", "observed", "trend", "seasonal", "resid"])

    long_enough = hist.where(F.size("weeks") >= 2 * period).select(*SERIES, "weeks", "counts")
    keys = ", ".join(f"{c} {hist.schema[c].dataType.simpleString()}" for c in SERIES)
    return long_enough.mapInArrow(split, f"{keys}, week_starting date, observed double, trend double, seasonal double, resid double")


def demand_histogram(weekly: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of weekly totals; empty bins included.

    A value ``v`` falls in the bin with ``lo <= v < hi``; the maximum falls in
    the last bin. If all values are equal the range is ``[v - 0.5, v + 0.5]``.
    """
    shared_dir(weekly.sparkSession)
    # The distinct totals are few; kept once, they give the range and fill the bins.
    values = weekly.groupBy(F.col("total_orders").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    vmin, vmax = values.agg(F.min("v"), F.max("v")).first()
    empty = vmin is None
    if empty:
        vmin = vmax = 0.0
    lo, hi = (vmin - 0.5, vmax + 0.5) if vmin == vmax else (vmin, vmax)
    width = (hi - lo) / bins

    def edge(b: Column) -> Column:
        return F.lit(lo) + (b - F.lit(1)).cast("double") * F.lit(width)

    guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + F.lit(1)
    fixed = (
        F.when(F.col("v") < edge(guess), guess - 1)
        .when(F.col("v") >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    counts = values.groupBy(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int").alias("bin")).agg(F.sum("n").alias("n"))
    # The bin numbers come from the parameter; their edges and counts from the data.
    spine = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return spine.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
    ).where(F.lit(not empty))


def demand_density(weekly: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of weekly totals on an even grid, Scott's bandwidth.

    Bandwidth ``s * n^(-1/5)`` with the sample standard deviation ``s``; the
    grid runs from ``min - 3h`` to ``max + 3h``. Each distinct value adds its
    weighted kernel to every grid point and the sums combine per grid point,
    so the work is split across tasks. Fewer than two distinct values give an
    empty result.
    """
    shared_dir(weekly.sparkSession)
    # The distinct totals are few; kept once, they give the range, the spread and the kernels.
    exact = "decimal(38,0)"
    total, times = F.col("total_orders").cast(exact), F.col("times").cast(exact)
    values = weekly.groupBy("total_orders").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    n, first, second, vmin, vmax = values.agg(
        F.sum("times"), F.sum((times * total).cast(exact)), F.sum((times * total * total).cast(exact)), F.min("total_orders"), F.max("total_orders")).first()
    several = vmin != vmax
    bw = math.sqrt((n * int(second) - int(first) ** 2) / (n * (n - 1))) * n ** -0.2 if several else 1.0
    lo = (vmin or 0) - 3.0 * bw
    step = ((vmax or 0) + 3.0 * bw - lo) / (points - 1)
    kernels = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("times") * F.exp(-F.pow(F.lit(lo) + i * F.lit(step) - F.col("total_orders"), 2) / F.lit(2.0 * bw * bw)))
    summed = values.where(F.lit(several)).select(F.posexplode(kernels).alias("i", "k")).groupBy("i").agg(F.sum("k").alias("k"))
    return summed.select(
        F.col("i").cast("int").alias("i"),
        (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
        (F.col("k") / F.lit((n or 1) * bw * math.sqrt(2.0 * math.pi))).alias("density"),
    )


def status_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order and line statuses as recorded, with their row counts."""
    def per(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "status", "rows")
    return per(orders, "shop_orders").unionByName(per(items, "order_items"))


def _named_totals(parts: DataFrame, names: list[str]) -> DataFrame:
    """The sum of each column of ``parts`` as a row (check, rows); 0 for empty input."""
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in names])))


def row_checks(df: DataFrame, key: str, conflict: tuple[str, Column], checks: dict[str, Column]) -> DataFrame:
    """How many rows meet each of ``checks``, repeat an equal row, and how many keys are in conflict.

    ``conflict`` names an aggregate condition over the distinct rows of one key.
    Equal rows are counted first and then summed per key, so one scan answers
    all checks and hot keys shrink before each shuffle.
    """
    name, in_conflict = conflict
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy(key).agg(
        *[F.sum(F.when(c, F.col("copies"))).alias(n) for n, c in checks.items()],
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_row"),
        in_conflict.cast("int").alias(name))
    return _named_totals(per_key, [*checks, "repeated_row", name])


def key_uses(df: DataFrame, refers: dict[str, str] | None = None, defines: dict[str, str] | None = None) -> DataFrame:
    """Rows (check, id, uses) of the keys in ``df``: 1 where a column refers to an id, 0 where it defines one."""
    entries = [F.struct(F.lit(check).alias("check"), F.col(c).alias("id"), F.lit(uses).alias("uses"))
               for uses, columns in ((1, refers), (0, defines)) for check, c in (columns or {}).items()]
    return df.select(F.inline(F.array(*entries))).where(F.col("id").isNotNull())


def undefined_keys(uses: DataFrame, checks: list[str]) -> DataFrame:
    """Per check, the rows that refer to an id that no row defines.

    References are counted per id with partial sums, so a hot id needs no join.
    """
    per_id = uses.groupBy("check", "id").agg(F.sum("uses").alias("rows"), F.min("uses").alias("least"))
    missing = per_id.where(F.col("least") > 0)
    return _named_totals(missing.select(*[F.when(F.col("check") == c, F.col("rows")).alias(c) for c in checks]), checks)


def order_data_quality(orders: DataFrame, items: DataFrame, places: DataFrame,
                       catalog: DataFrame) -> DataFrame:
    """Count the order, line and place rows that demand jobs drop or that break id rules."""
    conflict = ("id_conflict", F.count(F.lit(1)) >= 2)
    rows = {
        "shop_orders": row_checks(orders, "id", conflict, {
            "null_created": F.col("created").isNull(),
            "zero_created": F.col("created") == 0,
            "null_place": F.col("place_id").isNull(),
        }),
        "order_items": row_checks(items, "id", conflict, {
            "null_item": F.col("item_id").isNull(),
            "null_order": F.col("order_id").isNull(),
        }),
        "places": row_checks(places, "id", conflict, {}),
    }
    uses = (
        key_uses(orders, {"unknown_place": "place_id"}, {"orphan_order": "id"})
        .unionByName(key_uses(items, {"orphan_order": "order_id", "uncatalogued_item": "item_id"}))
        .unionByName(key_uses(places, defines={"unknown_place": "id"}))
        .unionByName(key_uses(catalog, defines={"uncatalogued_item": "item_id"}))
    )
    source = F.when(F.col("check") == "unknown_place", F.lit("shop_orders")).otherwise(F.lit("order_items"))
    out = undefined_keys(uses, ["unknown_place", "orphan_order", "uncatalogued_item"]).select(
        source.alias("source"), "check", "rows")
    for name, counts in rows.items():
        out = out.unionByName(counts.select(F.lit(name).alias("source"), "check", "rows"))
    return out


def event_data_quality(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the purchase events that segment training drops or that disagree."""
    disagree = F.col("user_id").isNotNull() & (F.min("age_group") != F.max("age_group"))
    rows = row_checks(events, "user_id", ("profile_conflict", disagree), {
        "null_user": F.col("user_id").isNull(),
        "null_item": F.col("item_id").isNull(),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "bad_price": F.col("original_price").isNull() | (F.col("original_price") <= 0),
        "null_event_time": F.col("event_time").isNull(),
    })
    uses = key_uses(events, {"uncatalogued_item": "item_id"}).unionByName(
        key_uses(catalog, defines={"uncatalogued_item": "item_id"}))
    return rows.unionByName(undefined_keys(uses, ["uncatalogued_item"]))


def catalog_data_quality(catalog: DataFrame) -> DataFrame:
    """Count catalog rows that are unpriced, repeated, untitled, non-USD or without a time."""
    checks = {
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
        "null_title": F.col("title").isNull(),
        "unknown_time": day_part(F.col("available_time")) == F.lit(UNKNOWN),
        "non_usd": F.col("currency_code").isNull() | (F.col("currency_code") != F.lit("USD")),
    }
    per_item = catalog.groupBy("item_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeated_item_id"), *[F.count_if(c).alias(n) for n, c in checks.items()])
    return _named_totals(per_item, ["repeated_item_id", *checks])
