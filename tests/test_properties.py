"""Laws that hold on real rows: totals survive zero-filling, parts add up, order does not matter."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from menucast.operators import demand as D
from menucast.operators import explore as X
from menucast.plans import demand_jobs as DJ
from menucast.sources.tables import Tables


@pytest.fixture(scope="module")
def weekly(spark, sf001):
    return DJ._weekly(spark, sf001)


def test_zero_fill_preserves_series_totals(weekly):
    dense = D.dense_weekly_demand(weekly)
    a = weekly.groupBy(*D.SERIES).agg(F.sum("total_orders").alias("t"))
    b = dense.groupBy(*D.SERIES).agg(F.sum("total_orders").alias("t"), F.count(F.lit(1)).alias("n"))
    assert a.exceptAll(b.select(*D.SERIES, "t")).count() == 0
    spine = weekly.select("week_starting").distinct().count()
    assert b.where(F.col("n") != spine).count() == 0


def test_decomposition_parts_add_up(weekly):
    parts = X.seasonal_decomposition(D.history(weekly), 12).where(F.col("trend").isNotNull())
    worst = parts.select(F.max(F.abs(F.col("observed") - F.col("trend") - F.col("seasonal") - F.col("resid")))).first()[0]
    assert worst < 1e-9
    rows = X.seasonal_decomposition(D.history(weekly), 12)
    per_series = rows.groupBy(*D.SERIES).agg(F.sort_array(F.collect_list(F.struct("week_starting", "seasonal"))).alias("s"))
    for r in per_series.limit(20).collect():
        values = [e["seasonal"] for e in r["s"]]
        for start in range(0, len(values) - 12):
            assert abs(sum(values[start:start + 12])) < 1e-9


def test_histogram_and_density_laws(weekly):
    hist = X.demand_histogram(weekly).collect()
    assert sum(r["n"] for r in hist) == weekly.count()
    dens = sorted(X.demand_density(weekly).collect(), key=lambda r: r["i"])
    step = dens[1]["x"] - dens[0]["x"]
    assert all(r["density"] > 0 for r in dens)
    assert math.isclose(sum(r["density"] for r in dens) * step, 1.0, rel_tol=0.02)


def test_weekly_demand_ignores_input_order_and_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = D.weekly_demand_from_tables(t.shop_orders, t.order_items, t.places)
    shuffled = D.weekly_demand_from_tables(
        t.shop_orders.repartition(7).orderBy(F.rand(1)), t.order_items.repartition(5), t.places.repartition(3))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    via_lines = D.weekly_demand(D.order_lines(t.shop_orders, t.order_items, t.places))
    assert base.exceptAll(via_lines).count() == 0 and via_lines.exceptAll(base).count() == 0
