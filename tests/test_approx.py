"""Approximate aggregates stay inside their allowed error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ
from menucast.operators import customers as C
from menucast.sources.tables import Tables


def test_item_buyers_within_five_percent(spark, sf001):
    approx = CJ.approx_item_unique_users_job(spark, sf001)
    exact = C.item_popularity(C.clean_events(Tables(spark, sf001).user_events))
    rows = approx.join(exact, "item_id").collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert abs(r["approx_unique_users"] - r["unique_users"]) <= 0.05 * r["unique_users"]
        if r["unique_users"] == 1:
            assert r["approx_unique_users"] == 1.0
    totals = {r["item_id"]: r["total_purchases"] for r in exact.collect()}
    assert all(totals[r["item_id"]] == r["total_purchases"] for r in approx.collect())


def test_quantiles_within_rank_error(spark, sf001):
    q = {r["q"]: r["value"] for r in DJ.approx_demand_quantiles_job(spark, sf001).collect()}
    values = sorted(r[0] for r in DJ._weekly(spark, sf001).select("total_orders").collect())
    n = len(values)
    assert list(q) == sorted(q) and q[0.5] <= q[0.9] <= q[0.99]
    for p, v in q.items():
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_active_users_within_two_percent(spark, sf001):
    row = CJ.approx_active_users_job(spark, sf001).first()
    exact = CJ.recent_user_activity_job(spark, sf001)
    assert abs(row["active_users"] - exact.count()) <= 0.02 * exact.count()
    events = Tables(spark, sf001).user_events.where(
        F.col("user_id").isNotNull() & (F.col("event_time") >= F.lit("2024-11-30 00:00:00").cast("timestamp")))
    assert row["events"] == events.count()
