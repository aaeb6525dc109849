"""Forecast ranges and reconciled forecasts against direct recomputations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from menucast.operators.forecast import forecast_intervals
from menucast.operators.reconcile import reconciled_forecasts
from menucast.plans import demand_jobs as DJ
from menucast.plans.common import REPORT_AS_OF


def level_errors(ar: list[float], ma: list[float], sigma2: float, steps: int) -> list[float]:
    """Push one unit shock through the model, and add up independent shocks."""
    changes: list[float] = []
    for t in range(steps):
        shock = 1.0 if t == 0 else ma[t - 1] if t <= len(ma) else 0.0
        changes.append(shock + sum(a * changes[t - 1 - i] for i, a in enumerate(ar) if t - 1 - i >= 0))
    return np.sqrt(sigma2 * np.cumsum(np.cumsum(changes) ** 2)).tolist()


def test_ranges_equal_shocks_pushed_through_the_model(spark, sf0001):
    rows = DJ.forecast_intervals_job(spark, sf0001).collect()
    raw = {(r["place_id"], r["item_id"], r["step"]): r["raw"] for r in DJ.forecast_all_series_job(spark, sf0001).collect()}
    assert rows and {(r["place_id"], r["item_id"], r["step"]): r["raw"] for r in rows} == raw
    for r in rows:
        error = level_errors(r["ar"], r["ma"], r["sigma2"], r["step"])[-1]
        assert r["std_error"] == pytest.approx(error, rel=1e-9)
        assert r["lower"] == pytest.approx(max(0, r["raw"] - 1.96 * error), abs=0.0051)
        assert r["upper"] == pytest.approx(max(0, r["raw"] + 1.96 * error), abs=0.0051)


def test_ranges_of_other_orders_and_constant_series(spark):
    models = spark.createDataFrame(
        [(1, 1, [0.5], [], 4.0, [1.0], 3.0, "ok"), (1, 2, [], [0.3, 0.2, -0.4], 1.0, [0.0] * 4, 3.0, "ok"),
         (1, 3, [0.0, 0.0], [0.0, 0.0], 0.0, [0.0] * 3, 5.0, "ok"), (1, 4, [0.1], [], 1.0, [0.0], 5.0, "fit_failed")],
        "place_id long, item_id long, ar array<double>, ma array<double>, sigma2 double, state array<double>, last_level double, status string")
    found = defaultdict(list)
    for r in sorted(forecast_intervals(models, REPORT_AS_OF.date(), 6).collect(), key=lambda r: r["step"]):
        found[r["item_id"]].append(r["std_error"])
    assert set(found) == {1, 2, 3} and found[3] == [0.0] * 6
    assert found[1] == pytest.approx(level_errors([0.5], [], 4.0, 6)) and found[2] == pytest.approx(level_errors([], [0.3, 0.2, -0.4], 1.0, 6))


def test_reconciled_items_share_the_total(spark):
    items = [(1, 1, 1, 6.0), (1, 2, 1, 2.0), (1, 3, 1, -5.0), (2, 1, 1, 0.0), (2, 2, 1, math.nan), (3, 1, 1, 4.0)]
    totals = [(1, 1, 12.0), (2, 1, 8.0), (9, 1, 5.0)]
    found = reconciled_forecasts(spark.createDataFrame(items, "place_id long, item_id long, step int, base double"),
                                 spark.createDataFrame(totals, "place_id long, step int, base double"))
    assert {(r["place_id"], r["item_id"]): (r["base"], r["reconciled"]) for r in found.collect()} == {
        (1, 1): (6.0, 7.5), (1, 2): (2.0, 2.5), (1, 3): (0.0, 0.0), (1, None): (12.0, 10.0),
        (2, 1): (0.0, 2.0), (2, 2): (0.0, 2.0), (2, None): (8.0, 4.0), (3, 1): (4.0, 4.0), (3, None): (None, 4.0)}


def test_every_selling_item_and_place_gets_reconciled_forecasts(spark, sf0001):
    rows = DJ.reconciled_forecasts_job(spark, sf0001).toPandas()
    series = {(r["place_id"], r["item_id"]) for r in DJ.weekly_demand_job(spark, sf0001).select("place_id", "item_id").distinct().collect()}
    items = rows[rows["item_id"].notna()]
    assert set(zip(items["place_id"], items["item_id"].astype(int), strict=True)) == series and len(items) == 12 * len(series)
    totals = rows[rows["item_id"].isna()].set_index(["place_id", "step"])["reconciled"]
    sums = items.groupby(["place_id", "step"])["reconciled"].sum()
    assert len(totals) == len(sums) and np.allclose(sums, totals.loc[sums.index])
