"""Visits of shoppers from small made-up purchases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from menucast.operators.visits import shopping_visits

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = "user_id string, event_time timestamp, quantity long, total_spent decimal(38,2)"


def visits(spark, purchases: list[tuple], pause: int = 60) -> dict[str, list[tuple]]:
    rows = [(user, None if s is None else START + dt.timedelta(seconds=s), 2, Decimal("1.50")) for user, s in purchases]
    found: dict[str, list[tuple]] = {}
    for r in shopping_visits(spark.createDataFrame(rows, SCHEMA), pause).orderBy("user_id", "visit").collect():
        first, last = (int((t.astimezone(dt.timezone.utc) - START).total_seconds()) for t in (r["started_at"], r["ended_at"]))
        assert r["quantity"] == 2 * r["purchases"] and r["total_spent"] == r["purchases"] * Decimal("1.50")
        found.setdefault(r["user_id"], []).append((r["visit"], first, last, r["purchases"]))
    return found


def test_a_full_pause_starts_a_new_visit(spark):
    assert visits(spark, [("a", 0), ("a", 3599), ("a", 3599), ("a", 7199), ("b", 10), (None, 5), ("c", None)]) == {
        "a": [(1, 0, 3599, 3), (2, 7199, 7199, 1)], "b": [(1, 10, 10, 1)]}
    assert visits(spark, []) == {}


def test_long_visits_cross_spans(spark):
    rng = random.Random(3)
    times = {f"u{u}": [] for u in range(20)}
    for purchases in times.values():
        at = rng.randrange(-10_000, 10_000)
        for _ in range(60):
            purchases.append(at)
            at += rng.choice((0, 600, 3500, 3599, 3600, 3601, 9000))
    expected = {}
    for user, purchases in times.items():
        groups: list[list[int]] = []
        for at in purchases:
            if groups and at - groups[-1][-1] < 3600:
                groups[-1].append(at)
            else:
                groups.append([at])
        expected[user] = [(i, g[0], g[-1], len(g)) for i, g in enumerate(groups, 1)]
    shuffled = [(user, at) for user, purchases in times.items() for at in purchases]
    rng.shuffle(shuffled)
    assert visits(spark, shuffled) == expected
