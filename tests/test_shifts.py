"""Level shifts against a plain search of each series by itself."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from menucast.operators.shifts import CHANCE_LIMIT, MIN_WEEKS, demand_shifts
from menucast.plans import demand_jobs as DJ

SCHEMA = "place_id long, item_id long, weeks array<date>, counts array<long>"


def search(counts: np.ndarray, start: int = 0) -> list[int]:
    """Positions at which a new level starts."""
    n = len(counts)
    places = range(MIN_WEEKS, n - MIN_WEEKS + 1)
    strays = [abs(n * int(counts[:k].sum()) - k * int(counts.sum())) for k in places]
    if not strays or max(strays) == 0 or max(strays) < CHANCE_LIMIT * n ** 1.5 * counts.std():
        return []
    k = places[strays.index(max(strays))]
    return [*search(counts[:k], start), start + k, *search(counts[k:], start + k)]


def expected(weeks: list[dt.date], counts: list[int]) -> list[tuple]:
    counts = np.array(counts, np.int64)
    edges = [0, *search(counts), len(counts)]
    return [(weeks[b], b - a, c - b, counts[a:b].mean(), counts[b:c].mean()) for a, b, c in zip(edges, edges[1:], edges[2:])]


def check(found, series: dict[tuple, tuple]) -> int:
    rows = {key: [] for key in series}
    for r in sorted(found, key=lambda r: r["shift_week"]):
        rows[r["place_id"], r["item_id"]].append(tuple(r)[2:])
    for key, (weeks, counts) in series.items():
        want = expected(weeks, counts)
        assert [r[:3] for r in rows[key]] == [w[:3] for w in want], key
        assert [x for r in rows[key] for x in r[3:]] == pytest.approx([x for w in want for x in w[3:]])
    return len(found)


def test_shifts_equal_a_search_of_each_series(spark):
    rng = np.random.default_rng(4)
    weeks = [dt.date(2023, 1, 2) + dt.timedelta(weeks=i) for i in range(90)]
    shapes = [[5] * 90, [0] * 90, [0] * 40 + [9] * 50, [3] * 82 + [30] * 8, [3] * 83 + [30] * 7, [1, 9] * 45, [10 ** 9] * 45 + [0] * 45]
    shapes += [np.repeat(rng.integers(0, 30, 5), 18) + rng.poisson(4, 90) for _ in range(30)]
    series = {(i % 3, i): (weeks, [int(c) for c in counts]) for i, counts in enumerate(shapes)}
    series |= {(7, 1): (weeks[:5], [1, 2, 3, 4, 5]), (7, 2): (weeks[:16], [1] * 8 + [7] * 8), (7, 3): ([], [])}
    table = spark.createDataFrame([(*key, *value) for key, value in series.items()], SCHEMA)
    found = demand_shifts(table).collect()
    assert check(found, series) > 40
    assert [(r["shift_week"], r["level_before"], r["level_after"]) for r in found if r["item_id"] == 2 and r["place_id"] == 2] == [(weeks[40], 0, 9)]
    assert demand_shifts(table.limit(0)).count() == 0


def test_job_covers_every_modelled_series(spark, sf0001):
    kept = [r for r in DJ.series_history_job(spark, sf0001).collect() if r["nonzero_weeks"] >= 20]
    spine = sorted({r["week_starting"] for r in DJ.weekly_demand_job(spark, sf0001).select("week_starting").distinct().collect()})
    check(DJ.demand_shifts_job(spark, sf0001).collect(), {(r["place_id"], r["item_id"]): (spine, r["counts"]) for r in kept})
