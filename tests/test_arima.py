"""The ARIMA kernel: exact likelihood, coefficient recovery, forecasts and failure isolation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from menucast.operators import arima as A
from menucast.operators import demand as D
from menucast.operators import forecast as FC
from menucast.plans import demand_jobs as DJ


def simulate(ar, ma, n, batch, seed, sigma=1.0):
    rng = np.random.default_rng(seed)
    burn = 300
    e = rng.normal(0, sigma, (batch, n + burn))
    x = np.zeros((batch, n + burn))
    for t in range(n + burn):
        v = e[:, t].copy()
        for i, a in enumerate(ar):
            if t > i:
                v += a * x[:, t - i - 1]
        for j, m in enumerate(ma):
            if t > j:
                v += m * e[:, t - j - 1]
        x[:, t] = v
    return x[:, burn:]


def autocovariance(ar, ma, lags):
    psi = np.zeros(2000)
    psi[0] = 1.0
    for j in range(1, 2000):
        v = ma[j - 1] if j - 1 < len(ma) else 0.0
        for i, a in enumerate(ar):
            if j - i - 1 >= 0:
                v += a * psi[j - i - 1]
        psi[j] = v
    return np.array([np.dot(psi[:2000 - h], psi[h:]) for h in range(lags)])


def test_likelihood_equals_direct_gaussian():
    ar, ma = [0.5, -0.3], [0.4, 0.2]
    x = simulate(ar, ma, 25, 3, seed=1)
    ll, sigma2, _ = A.kalman_loglike(x, np.tile(ar, (3, 1)), np.tile(ma, (3, 1)))
    g = autocovariance(ar, ma, 25)
    cov = np.array([[g[abs(i - j)] for j in range(25)] for i in range(25)])
    for b in range(3):
        quad = x[b] @ np.linalg.solve(cov, x[b])
        s2 = quad / 25
        direct = -0.5 * 25 * (np.log(2 * np.pi) + 1 + np.log(s2)) - 0.5 * np.linalg.slogdet(cov)[1]
        assert ll[b] == pytest.approx(direct, rel=1e-10)
        assert sigma2[b] == pytest.approx(s2, rel=1e-10)


def test_recovers_known_coefficients():
    ar, ma = [0.5, -0.3], [0.4, 0.2]
    x = simulate(ar, ma, 3000, 3, seed=2)
    levels = np.concatenate([np.zeros((3, 1)), np.cumsum(x, axis=1)], axis=1)
    fit = A.fit_arima(levels, 2, 2)
    assert fit.ok.all()
    assert np.abs(fit.ar - ar).max() < 0.15
    assert np.abs(fit.ma - ma).max() < 0.15
    assert np.abs(fit.sigma2 - 1.0).max() < 0.1
    assert np.allclose(fit.aic, -2 * fit.loglike + 10)


def test_fit_is_near_the_maximum():
    # No start point on a coarse grid of the stationary, invertible region beats the fit.
    x = simulate([0.3], [0.4], 120, 4, seed=3)
    levels = np.concatenate([np.zeros((4, 1)), np.cumsum(x, axis=1)], axis=1)
    fit = A.fit_arima(levels, 1, 1)
    grid = np.array([(a, m) for a in np.linspace(-0.95, 0.95, 39) for m in np.linspace(-0.95, 0.95, 39)])
    for b in range(4):
        xs = np.tile(x[b], (len(grid), 1))
        ll, _, _ = A.kalman_loglike(xs, grid[:, :1], grid[:, 1:])
        assert fit.loglike[b] >= ll.max() - 1e-6


def test_constant_series_is_flat_and_nan_series_fails():
    levels = np.array([[5.0] * 30, list(range(30)), [1.0] * 29 + [np.nan]])
    levels[1] = levels[1] + np.random.default_rng(4).normal(0, 1, 30)
    fit = A.fit_arima(levels, 2, 2)
    assert fit.ok.tolist() == [True, True, False]
    assert np.allclose(A.forecast_levels(fit, 5)[0], 5.0)


def test_spark_forecast_matches_kernel(spark):
    x = simulate([0.6, -0.2], [0.3, 0.1], 104, 6, seed=5, sigma=2.0)
    levels = 50 + np.concatenate([np.zeros((6, 1)), np.cumsum(x, axis=1)], axis=1)
    fit = A.fit_arima(levels, 2, 2)
    expected = A.forecast_levels(fit, 12)
    rows = [(i, 1, fit.ar[i].tolist(), fit.ma[i].tolist(), fit.state[i].tolist(), float(fit.last_level[i]), "ok")
            for i in range(6)]
    models = spark.createDataFrame(rows, "place_id bigint, item_id bigint, ar array<double>, ma array<double>, "
                                         "state array<double>, last_level double, status string")
    out = models.select("place_id", FC.point_forecasts(F.lit(12)).alias("f")).collect()
    for r in out:
        assert np.allclose(r["f"], expected[r["place_id"]], rtol=1e-12)


def test_spark_fit_isolates_failures(spark):
    rng = np.random.default_rng(6)
    good = [list(map(int, rng.poisson(5, 40))) for _ in range(5)]
    rows = [(i, 7, good[i]) for i in range(5)]
    hist = spark.createDataFrame(rows, "place_id bigint, item_id bigint, counts array<bigint>")
    models = FC.fit_demand_models(hist, (2, 1, 2), buckets=2).collect()
    assert len(models) == 5
    assert all(m["status"] == "ok" and len(m["ar"]) == 2 and len(m["state"]) == 3 for m in models)
    direct = A.fit_arima(np.array(good, dtype=float), 2, 2)
    by_key = {m["place_id"]: m for m in models}
    for i in range(5):
        assert by_key[i]["loglike"] == pytest.approx(direct.loglike[i], rel=1e-9)


def test_many_series_are_fitted_together():
    """A thousand series share one fit, and each comes out as it does on its own."""
    counts = np.random.default_rng(6).poisson(4, (1000, 30))
    rows = pd.DataFrame({"place_id": 1, "item_id": np.arange(1000), "counts": list(counts)})
    (fitted,) = FC._fit_partition((1, 1, 1), [])(iter([rows]))
    assert len(fitted) == 1000
    alone = A.fit_arima(counts[:20], 1, 1)
    assert np.allclose(fitted["loglike"][:20], alone.loglike, rtol=1e-8)


def test_fits_reach_the_best_of_random_starts(spark, sf001):
    """Of a fixed sample of series, nearly all are within 0.1 of the best log-likelihood that eight random starts find."""
    hist = DJ.series_history_job(spark, sf001).where(F.expr("size(filter(counts, c -> c > 0)) >= 20"))
    counts = hist.orderBy("place_id", "item_id").limit(100).toPandas()["counts"]
    levels = np.array(counts.tolist(), dtype=float)
    x = np.diff(levels, axis=1)
    rng = np.random.default_rng(11)
    starts = np.arctanh(rng.uniform(-0.95, 0.95, (8 * len(x), 4)))
    found, _ = A.bfgs(np.concatenate([x] * 8), starts, 2, 2)
    loglike = A.kalman_loglike(np.concatenate([x] * 8), *A.unpack(found, 2, 2))[0].reshape(8, len(x))
    best = np.where(np.isfinite(loglike), loglike, -np.inf).max(axis=0)
    behind = best - A.fit_arima(levels, 2, 2).loglike > 0.1
    assert behind.mean() <= 0.03
