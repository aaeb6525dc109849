"""Serving and reporting jobs against brute-force recomputations in Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from menucast.operators import arima as A
from menucast.operators import customers as C
from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ
from menucast.sources.schemas import TABLES
from menucast.sources.tables import Tables


def _half_even(x: float) -> Decimal:
    return Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def test_forecast_report_matches_stored_models(spark, sf0001):
    report = {(r["place_id"], r["item_id"], r["steps"]): r
              for r in DJ.serve_demand_forecasts_job(spark, sf0001).collect()}
    models = {(r["place_id"], r["item_id"]): r for r in DJ.stored_models(spark, sf0001).collect()}
    checked = 0
    for (place, item, steps), row in report.items():
        model = models.get((place, item))
        if place is None or item is None or row["effective_steps"] < 1:
            expected = "invalid_request"
        elif model is None:
            expected = "no_model"
        else:
            expected = "ok" if model["status"] == "ok" else "fit_failed"
        assert row["status"] == expected
        if expected != "ok":
            continue
        fit = A.ArimaFit(ar=np.array([model["ar"]]), ma=np.array([model["ma"]]), sigma2=None, loglike=None,
                         aic=None, state=np.array([model["state"]]), last_level=np.array([model["last_level"]]),
                         ok=np.array([True]))
        raw = A.forecast_levels(fit, row["effective_steps"])[0]
        cents = [max(Decimal(0), _half_even(0.0 if math.isnan(v) else v)) for v in raw]
        total = sum(cents)
        assert row["total_predicted_period"] == pytest.approx(float(total), abs=0.011)
        assert row["average_predicted_weekly"] == pytest.approx(
            float((total / len(cents)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)), abs=0.011)
        checked += 1
    assert checked > 0


def test_forecast_dates_count_from_the_report_date(spark, sf0001):
    rows = DJ.forecast_all_series_job(spark, sf0001).collect()
    assert rows and all(r["forecast_date"] == dt.date(2024, 12, 30) + dt.timedelta(days=7 * r["step"]) for r in rows)
    assert all(r["predicted"] >= 0 for r in rows)


def test_pivot_round_trips_to_the_long_matrix(spark, sf0001):
    wide = CJ.user_item_pivot_job(spark, sf0001).toPandas().set_index("user_id")
    long = C.user_item_matrix(C.clean_events(Tables(spark, sf0001).user_events)).toPandas()
    assert wide.shape == (long["user_id"].nunique(), long["item_id"].nunique())
    for r in long.itertuples():
        assert wide.at[r.user_id, str(r.item_id)] == r.total_purchases
    assert int(wide.to_numpy().sum()) == int(long["total_purchases"].sum())


def test_default_lists_follow_the_stored_ranking(spark, sf0001):
    bundle = CJ.stored_segments(spark, sf0001)
    ranking = bundle.ranking.toPandas()
    clusters = dict(bundle.assignments.toPandas()[["user_id", "cluster"]].itertuples(index=False))
    recs = CJ.recommend_all_customers_job(spark, sf0001).toPandas()
    top = ranking[ranking["cluster_rank"] <= 3]
    expected = {c: sorted(g["item_id"]) for c, g in top.groupby("cluster")}
    for user, group in recs.groupby("user_id"):
        assert sorted(group["item_id"]) == expected[clusters[user]]
    assert set(recs["user_id"]) == {u for u, c in clusters.items() if c in expected}


def test_health_summary_counts_what_the_bundles_hold(spark, sf0001, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    t = Tables(spark, sf0001)
    row = CJ.health_summary_job(spark, str(tmp_path)).first()
    assert row["models_loaded"] == DJ.stored_models(spark, sf0001).where("status = 'ok'").count()
    assert row["total_users"] == C.clean_events(t.user_events).where("user_id IS NOT NULL").select("user_id").distinct().count()
    assert row["total_items"] == t.menu_catalog.where("price > 0").count()
    # Shoppers and items that arrive after training are not in the bundle.
    t.user_events.where("quantity > 0 AND original_price > 0").limit(1).withColumn("user_id", F.lit("arrived later")).write.mode("append").parquet(
        f"{tmp_path}/user_events.parquet")
    t.menu_catalog.where("price > 0").limit(3).write.mode("append").parquet(f"{tmp_path}/menu_catalog.parquet")
    assert CJ.health_summary_job(spark, str(tmp_path)).first() == row


def test_on_demand_forecasts_match_a_direct_fit(spark, sf0001):
    out = DJ.forecast_on_demand_job(spark, sf0001).toPandas()
    hist = {(r["place_id"], r["item_id"]): r["counts"] for r in DJ.series_history_job(spark, sf0001).collect()}
    assert len(out) > 0
    for (place, item), group in list(out.groupby(["place_id", "item_id"]))[:5]:
        fit = A.fit_arima(np.array([hist[(place, item)]], dtype=float), 2, 2)
        expected = A.forecast_levels(fit, len(group))[0]
        assert np.allclose(group.sort_values("step")["raw"].to_numpy(), expected, rtol=1e-9)


def test_arima111_rows_and_aic(spark, sf0001):
    out = DJ.forecast_arima111_30_job(spark, sf0001).toPandas()
    eligible = DJ.eligible_series_job(spark, sf0001).count()
    assert out.groupby(["place_id", "item_id"]).size().eq(30).all()
    assert out[["place_id", "item_id"]].drop_duplicates().shape[0] <= eligible
    hist = {(r["place_id"], r["item_id"]): r["counts"] for r in DJ.series_history_job(spark, sf0001).collect()}
    (place, item), group = next(iter(out.groupby(["place_id", "item_id"])))
    fit = A.fit_arima(np.array([hist[(place, item)]], dtype=float), 1, 1)
    assert group["aic"].iloc[0] == pytest.approx(-2 * fit.loglike[0] + 6, rel=1e-9)
    assert np.allclose(group.sort_values("step")["raw"].to_numpy(), A.forecast_levels(fit, 30)[0], rtol=1e-9)


def test_backtest_scores_match_a_direct_computation(spark, sf0001):
    scores = {(r["place_id"], r["item_id"]): r for r in DJ.demand_backtest_job(spark, sf0001).collect()}
    weekly = DJ._weekly(spark, sf0001).toPandas()
    cutoff = DJ.BACKTEST_CUTOFF
    train = weekly[weekly["week_starting"] < cutoff]
    spine = sorted(train["week_starting"].unique())
    assert scores
    for (place, item), row in list(scores.items())[:5]:
        s = train[(train["place_id"] == place) & (train["item_id"] == item)].set_index("week_starting")["total_orders"]
        levels = np.array([[float(s.get(w, 0)) for w in spine]])
        fit = A.fit_arima(levels, 2, 2)
        pred = [max(0.0, float(_half_even(v))) for v in A.forecast_levels(fit, 12)[0]]
        actual_rows = weekly[(weekly["place_id"] == place) & (weekly["item_id"] == item)].set_index("week_starting")
        actual = [int(actual_rows["total_orders"].get(cutoff + dt.timedelta(days=7 * h), 0)) for h in range(12)]
        assert row["actual_total"] == sum(actual)
        assert row["predicted_total"] == pytest.approx(sum(pred), abs=1e-6)
        assert row["mae"] == pytest.approx(np.mean([abs(p - a) for p, a in zip(pred, actual)]), abs=1e-12)


def test_trained_ranking_recomputes_from_stored_segments(spark, sf0001):
    from menucast.operators import segments as S
    bundle = CJ.stored_segments(spark, sf0001)
    t = Tables(spark, sf0001)
    clean = C.clean_events(t.user_events)
    again = S.segment_item_ranking(clean, bundle.assignments, C.item_details(C.catalog_day_parts(t.menu_catalog), clean))
    stored = CJ.trained_segment_item_ranking_job(spark, sf0001)
    assert stored.exceptAll(again).count() == 0 and again.exceptAll(stored).count() == 0
