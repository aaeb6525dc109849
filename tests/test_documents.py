"""The exported JSON documents carry the report's values, the lists and the model's metadata."""

from __future__ import annotations

import datetime as dt
import json

from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ


def _documents(df) -> list[dict]:
    return [json.loads(r["document"]) for r in df.collect()]


def test_forecast_documents_match_report_and_models(spark, sf0001):
    as_of = dt.datetime(2024, 12, 16)
    docs = _documents(DJ.export_forecast_documents_job(spark, sf0001, as_of))
    report = {(r["place_id"], r["item_id"], r["steps"]): r for r in DJ.serve_demand_forecasts_job(spark, sf0001, as_of).collect()}
    models = {(r["place_id"], r["item_id"]): r for r in DJ.stored_models(spark, sf0001).collect()}
    assert len(docs) == len(report)
    answered = 0
    for doc in docs:
        row = report[doc.get("place_id"), doc.get("item_id"), doc.get("steps")]
        assert doc["status"] == row["status"]
        assert doc["comparison"]["current_weekly_orders"] == row["current_weekly_orders"]
        if row["status"] != "ok":
            continue
        answered += 1
        assert [f["step"] for f in doc["forecast"]] == list(range(1, row["effective_steps"] + 1))
        assert doc["forecast"][0]["date"] == "2024-12-23"
        assert abs(sum(f["predicted"] for f in doc["forecast"]) - row["total_predicted_period"]) < 1e-6
        model = models[row["place_id"], row["item_id"]]
        assert doc["model"]["training_data_points"] == model["training_data_points"]
        assert dt.datetime.fromisoformat(doc["model"]["last_updated"]).year == model["last_updated"].year
    assert answered


def test_recommendation_documents_match_report_and_bundle(spark, sf0001):
    docs = _documents(CJ.export_recommendation_documents_job(spark, sf0001))
    report = {(r["customer_id"], r["top_n"]): r for r in CJ.serve_recommendations_job(spark, sf0001).collect()}
    ranking = {(r["cluster"], r["item_id"]): r for r in CJ.stored_segments(spark, sf0001).ranking.collect()}
    assert len(docs) == len(report)
    answered = 0
    for doc in docs:
        row = report[doc.get("customer_id"), doc.get("top_n")]
        assert doc["status"] == row["status"]
        assert doc["metadata"]["clusters"] == CJ.K
        if row["status"] != "ok":
            continue
        answered += 1
        assert len(doc["recommendations"]) == row["total_recommendations"]
        for item in doc["recommendations"]:
            ranked = ranking[row["cluster_id"], item["item_id"]]
            assert (item["total_purchases"], item["unique_users"]) == (ranked["total_purchases"], ranked["unique_users"])
    assert answered
