"""Model bundles: save then load changes nothing; runs never mix."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from menucast.sources import models as M
from menucast.sources import store


def _models(spark, level):
    return spark.createDataFrame(
        [(1, 2, [0.1, 0.2], [0.3, 0.4], [1.0, 0.5, 0.0], level, "ok"),
         (3, 4, [0.0, 0.0], [0.0, 0.0], [0.0, 0.0, 0.0], 7.0, "fit_failed")],
        "place_id bigint, item_id bigint, ar array<double>, ma array<double>, state array<double>, "
        "last_level double, status string")


def test_demand_roundtrip_is_exact(spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    models = _models(spark, 12.0)
    M.save_demand_models(models, path, dt.datetime(2024, 12, 30))
    loaded = M.load_demand_models(spark, path)
    assert loaded.models.select(*models.columns).exceptAll(models).count() == 0
    assert models.exceptAll(loaded.models.select(*models.columns)).count() == 0
    meta = loaded.metadata.first()
    assert (meta["series"], meta["models_ok"], meta["version"]) == (2, 1, loaded.run_id)


def test_newest_committed_run_wins_and_stopped_runs_are_invisible(spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    M.save_demand_models(_models(spark, 1.0), path, dt.datetime(2024, 1, 1))
    M.save_demand_models(_models(spark, 2.0), path, dt.datetime(2024, 2, 1))
    # A run stopped after its models but before its metadata is never read.
    store.write_run(_models(spark, 3.0), path, "models", store.new_run_id())
    loaded = M.load_demand_models(spark, path)
    levels = {r["last_level"] for r in loaded.models.where(F.col("place_id") == 1).collect()}
    assert levels == {2.0}


def test_missing_bundle_is_reported(spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    try:
        M.load_demand_models(spark, path)
    except FileNotFoundError:
        return
    raise AssertionError("loading an empty bundle path must fail")


def test_demand_model_roundtrip_job_returns_the_trained_models(spark, data_root):
    import os

    from menucast.operators import demand as D
    from menucast.plans import demand_jobs as DJ

    sf = os.path.join(data_root, "sf0.001")
    loaded = DJ.demand_model_roundtrip_job(spark, sf)
    cols = ["place_id", "item_id", "ar", "ma", "sigma2", "aic", "last_level", "training_data_points",
            "nonzero_weeks", "last_week", "status"]
    fresh = DJ.train_models(D.history(DJ._weekly(spark, sf))).select(*cols)
    assert loaded.select(*cols).exceptAll(fresh).count() == 0
    assert fresh.exceptAll(loaded.select(*cols)).count() == 0
    assert loaded.select("version").distinct().count() == 1
