"""Segment training on real rows: the k-means laws and the stored bundle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from menucast.operators import segments as S
from menucast.plans import customer_jobs as CJ
from menucast.sources.models import load_segment_bundle


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    path = CJ.train_customer_segments(spark, sf0001)
    return load_segment_bundle(spark, path), CJ.features(spark, sf0001).vectors()


def test_every_user_has_a_nonempty_cluster(trained):
    bundle, vectors = trained
    assert bundle.assignments.count() == vectors.count()
    sizes = {r["cluster"]: r["members"] for r in bundle.centres.collect()}
    assert sorted(sizes) == list(range(len(sizes))) and all(n > 0 for n in sizes.values())
    first = bundle.assignments.groupBy("cluster").agg(F.min("user_id").alias("u")).orderBy("cluster")
    firsts = [r["u"] for r in first.collect()]
    assert firsts == sorted(firsts)


def test_users_are_nearest_their_own_cluster_mean(trained):
    bundle, vectors = trained
    again = S.assign_segments(vectors, bundle.centres)
    diff = again.join(bundle.assignments.withColumnRenamed("cluster", "stored"), "user_id").where(
        F.col("cluster") != F.col("stored"))
    assert diff.count() == 0


def test_cost_is_the_recomputed_sum(trained):
    bundle, vectors = trained
    centres = {r["cluster"]: np.array(r["centre"]) for r in bundle.centres.collect()}
    assigned = {r["user_id"]: r["cluster"] for r in bundle.assignments.collect()}
    total = 0.0
    for r in vectors.collect():
        v = np.zeros(r["size"])
        v[r["indices"]] = r["values"]
        total += float(np.sum((v - centres[assigned[r["user_id"]]]) ** 2))
    assert bundle.centres.first()["cost"] == pytest.approx(total, rel=1e-6)
    assert bundle.metadata.first()["cost"] == pytest.approx(total, rel=1e-6)


def test_bundle_holds_all_parts(trained):
    bundle, _ = trained
    meta = bundle.metadata.first()
    assert (meta["k"], meta["seed"], meta["starts"], meta["max_iter"]) == (8, 42, 10, 300)
    assert meta["users"] == bundle.assignments.count()
    assert meta["items"] == bundle.item_details.count()
    assert set(bundle.codes.select("column").distinct().toPandas()["column"]) == {
        "age_group", "area", "gender", "country"}
    assert len(bundle.model.clusterCenters()) == bundle.centres.count()
