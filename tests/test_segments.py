"""K-means segments: planted clusters, nearest-centre law, numbering and centres."""

from __future__ import annotations

import numpy as np
import pytest

from menucast.operators import segments as S


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 10, 0], [10, 0, 0, 0], [0, 10, 0, 10]], dtype=float)
    rows, truth = [], {}
    for c in range(3):
        for j in range(40):
            v = centres[c] + rng.normal(0, 0.5, 4)
            uid = f"u{c}{j:03d}"
            truth[uid] = c
            idx = [i for i in range(4) if v[i] != 0]
            rows.append((uid, 4, idx, [float(v[i]) for i in idx]))
    vectors = spark.createDataFrame(rows, "user_id string, size int, indices array<int>, values array<double>")
    return vectors, truth


def test_recovers_planted_clusters_and_numbers_them(planted):
    vectors, truth = planted
    fit = S.fit_segments(vectors, k=3, seed=1, starts=3, max_iter=100)
    got = {r["user_id"]: r["cluster"] for r in fit.assignments.collect()}
    # Clusters are numbered by their smallest member id: u0..., u1..., u2... in order.
    assert got == truth
    centres = {r["cluster"]: r for r in fit.centres.collect()}
    assert sum(r["members"] for r in centres.values()) == 120
    cost = next(iter(centres.values()))["cost"]
    assert cost == pytest.approx(fit.cost, rel=1e-6)


def test_every_user_is_nearest_its_own_centre(planted):
    vectors, _ = planted
    fit = S.fit_segments(vectors, k=3, seed=3, starts=2, max_iter=100)
    assigned = {r["user_id"]: r["cluster"] for r in fit.assignments.collect()}
    again = {r["user_id"]: r["cluster"] for r in S.assign_segments(vectors, fit.centres).collect()}
    assert assigned == again
    centres = {r["cluster"]: np.array(r["centre"]) for r in fit.centres.collect()}
    dense = {}
    for r in vectors.collect():
        v = np.zeros(r["size"])
        v[r["indices"]] = r["values"]
        dense[r["user_id"]] = v
    for c, centre in centres.items():
        members = [dense[u] for u, k in assigned.items() if k == c]
        assert np.allclose(np.mean(members, axis=0), centre)


def test_assignment_ties_go_to_the_smaller_cluster(spark):
    vectors = spark.createDataFrame([("a", 1, [0], [1.0])], "user_id string, size int, indices array<int>, values array<double>")
    centres = spark.createDataFrame([(1, [0.0]), (0, [2.0])], "cluster int, centre array<double>")
    assert S.assign_segments(vectors, centres).first()["cluster"] == 0


def test_sums_do_not_depend_on_the_order_of_shoppers(spark):
    """Otherwise rounding keeps the centres moving and every fit runs to its last iteration."""
    values = np.random.default_rng(3).lognormal(size=2000)
    rows = [(f"u{i}", 1, [0], [float(v)]) for i, v in enumerate(values)]
    vectors = spark.createDataFrame(rows, "user_id string, size int, indices array<int>, values array<double>")
    stored = np.array([r.features.values[0] for r in S.as_ml_vectors(vectors).orderBy("user_id").collect()])
    assert len({float(np.cumsum(np.random.default_rng(i).permutation(stored))[-1]) for i in range(20)}) == 1
    assert np.allclose(np.sort(stored), np.sort(values), rtol=0, atol=1e-7)


def test_centres_improve_in_files_as_plain_k_means_would(spark):
    """Made-up shoppers, one of them without entries, and a centre too far away for anyone."""
    rng = np.random.default_rng(5)
    dense = np.round(rng.lognormal(size=(300, 6)) * (rng.random((300, 6)) < 0.5) * 1024) / 1024
    dense[7] = 0
    rows = [([int(i) for i in np.flatnonzero(v)], [float(x) for x in v[v != 0]]) for v in dense]
    first = {0: dense[[1, 2, 3]], 1: np.stack([dense[4], dense[5], np.full(6, 1e6)])}
    best = None
    for start, centres in first.items():
        centres = centres.copy()
        while True:
            distance = ((dense[:, None] - centres) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            new = np.array([dense[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(3)])
            if np.allclose(new, centres, rtol=0, atol=1e-12):
                break
            centres = new
        best = min(best or (np.inf,), (distance.min(axis=1).sum(), start, centres.tolist()))
    table = spark.createDataFrame([(s, c, f, float(v)) for s, cs in first.items() for c, centre in enumerate(cs) for f, v in [(S.MEMBERS, 0), *enumerate(centre)]],
                                  S.CENTRE_ROWS)
    vectors = spark.createDataFrame(rows, "indices array<int>, values array<double>").repartition(3)

    def improved(centres) -> tuple[np.ndarray, float]:
        found, cost = S.improve_centres(vectors, centres, 3, 6, 100, 0.0)
        got = np.zeros((3, 6))
        for r in found.where("feature_idx >= 0").collect():
            got[r["cluster"], r["feature_idx"]] = r["value"]
        return got, cost

    got, cost = improved(table)
    assert cost == pytest.approx(best[0]) and np.allclose(got, best[2])
    assert (improved(table.where("start = 1"))[0][2] == 1e6).all()


def test_passes_send_shoppers_to_python_in_blocks(spark, monkeypatch):
    """Made-up shoppers, every seventh without entries, in two partitions of several blocks each, and an empty partition."""
    rows = [([], []) if i % 7 == 0 else (list(range(i % 30 + 1)), [float(i + j) for j in range(i % 30 + 1)]) for i in range(5000)]
    vectors = spark.createDataFrame(rows, "indices array<int>, values array<double>").coalesce(2).union(
        spark.createDataFrame([], "indices array<int>, values array<double>"))
    sent = []
    plain = S.next_centres
    monkeypatch.setattr(S, "next_centres", lambda shoppers, *rest: sent.append(shoppers.collect()) or plain(shoppers, *rest))
    first = spark.createDataFrame([(0, c, f, v) for c in range(2) for f, v in [(S.MEMBERS, 0.0), (0, 4000.0 * c)]], S.CENTRE_ROWS)
    S.improve_centres(vectors, first, 2, 30, 2, 0.0)
    assert 2 < len(sent[0]) < 20
    found = []
    for block in sent[0]:
        lengths, features, values = (np.frombuffer(b, t) for b, t in zip(block, (np.int32, np.int32, np.float64), strict=True))
        cuts = np.cumsum(lengths)[:-1]
        found += [(f.tolist(), v.tolist()) for f, v in zip(np.split(features, cuts), np.split(values, cuts), strict=True)]
    assert sorted(found) == sorted(rows)


def test_spark_driver_gets_no_centres_while_they_improve(spark, monkeypatch):
    """MLlib sends all centres to Spark's driver in each of its iterations, so it only chooses the first ones."""
    iterations = []
    plain = S.KMeans
    monkeypatch.setattr(S, "KMeans", lambda **settings: iterations.append(settings["maxIter"]) or plain(**settings))
    vectors = spark.createDataFrame([(f"u{i}", 2, [i % 2], [float(i)]) for i in range(1, 30)], "user_id string, size int, indices array<int>, values array<double>")
    S.fit_segments(vectors, k=3, starts=2)
    assert iterations and set(iterations) == {0}
