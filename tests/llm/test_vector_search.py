from __future__ import annotations

import math
import random

from menucast.llm import vector_search
from menucast.llm.vector_search import nearest_embeddings, quantize, top_k


def brute(rows, k=20, every=20):
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in vectors.items():
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q and len(b) == len(a))
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_search_is_exact_over_many_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 150)
    monkeypatch.setattr(vector_search, "ROWS_AT_ONCE", 100)
    random.seed(3)
    rows = [(i, [random.gauss(0, 1) * 0.9 ** d for d in range(50)]) for i in range(700)]
    rows += [(i, rows[i % 7][1]) for i in range(700, 760)]  # ties
    vectors = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert set(map(tuple, top_k(vectors.where("vec_id % 20 = 0"), vectors).collect())) == brute(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, -0.01]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (5, [0.5, 0.5]), (6, [1e6, 3e7]), (20, [0.0, 0.0])]
    table = spark.createDataFrame([*rows, (None, [1.0, 1.0])], "vec_id long, embedding array<double>").selectExpr("*", "1 as vector", "2 as score")
    vectors = quantize(table)
    assert set(map(tuple, top_k(vectors.where("vec_id % 20 = 0"), vectors).collect())) == brute(rows)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_embeddings_match_brute_force(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = nearest_embeddings(spark, odd).collect()
    assert set(map(tuple, found)) == brute(rows) and len(found) == len(set(found))


def test_repeated_ids_count_once(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [3.0, 1.0]), (1, [2.0, 5.0]), (2, [1.5, 0.0])]
    vectors = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_k(vectors.where("vec_id = 20"), vectors).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 1, 2 * 64 * 64), (20, 2, 2, 96 * 64)]
