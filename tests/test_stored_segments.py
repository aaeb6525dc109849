"""Serving from stored segments: one feature space, held-out scores, new shoppers, and where bundles lie."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from menucast.functions.time import utc_timestamp
from menucast.operators import customers as C
from menucast.operators import segments as S
from menucast.plans import customer_jobs as CJ
from menucast.plans import demand_jobs as DJ
from menucast.plans.common import source_key
from menucast.sources.tables import Tables


def test_new_items_leave_known_shoppers_in_their_segment(spark, sf0001):
    bundle = CJ.stored_segments(spark, sf0001)
    clean = C.clean_events(Tables(spark, sf0001).user_events)
    other = clean.limit(5).withColumn("item_id", F.lit(-1).cast("long")).withColumn("user_id", F.lit("0new"))
    found = S.assign_segments(CJ.stored_space_vectors(clean.unionByName(other), bundle), bundle.centres)
    changed = found.join(bundle.assignments.withColumnRenamed("cluster", "trained"), "user_id").where("cluster != trained")
    assert changed.count() == 0
    assert found.count() == bundle.assignments.count() + 1


def test_backtest_counts_match_plain_python(spark, sf0001):
    cutoff = CJ.BACKTEST_CUTOFF
    bundle = CJ.stored_segments(spark, sf0001, cutoff)
    cluster = dict(map(tuple, bundle.assignments.select("user_id", "cluster").collect()))
    top = {(r["cluster"], r["item_id"]) for r in bundle.ranking.where("cluster_rank <= 3").collect()}
    rows = C.clean_events(Tables(spark, sf0001).user_events).where("item_id is not null and event_time is not null").select(
        "user_id", "item_id", "quantity", (F.col("event_time") >= utc_timestamp(cutoff)).alias("later")).collect()
    bought, amount, buyers = {}, {}, {}
    for user, item, quantity, later in rows:
        if user in cluster and later:
            bought.setdefault(user, set()).add(item)
        elif user in cluster:
            amount[item] = amount.get(item, 0) + quantity
            buyers.setdefault(item, set()).add(user)
    best = set(sorted(amount, key=lambda i: (-(7 * amount[i] + 3 * len(buyers[i])), i))[:3])
    expected = {(u, cluster[u], len(items), sum((cluster[u], i) in top for i in items), len(items & best)) for u, items in bought.items()}
    assert expected and set(map(tuple, CJ.recommendation_backtest_job(spark, sf0001).collect())) == expected


def test_new_shoppers_are_scored_from_the_stored_bundle(spark, sf0001):
    bundle = CJ.stored_segments(spark, sf0001, CJ.BACKTEST_CUTOFF)
    found = {r["user_id"]: r for r in CJ.score_new_shoppers_job(spark, sf0001).collect()}
    later = C.clean_events(Tables(spark, sf0001).user_events).where(F.col("event_time") >= utc_timestamp(CJ.BACKTEST_CUTOFF))
    known = {r[0] for r in bundle.assignments.select("user_id").collect()}
    items = {r[0] for r in bundle.scaling.select("item_id").collect()}
    events = [r for r in later.select("user_id", "item_id").collect() if r[0] is not None and r[0] not in known]
    assert set(found) == {u for u, _ in events}
    for user, row in found.items():
        assert row["unseen_items"] == len({i for u, i in events if u == user and i is not None and i not in items})
        assert 0 <= row["unseen_labels"] <= 4
        ranked = bundle.ranking.where((F.col("cluster") == row["cluster"]) & (F.col("cluster_rank") <= 3))
        assert row["recommended_items"] == [r[0] for r in ranked.select("item_id", "cluster_rank").distinct().orderBy("cluster_rank").collect()]
    assert CJ.stored_segments(spark, sf0001, CJ.BACKTEST_CUTOFF).run_id == bundle.run_id


def test_pivot_has_a_column_for_every_item(spark, sf0001):
    spark.conf.set("spark.sql.pivotMaxValues", "5")
    try:
        wide = CJ.user_item_pivot_job(spark, sf0001)
        assert len(wide.columns) > 6 and wide.count() > 0
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_uri_inputs_have_one_key_from_every_folder(tmp_path, monkeypatch):
    first = source_key("hdfs:///data/exports"), source_key("exports")
    monkeypatch.chdir(tmp_path)
    assert source_key("hdfs:///data/exports/") == first[0] and source_key("exports") != first[1]


def test_training_time_does_not_depend_on_the_local_clock(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        hist = spark.createDataFrame([(1, 1, [1, 2] * 12, [dt.date(2024, 1, 1)] * 24, 24)],
                                     "place_id long, item_id long, counts array<long>, weeks array<date>, nonzero_weeks int")
        seconds = DJ.train_models(hist).select(F.unix_timestamp("last_updated")).first()[0]
        assert abs(seconds - time.time()) < 600
    finally:
        monkeypatch.undo()
        time.tzset()
