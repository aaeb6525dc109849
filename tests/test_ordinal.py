"""The distributed rank equals a plain sort of the distinct values."""

from __future__ import annotations

from pyspark.sql import functions as F

from menucast.operators.ordinal import dense_ordinal


def test_ranks_match_sorted_distinct_values(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1237).alias("v")).union(
        spark.createDataFrame([(None,)], "v bigint"))
    ranked = dense_ordinal(df, "v", partitions=13).collect()
    expected = sorted({r["v"] for r in df.collect() if r["v"] is not None})
    assert sorted((r["ordinal"], r["v"]) for r in ranked) == list(enumerate(expected))


def test_single_value(spark):
    df = spark.createDataFrame([(5,), (5,)], "v bigint")
    assert [(r["v"], r["ordinal"]) for r in dense_ordinal(df, "v", partitions=4).collect()] == [(5, 0)]
