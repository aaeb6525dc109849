from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_effect(spark, sf001):
    docs = start = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema.simpleString() == start.schema.simpleString()
        kept.append((docs.count(), docs.selectExpr("sum(n_chars)").first()[0]))
    total = start.count(), start.selectExpr("sum(n_chars)").first()[0]
    assert total[0] > kept[0][0] == kept[1][0] > kept[2][0] > kept[3][0] > total[0] / 2
    assert total[1] > kept[0][1] > kept[1][1]


def test_run_gives_tokens_of_odd_tables(spark, odd):
    tokens = corpus_pipeline.run(spark, odd)
    assert tokens.columns == ["doc_id", "ids", "decoded"]
    assert tokens.count() > 0 and tokens.where("ids is null or decoded is null").count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (6, "a b c"), (7, "other words here")], "doc_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 4, 7]
