from __future__ import annotations

from menucast.llm.quality import document_quality, fit_quality, judge_quality, keep_good


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 != 0"))
    rows = judge_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").selectExpr("keep", "quality = 1 as good").collect()
    assert len(rows) > 50
    assert sum(r["keep"] == r["good"] for r in rows) / len(rows) > 0.95


def test_repeated_words_are_bad_content(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 4 != 0"))
    bad = judge_quality(docs, model).join(labels.where("doc_id % 4 = 0 and quality = 0"), "doc_id").select("keep", "content_score").collect()
    assert len(bad) > 100
    assert sum(not r["keep"] for r in bad) / len(bad) > 0.98
    assert sum(r["content_score"] < 0.5 for r in bad) / len(bad) > 0.98


def test_odd_rows_are_all_judged(spark, odd):
    found = document_quality(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert found.where("score is null or score < 0 or score > 1 or keep is null").count() == 0


def test_without_labels_everything_is_kept(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "s", "en", 0), (3, "x" * 100_000, "s", "en", -5)],
                                 "doc_id long, text string, source string, lang string, n_chars long").selectExpr("*", "1 as keep", "1 as quality")
    for labels in ([], [(1, 1, 0), (2, None, 0)]):
        kept = keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert kept.count() == 3 and kept.columns == docs.columns
    few = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    assert judge_quality(docs, fit_quality(docs, few)).count() == 3
    assert keep_good(docs.limit(0), few).count() == 0


def test_rows_are_kept_by_their_text_whatever_their_id(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    known = keep_good(docs, labels)
    model = fit_quality(docs, labels)
    assert known.count() == judge_quality(docs, model).where("keep").count() < docs.count()
    bare = judge_quality(docs.selectExpr("cast(null as long) as doc_id", "text", "source", "lang", "n_chars"), model)
    assert bare.where("keep").count() == known.count()
