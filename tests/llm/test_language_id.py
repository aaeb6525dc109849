from __future__ import annotations

import numpy as np

from menucast.llm.language_id import LanguageFilters, document_languages, fit_languages, grams, identify, letters, typical_grams


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    rows = found.selectExpr("lang = lang_pred").collect()
    assert len(rows) > 100
    assert np.mean([r[0] for r in rows]) > 0.97


def test_odd_rows(spark, odd):
    found = document_languages(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    learned = {r["lang"] for r in rows if r["lang"]} | {"und"}
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["lang_pred"] in learned
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))


def test_texts_without_letters_and_without_languages(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "a"), (3, "12 _ !", "a"), (4, "word", "a"), (5, "ж", None), (6, "½ ② ٣", "a")], "doc_id long, text string, lang string")
    docs = docs.selectExpr("*", "1 as score", "2 as lang_pred")
    found = {r[0]: r[1] for r in identify(docs, fit_languages(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "a", 5: "a", 6: "und"}
    nothing = fit_languages(docs.where("lang is null"))
    assert {r[1] for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), nothing).count() == 0


def test_more_languages_than_bits_in_a_word():
    texts = [f"{chr(0x4E00 + 37 * i) * 8}" for i in range(100)]
    filters = LanguageFilters.of({f"l{i:03}": np.unique(grams([t])[0]) for i, t in enumerate(texts)})
    assert filters.decide(texts)[0] == [f"l{i:03}" for i in range(100)]


def test_filters_decide_as_plain_sets_do(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    learned: dict[str, set[int]] = {}
    for lang, gram in typical_grams(docs).collect():
        learned.setdefault(lang, set()).add(gram)
    texts = [t for t in (letters(r["text"] or "") for r in docs.select("text").collect()) if t]
    names, _ = fit_languages(docs).decide(texts)
    clear = 0
    for text, name in zip(texts, names, strict=True):
        own = grams([text])[0].tolist()
        counts = sorted(((sum(g in known for g in own), lang) for lang, known in learned.items()), reverse=True)
        if counts[0][0] > 1.05 * counts[1][0] + 5:  # false positives of a filter may turn closer ones
            clear += 1
            assert name == counts[0][1]
    assert clear > 100


def test_the_fit_reads_whole_texts(spark):
    docs = spark.createDataFrame([(1, "common " * 20_000 + "zyzzyva", "a"), (2, "common " * 20_000 + "qwertz", "b")], "doc_id long, text string, lang string")
    assert fit_languages(docs).decide(["zyzzyva", "qwertz"])[0] == ["a", "b"]
