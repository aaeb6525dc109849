from __future__ import annotations

import random
from collections import Counter

import numpy as np

from menucast.llm import passage_dedup
from menucast.llm.common import Minima
from menucast.llm.passage_dedup import document_passages, remove_repeated_passages


def brute(texts: list[str | None], size: int) -> list[tuple[str, int, int]]:
    """Count every window of every text, then leave out the words of those that occur again."""
    split = [[w.decode() for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(words[i:i + size]) for words in split for i in range(len(words) - size + 1))
    out = []
    for words in split:
        gone = {j for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def test_next_value_below_a_bound():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 99):
        values = rng.integers(-3, 9, size)
        start, bound = rng.integers(0, size + 1, 200), rng.integers(-4, 10, 200)
        want = [next((i for i in range(s, size) if values[i] < b), size) for s, b in zip(start, bound, strict=True)]
        assert Minima(values).next_below(start, bound).tolist() == want


def check(spark, texts: list[str | None], size: int) -> None:
    docs = spark.createDataFrame([(i % 50 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int").selectExpr(
        "'x' as doc", "*", "7 as spans", "8 as key").repartition(5)
    found = remove_repeated_passages(docs, size)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    rows = sorted(found.select("row", "text", "n_words", "n_removed").collect())
    assert [tuple(r)[1:] for r in rows] == brute(texts, size)


def test_texts_from_few_words_equal_counting_all_windows(spark, monkeypatch):
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 40))) for _ in range(12)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.4 else rng.choice("uvwxyz") for _ in range(rng.randint(0, 9))) for _ in range(150)]
    texts += [None, "", " \t\n", "one", "r " * 300, "r " * 9, "é b " * 20, texts[0], texts[1], "p q " * 4000]
    check(spark, texts, 8)
    # Common sequences are dealt window by window, and shards hold only a few pieces.
    monkeypatch.setattr(passage_dedup, "PIECES_PER_KEY", 2)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", 1000)
    check(spark, texts, 8)
    check(spark, texts, 5)


def test_documents_equal_counting_all_windows(spark, odd):
    import hashlib

    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = [(r["doc_id"], n, gone, hashlib.sha256(text.encode()).hexdigest())
            for r, (text, n, gone) in zip(docs, brute([r["text"] for r in docs], 35), strict=True)]
    assert sorted(map(tuple, document_passages(spark, odd).collect())) == sorted(want)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
