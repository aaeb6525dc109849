from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from menucast.llm.lexical_search import benchmark_matches, index_documents, search_index, store_index, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    """Score every document for every query."""
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs if plain_terms(text) and doc_id is not None]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    queries: dict = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(plain_terms(text))
    for item_id, terms in queries.items():
        scored = []
        for doc_id, counts in held:
            m = 10 + 90 * sum(counts.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms if counts[t])
            scored.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1) if score < 0}
    return out


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_terms():
    for text in (None, "", "Don't STOP-me 3.14 ÉTE İx 你好,you", "\x85a\xa0b c _d`e{f"):
        assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_ranking_equals_scoring_every_document(spark, odd):
    docs = rows(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))
    items = rows(spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text"))
    found = rows(benchmark_matches(spark, odd))
    assert len(found) == len(set(found)) and set(found) == brute(docs, items, 10)


def test_odd_rows_ties_and_query_blocks(spark):
    docs = [(9, "red fox"), (3, "red fox"), (5, "RED fox fox"), (1, None), (2, ""), (4, "?!"), (None, "red"), (7, "blue " * 5000 + "red"),
            *((i, f"word{i % 7} filler text") for i in range(100, 700))]
    items = [(1, "Red!"), (2, None), (3, "word3 fox"), (3, "blue"), (4, "nothing here"), (None, "fox"), (5, "filler text word1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("1 as terms", "*", "2 as counts").repartition(3)
    index = index_documents(table)
    queries = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 1000):
        found = rows(search_index(index, queries, 4, block))
        assert len(found) == len(set(found)) and set(found) == brute(docs, items, 4)
    assert search_index(index_documents(table.limit(0)), queries).count() == 0
    assert search_index(index, queries.limit(0)).count() == 0


def test_index_is_stored_in_small_row_groups(spark):
    """Made-up texts of 3 MB: a task that writes or reads the index must not hold all of its shards at once."""
    words = F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.hex(F.xxhash64(F.col("id"), i)))
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in store_index(docs).inputFiles()]
    groups = [f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(groups) >= 6 and max(groups) <= 4
