from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from menucast.llm.near_duplicates import close_links, components, document_near_duplicates, fingerprints, near_duplicate_groups


def brute_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in prints}


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("bands,cell_rows", [(5, 1024), (5, 20), (3, 50), (1, 1024)])
def test_trees_find_every_link(spark, bands, cell_rows):
    random.seed(bands)
    prints = {}
    for centre in range(60):
        value = random.getrandbits(64)
        for _ in range(random.choice([1, 2, 12])):
            prints[len(prints)] = value
            for _ in range(random.randint(1, 5)):
                value ^= 1 << random.randrange(64)
    prints = {i: p for p, i in {p: i for i, p in reversed(prints.items())}.items()}
    table = spark.createDataFrame([(i, signed(p)) for i, p in prints.items()], "id long, print long")
    links = close_links(table, 4, bands=bands, leaf_rows=8, cell_rows=cell_rows)
    low = {r["high"]: r["low"] for r in components(links).collect()}
    assert {i: low.get(i, i) for i in prints} == brute_groups(prints, 4)


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.seed(1)
    random.shuffle(order)
    pairs = [(max(a, b), min(a, b)) for a, b in zip(order, order[1:])]
    found = components(spark.createDataFrame(pairs, "high long, low long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 200)]


def test_odd_texts(spark):
    texts = {5: None, 2: "", 9: " \n\t ", 4: "One two", 3: "one TWO", 7: "a\u00a0b É é " * 3, 8: "w%d " * 9000 % tuple(range(9000))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 as print", "2 as id")
    assert {r[0]: r[1] for r in fingerprints(docs).collect()} == {i: signed(brute_print(t)) for i, t in texts.items()}
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {5: 2, 2: 2, 9: 2, 4: 3, 3: 3, 7: 7, 8: 8}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_documents_match_brute_force(spark, odd):
    prints = {r[0]: brute_print(r[1]) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in document_near_duplicates(spark, odd).collect()}
    groups = brute_groups(prints, 4)
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_rows_without_an_id_take_no_part(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "only here"), (4, "a b c"), (6, "a b c"), (6, "a b c")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicate_groups(docs).collect()) == [(0, 0), (0, 0), (4, 4), (6, 4), (6, 4)]
