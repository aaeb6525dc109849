from __future__ import annotations

from menucast.llm.line_dedup import dedup_lines, document_line_dedup


def brute(texts: dict[int, str | None]) -> dict[int, tuple[str | None, int]]:
    """Walk over all windows in order and cover those seen before."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, covered = (text or "").split("\n"), set()
        for i in range(max(1, len(lines) - 2)):
            window = tuple(lines[i:i + 3])
            if any(line.strip() for line in window):
                if window in seen:
                    covered |= set(range(i, i + len(window)))
                seen.add(window)
        out[doc_id] = None if text is None else "\n".join(t for i, t in enumerate(lines) if i not in covered), len(covered)
    return out


def test_odd_texts(spark):
    texts = {
        4: "a\nb\nc", 2: "x\na\nb\nc\nd\ny", 7: "b\nc\nd\nz", 8: None, 9: "", 1: "\n\n\n\n\n", 3: "\n\n\n\nq",
        5: "r\nr\nr\nr\nr", 6: "a\nb", 10: "k\nl\nm\nk\nl\nm", 11: "long " * 30_000 + "\n1\n2", 12: "long " * 30_000 + "\n1\n2\n3",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("1 as window", "*", "2 as windows", "3 as repeating_id")
    found = dedup_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in found.collect()} == brute(texts)
    assert dedup_lines(docs.limit(0)).count() == 0


def test_copies_of_short_texts_are_removed(spark):
    rows = [(1, "one line"), (2, "a\nb"), (3, "one line"), (4, "a\nb"), (5, "a"), (6, "a\nb\nc"), (7, " "), (8, " "), (9, "a\nc")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0").collect()
    assert sorted(map(tuple, found)) == [(3, "", 1), (4, "", 2)]


def test_documents_match_brute_force(spark, odd):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in document_line_dedup(spark, odd).collect()} == brute(texts)


def test_rows_without_an_id_lose_only_their_own_repeats(spark):
    rows = [(None, "a\nb\nc"), (None, "a\nb\nc\na\nb\nc"), (3, "a\nb\nc"), (5, "a\nb\nc\nd")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, "a\nb\nc"), (0, "a\nb\nc"), (3, "a\nb\nc"), (5, "d")]
