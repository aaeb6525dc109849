"""Remove lines that repeat earlier text, by overlapping windows of three lines.

Every three consecutive lines are hashed. A window that occurs more than once in
the corpus stays where it first occurs (in the smallest doc_id, at its first
position); each later occurrence covers its three lines, and the covered lines,
merged over all windows, are removed. A text with fewer than three lines is one
shorter window.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import free_name, read_table, text_slices
from menucast.sources.store import write_table

WINDOW_LINES = 3


def window_hashes(lines: list[str], size: int = WINDOW_LINES) -> list[bytes | None]:
    """A 128-bit hash of each window of lines, None where all its lines are blank.

    Fewer lines than a window make one shorter window, which equals no longer one.
    """
    from xxhash import xxh3_128_digest

    digests = [xxh3_128_digest(line.encode()) if line.strip() else b"" for line in lines]
    windows = zip(*(digests[i:] for i in range(min(size, len(lines)))), strict=False)
    return [xxh3_128_digest(b"|".join(w)) if any(w) else None for w in windows]


def drop_repeats(text: str, known: set[bytes], size: int = WINDOW_LINES) -> tuple[str, int]:
    """The text without the lines under windows that are in ``known`` or came earlier in it, and their number."""
    lines = text.split("\n")
    seen, covered = set(), set()
    for at, digest in enumerate(window_hashes(lines, size)):
        if digest is not None and (digest in known or digest in seen):
            covered.update(range(at, min(at + size, len(lines))))
        seen.add(digest)
    return "\n".join(line for i, line in enumerate(lines) if i not in covered), len(covered)


def dedup_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines``, how many those were.

    Texts with fewer lines than a window are compared whole with each other; null
    texts stay as they are. Rows that share a doc_id count as one document; rows without one lose only lines that
    repeat within their own text, and no other text loses lines to them. A column named removed_lines is replaced.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = [set(window_hashes(t.split("\n"), size)) - {None} for t in texts]
                ids = [i for i, own in zip(rows.column("doc_id").to_pylist(), found, strict=True) for _ in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for own in found for d in own], pa.binary()), pa.array(ids, pa.int64())], ["window", "doc_id"])

    extra = free_name(docs, "windows")
    found = write_table(docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        windows, "window binary, doc_id long"), "line_windows")
    repeated = found.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    later = (found.join(repeated.select("window", "first_id"), "window").where("doc_id > first_id")
             .groupBy(F.col("doc_id").alias("repeating_id")).agg(F.collect_list("window").alias(extra)))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                known = rows.column(extra).to_pylist()
                new = [drop_repeats(t, set(k or ()), size) for t, k in zip(texts, known, strict=True)]
                text = [t if full else None for (t, _), full in zip(new, rows.column("text").is_valid().to_pylist(), strict=True)]
                own = {"text": pa.array(text, pa.string()), "removed_lines": pa.array([n for _, n in new], pa.int64())}
                names = rows.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([own[n] if n in own else rows.column(n) for n in names], names)

    docs = docs.withColumn("removed_lines", F.lit(0).cast("long"))
    joined = docs.join(later, docs["doc_id"] == later["repeating_id"], "left").select(docs["*"], later[extra])
    return joined.mapInArrow(rewrite, docs.schema)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs)
