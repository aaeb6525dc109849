"""Token-id files: tokenized documents as Parquet, readable in parts.

A file row is one document: ``doc_id``, ``n_tokens``, ``file_start`` (tokens of
earlier documents that the same task wrote, in this file or the ones before) and the list ``ids``. Rows lie in ascending
``doc_id`` order within and across files. Token ids are dictionary-encoded (a
vocabulary fits one dictionary page), the other columns delta-encoded. Small
row groups and pages with their page indexes let a reader fetch the metadata
columns alone, or the pages that hold a range of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.llm.common import list_array, per_worker, read_table, text_slices, tokenizer_path
from menucast.sources.store import new_run_id, run_path, store_root

END_ID = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
WORD_END = "</w>"
CACHED_WORDS = 300_000
# ASCII punctuation that a tokenizer never joins to the letters before it.
CLOSING = ".,;:!?%$#&*|)]}\""


def only_letters(word: str) -> bool:
    return word.isalpha() and word.lower().isalpha()


class WordEncoder:
    """Encodes whole texts with a tokenizer that never joins text across spaces.

    The tokenizer sees each different word once and the ids of a text are the
    ids of its words in turn, which is what it gives for the whole text. Words
    of letters only are encoded together in one call and cut at their word-end
    tokens; punctuation behind letters is always a word of its own. The first
    ``CACHED_WORDS`` words stay known, which are mostly the frequent ones.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        kept = len(self.known)
        new = set().union(*words).difference(self.known)
        stems = {w: w.rstrip(CLOSING) for w in new}
        closed = {w: stem for w, stem in stems.items() if len(stem) < len(w) and only_letters(stem)}
        parts = new.difference(closed).union(closed.values(), (w[len(stem):] for w, stem in closed.items()))
        self._learn(parts.difference(self.known))  # looks up the parts; difference_update would walk through all known words
        for w, stem in closed.items():
            self.known[w] = self.known[stem] + self.known[w[len(stem):]]
        known = self.known.__getitem__
        ids = [b"".join(map(known, ws)) for ws in words]
        if len(self.known) > CACHED_WORDS:
            while len(self.known) > kept:  # the latest words go first
                self.known.popitem()
        return ids

    def _learn(self, words: Iterable[str]) -> None:
        plain, other = [], []
        for w in words:
            (plain if only_letters(w) else other).append(w)
        for i in range(0, len(plain), 1000):
            part = plain[i:i + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.word_end[ids]) + 1
            if len(ends) != len(part):
                other += part
                continue
            data, starts = ids.tobytes(), [0, *(ends * 4).tolist()]
            self.known.update((w, data[a:b]) for w, a, b in zip(part, starts, starts[1:], strict=False))
        for i in range(0, len(other), 1000):
            part = other[i:i + 1000]
            for w, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[w] = np.array(e.ids, "<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None,
                      tokenizer_file: str = "word_bpe_49k.json", end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text), close it with ``end_id`` and write token files.

    A null text counts as empty. Rows without a doc_id come first, and rows that share one stay apart,
    next to each other in any order. An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(WordEncoder, tokenizer_path(tokenizer_dir, tokenizer_file))
        end, start = np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                ids = [b + end for b in encoder.encode(texts)]
                counts = np.array([len(b) // 4 for b in ids], np.int64)
                ends = start + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts), pa.array(ends - counts), list_array(ids, np.int32, pa.int32())],
                    ["doc_id", "n_tokens", "file_start", "ids"])
                start = int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, n_tokens long, file_start long, ids array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens, ids: ``start`` counts the tokens of all earlier documents.

    Selecting fewer columns or filtering on ``doc_id`` reads only those
    columns, and only the row groups and pages that can match.
    """
    files = spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file"))
    sizes = files.groupBy("file").agg(
        F.min("doc_id").alias("first"), F.min("file_start").alias("skipped"), F.sum("n_tokens").alias("tokens"))
    # One row per file, so a window over all of them stays small.
    before = Window.orderBy("first", "skipped").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", (F.coalesce(F.sum("tokens").over(before), F.lit(0)) - F.col("skipped")).alias("before"))
    # They are broadcast, so that the ids are not shuffled.
    return files.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")


def checksum_tokens(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = np.ascontiguousarray(ids.values, "<u4")
            offsets = np.asarray(ids.offsets).tolist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold, per document."""
    path = run_path(store_root(spark), "tables/document_tokens", new_run_id())
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return checksum_tokens(read_token_files(spark, path))
