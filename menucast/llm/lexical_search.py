"""Ranked lexical search over all documents: short lists summed first, long lists skipped through.

The index holds one row per shard, a run of documents of bounded text: their
ids and lengths, and for every term the shard's documents that hold it. A query
is answered shard by shard. The lists of its rare terms are summed into one
accumulator per document. The accumulators then act as one more list beside those of the
frequent terms, and blocks of documents are visited in order: a block whose
highest possible sum cannot reach the query's best scores so far is skipped. The best
scores carry over from shard to shard, so later shards are mostly skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.llm.common import read_table, text_slices
from menucast.sources.store import write_table

TOP_K = 10
QUERY_TERMS = 200_000  # of one block of queries, which goes to every task
BLOCK_DOCS = 64
BLOCKS_AT_ONCE = 8
# A shard's row takes megabytes. Parquet looks at its buffers only every 100 rows by default and reads a whole row group at once.
STORED = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
LONG_LIST = 8  # a list is long if it holds over one in so many of a shard's documents
SHARD = "doc_ids array<long>, lengths array<int>, n_docs long, n_terms long, terms array<string>, ends array<int>, docs array<int>, counts array<int>"
# Letters, digits and everything outside ASCII make up terms; the rest becomes a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order, with only A-Z lower-cased; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def index_documents(docs: DataFrame) -> DataFrame:
    """One row per shard of ``docs`` (doc_id, text). Rows without a doc_id or without terms are left out."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = [terms_of(t) for t in texts]
                held = [i for i, w in enumerate(words) if w]
                if not held:
                    continue
                lengths = np.array([len(words[i]) for i in held], np.int32)
                coded = pa.array([w for i in held for w in words[i]], pa.binary()).dictionary_encode()
                pairs = np.asarray(coded.indices).astype(np.int64) * len(held) + np.repeat(np.arange(len(held)), lengths)
                pairs, counts = np.unique(pairs, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(1, len(coded.dictionary) + 1) * len(held))
                lists = [rows.column("doc_id").take(pa.array(held)), pa.array(lengths), coded.dictionary.cast(pa.string()),
                         pa.array(ends.astype(np.int32)), pa.array((pairs % len(held)).astype(np.int32)), pa.array(counts.astype(np.int32))]
                ids, sizes, *lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists]
                yield pa.RecordBatch.from_arrays(
                    [ids, sizes, pa.array([len(held)], pa.int64()), pa.array([int(lengths.sum())], pa.int64()), *lists],
                    ["doc_ids", "lengths", "n_docs", "n_terms", "terms", "ends", "docs", "counts"])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(build, SHARD)


def store_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs``, written to the store in row groups of a few shards."""
    return write_table(docs.sparkSession, index_documents(docs), "lexical_index", **STORED)


@dataclass
class Queries:
    """A block of queries: the terms of all of them and each one's places among those terms."""

    ids: list = field(default_factory=list)
    terms: dict[str, int] = field(default_factory=dict)
    uses: list[np.ndarray] = field(default_factory=list)


def query_blocks(items: DataFrame, limit: int) -> Iterator[Queries]:
    """The queries in blocks of about ``limit`` terms. Rows with one item_id are one query, of all their terms."""
    block = Queries()
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    for item_id, texts in groupby(rows, lambda r: r["item_id"]):
        words = {w.decode() for r in texts for w in terms_of(r["text"])}
        block.ids.append(item_id)
        block.uses.append(np.array([block.terms.setdefault(w, len(block.terms)) for w in sorted(words)], np.int64))
        if len(block.terms) >= limit:
            yield block
            block = Queries()
    if block.ids:
        yield block


def document_counts(index: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """How many documents of the whole index hold each of ``terms``."""
    wanted = list(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for held, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                at = pa.compute.index_in(held.values, value_set=pa.array(wanted, pa.string()))
                here = np.asarray(at.is_valid())
                total[np.asarray(at.drop_null())] += np.diff(ends.values.to_numpy(), prepend=0)[here]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "df"])

    counts = np.zeros(len(wanted), np.int64)
    rows = index.select("terms", "ends").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect()
    for term, df in rows:
        counts[term] = df
    return counts


class Shard:
    """The score that each document of one shard gets from each query term."""

    def __init__(self, row: dict, terms: pa.Array, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = row["doc_ids"].values.to_numpy()
        ends = row["ends"].values.to_numpy()
        at = np.asarray(pa.compute.fill_null(pa.compute.index_in(terms, value_set=row["terms"].values), -1))
        first = np.where(at > 0, ends[at - 1], 0)
        self.spans = np.stack([first, np.where((at >= 0) & (weights > 0), ends[at], first)], axis=1)
        self.docs = row["docs"].values.to_numpy()
        self.tf = row["counts"].values.to_numpy()
        self.length_part = 8 * (10 + 90 * row["lengths"].values.to_numpy().astype(np.int64) * n_docs // n_terms)
        self.weights = weights
        self.n_blocks = -(-len(self.ids) // BLOCK_DOCS)
        self.long: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def scores(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self.spans[term]
        docs, tf = self.docs[start:end], self.tf[start:end].astype(np.int64)
        return docs, self.weights[term] * (1_000_000_000 * tf // (1000 * tf + self.length_part[docs]))

    def spread(self, lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The summed scores of some lists per document, and the highest in each block."""
        total = np.zeros(self.n_blocks * BLOCK_DOCS, np.int64)
        for docs, scores in lists:
            total[docs] += scores  # a list holds each document once
        return total, total.reshape(-1, BLOCK_DOCS).max(axis=1)

    def search(self, use: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, highest first) brought up to date with this shard."""
        sizes = self.spans[use, 1] - self.spans[use, 0]
        is_long = sizes * LONG_LIST > len(self.ids)
        lists = [self.spread([self.scores(t) for t in use[~is_long & (sizes > 0)]])]
        for t in use[is_long]:
            if t not in self.long:
                self.long[t] = self.spread([self.scores(t)])
            lists.append(self.long[t])
        bound = np.sum([highest for _, highest in lists], axis=0)
        for start in range(0, self.n_blocks, BLOCKS_AT_ONCE):
            least = max(1, best[0][-1]) if len(best[0]) == k else 1
            blocks = start + np.flatnonzero(bound[start:start + BLOCKS_AT_ONCE] >= least)
            if not len(blocks):
                continue
            docs = (blocks[:, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)).ravel()
            scores = np.sum([total[docs] for total, _ in lists], axis=0)
            good = scores >= least
            if good.any():
                score = np.concatenate([best[0], scores[good]])
                ids = np.concatenate([best[1], self.ids[docs[good]]])
                order = np.lexsort((ids, -score))[:k]
                best = score[order], ids[order]
        return best


def search_index(index: DataFrame, items: DataFrame, k: int = TOP_K, query_terms: int = QUERY_TERMS) -> DataFrame:
    """item_id, rank, doc_id, score: the ``k`` best documents for each text of ``items`` (item_id, text).

    Scores above 0 only; equal ones in ascending doc_id. A term's weight falls with the
    number of documents that hold it, and its part of a score rises with its count in
    the document and falls with the document's length. Queries go through the index in blocks of
    about ``query_terms`` terms, so any number of them can be asked.
    """
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    found = None
    for block in query_blocks(items, query_terms):
        df = document_counts(index, block.terms)
        weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * int(d) + 1))) if d else 0 for d in df], np.int64)

        def search(batches: Iterator[pa.RecordBatch], block: Queries = block, weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            terms = pa.array(list(block.terms), pa.string())
            none = np.zeros(0, np.int64)
            best = [(none, none)] * len(block.ids)
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard({c: batch.column(c)[i] for c in batch.schema.names}, terms, weights, n_docs, n_terms)
                    best = [shard.search(use, b, k) for use, b in zip(block.uses, best, strict=True)]
            query = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, pa.int64()).take(pa.array(query)), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], ["item_id", "doc_id", "score"])

        hits = index.select("doc_ids", "lengths", "terms", "ends", "docs", "counts").mapInArrow(
            search, "item_id long, doc_id long, score long")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = index.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark text."""
    return search_index(store_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
