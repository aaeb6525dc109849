"""Exact top-k search by inner product, with branch-and-bound over dimension blocks.

Vectors lie in vertical layout, one row per dimension. Scores are accumulated
one block of dimensions at a time. After each block, the Cauchy-Schwarz bound on
what the remaining dimensions can still add drops every candidate that can no
longer enter a query's top k, and the survivors are compacted for the next block.

Queries and candidates are dealt into groups of bounded size, and each pair of a
query group and a candidate group is searched by itself. Within it, the best
scores so far are the bound for the candidates that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.llm.common import read_table, sorted_groups
from menucast.sources.store import write_table

TOP_K = 20
SCALE = 64
QUERY_EVERY = 20
DIMENSION_BLOCK = 16
QUERY_ROWS = 1024
CANDIDATE_ROWS = 8192
ROWS_AT_ONCE = 1024
EXACT_FLOAT = 2.0 ** 53


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``, floor(scale * x) of each component as long.

    Rows without a vec_id are left out, and so are vectors that are null or hold
    null or non-finite components. Of several vectors with one vec_id the smallest counts.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def rest_norms(data: np.ndarray) -> np.ndarray:
    """[blocks + 1, vectors]: the length of each vector over the dimensions from each block on."""
    squares = np.add.reduceat(data.astype(float) ** 2, np.arange(0, len(data), DIMENSION_BLOCK), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(data.shape[1])]))


def best_of(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vec[rank < k], score[rank < k]


class BlockSearch:
    """The best candidates so far for one block of queries."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, k: int):
        self.ids, self.data, self.k = ids, data, k
        self.rest = rest_norms(data) if len(data) else np.zeros((1, len(ids)))
        self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))  # query number, vec_id, score
        self.floor = np.full(len(ids), -np.inf)  # a query's k-th best score so far

    def add(self, ids: np.ndarray, data: np.ndarray) -> None:
        """Search one block of candidates."""
        largest = max(1, int(np.abs(data).max(initial=0))) * max(1, int(np.abs(self.data).max(initial=0)))
        kind = np.float64 if len(data) * largest < EXACT_FLOAT else np.int64
        queries, data = self.data.astype(kind), data.astype(kind)
        rest = rest_norms(data) if len(data) else np.zeros((1, len(ids)))
        scores = queries[:DIMENSION_BLOCK].T @ data[:DIMENSION_BLOCK]
        self.raise_floor(queries, data, ids)
        slack = 1 + 1e-9  # the norms are rounded
        bound = scores + self.rest[1 if len(data) else 0][:, None] * rest[1 if len(data) else 0] * slack
        q, c = np.nonzero((bound >= self.floor[:, None]) & (self.ids[:, None] != ids))
        score = scores[q, c]
        for i, start in enumerate(range(DIMENSION_BLOCK, len(data), DIMENSION_BLOCK), 2):
            block = slice(start, start + DIMENSION_BLOCK)
            for d in range(*block.indices(len(data))):
                score = score + queries[d, q] * data[d, c]
            keep = score + self.rest[i, q] * rest[i, c] * slack >= self.floor[q]
            q, c, score = q[keep], c[keep], score[keep]
        self.keep(q, ids[c], score)

    def raise_floor(self, queries: np.ndarray, data: np.ndarray, ids: np.ndarray) -> None:
        """Start from the scores of the first few candidates, so that the first block is pruned too."""
        if len(self.best[0]) or len(ids) <= 4 * self.k:
            return
        few = slice(0, 4 * self.k)
        scores = np.where(self.ids[:, None] == ids[few], -np.inf, queries.T @ data[:, few])
        self.floor = np.sort(scores, axis=1)[:, -self.k].astype(float)

    def keep(self, q: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        parts = zip(self.best, (q, ids, score.astype(np.int64)), strict=True)
        self.best = best_of(*map(np.concatenate, parts), self.k)
        query, _, score = self.best
        full = np.bincount(query, minlength=len(self.ids)) >= self.k
        self.floor[full] = score[np.searchsorted(query, np.flatnonzero(full), side="right") - 1]


def columns(cell: pa.Table, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vertical layout, [dimensions, vectors], of the chosen rows."""
    rows = cell.filter(pa.array(chosen))
    values = pa.compute.list_flatten(rows["vector"]).to_numpy()
    return rows["vec_id"].to_numpy(), np.ascontiguousarray(values.reshape(rows.num_rows, length).T)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """query_id, ``rank`` from 1, vec_id and ``score``: each query's ``k`` highest inner products.

    Both inputs hold vec_id and an integer ``vector``. A query never meets the
    candidate with its own id; ties go to the smaller vec_id; queries with fewer
    candidates get them all. Vectors of different length never meet.
    """
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    shares = max(1, -(-candidates.count() // CANDIDATE_ROWS))

    def deal(rows: DataFrame, own: int, other: int, cell: Callable[[Column, Column], Column], is_query: bool) -> DataFrame:
        """Each row once for every part of the other side."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        return rows.select("vec_id", "vector", part.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other")).select(
            cell(F.col("own"), F.col("other")).cast("long").alias("cell"), F.lit(is_query).alias("is_query"), "vec_id", "vector")

    dealt = deal(queries, groups, shares, lambda own, other: own * shares + other, True).union(
        deal(candidates, shares, groups, lambda own, other: other * shares + own, False))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, "cell"):
            is_query = cell["is_query"].to_numpy()
            lengths = pa.compute.list_value_length(cell["vector"]).to_numpy()
            for length in np.unique(lengths[is_query]):
                ids, data = columns(cell, is_query & (lengths == length), length)
                block = BlockSearch(ids, data, k)
                ids, data = columns(cell, ~is_query & (lengths == length), length)
                for i in range(0, len(ids), ROWS_AT_ONCE):
                    block.add(ids[i:i + ROWS_AT_ONCE], data[:, i:i + ROWS_AT_ONCE])
                query, vec, score = block.best
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids[query]), pa.array(vec), pa.array(score)], ["query_id", "vec_id", "score"])

    # A fixed number of tasks, as cells take far more time than their size suggests.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (dealt.repartition(tasks, "cell").sortWithinPartitions("cell")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all others."""
    vectors = write_table(spark, quantize(read_table(spark, data_dir, "embeddings")), "integer_vectors")
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
