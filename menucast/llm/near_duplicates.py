"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

Fingerprints link when they differ in at most ``max_bits`` bits, and linked
documents form groups. The links are exact: each tree splits fingerprints by
their Hamming distance to a vantage point, and a fingerprint visits every branch
that the triangle inequality cannot rule out.

Over all 64 bits, distances of unrelated fingerprints crowd around 32, so almost
every branch would overlap every search. The bits are therefore dealt into
``bands``, with one tree per band that measures distance on its own bits only.
Fingerprints within ``max_bits`` agree in some band up to ``max_bits // bands``
bits, and that is the search radius of each tree. With one band more than
``max_bits`` the radius is 0, and each fingerprint visits one leaf per tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import read_table, sorted_groups, text_slices
from menucast.sources.store import write_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
TREE_SAMPLE = 65_536
LEAF_ROWS = 512
CELL_ROWS = 1024
HASHES_AT_ONCE = 1 << 16
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that mixes a print's bits into its upper half


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text's word shingles, 0 without words.

    Words are lower-cased (A-Z) runs without ASCII white space. A bit is set if
    it is set in over half of the shingles' XXH64 values.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``print``, the fingerprint of each whole text as a signed long. A null text has none of any word."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                prints = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, print long")


@dataclass
class Tree:
    """A vantage-point tree over one band of bits; nodes are (vantage point, radius, near, far), leaves numbers."""

    mask: np.uint64
    nodes: list[tuple] = field(default_factory=list)
    leaf_sizes: list[int] = field(default_factory=list)
    root: int = 0

    def distance(self, prints: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((prints ^ vantage) & self.mask)

    def grow(self, sample: np.ndarray, leaf_rows: float) -> int:
        """Split ``sample`` until parts have at most ``leaf_rows`` or hold one value; returns a node, or ~leaf."""
        values, counts = np.unique(sample & self.mask, return_counts=True)
        if len(sample) > leaf_rows and len(values) > 1:
            vantage = values[counts.argmax()]
            away = self.distance(sample, vantage)
            radius = min(int(np.median(away)), int(away.max()) - 1)
            near = away <= radius
            node = len(self.nodes)
            self.nodes.append(())
            self.nodes[node] = (vantage, radius, self.grow(sample[near], leaf_rows), self.grow(sample[~near], leaf_rows))
            return node
        self.leaf_sizes.append(len(sample))
        return ~(len(self.leaf_sizes) - 1)

    def visits(self, prints: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the indexes of the prints that may have others within ``reach`` there."""
        todo = [(self.root, np.arange(len(prints)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows):
                continue
            if node < 0:
                yield ~node, rows
                continue
            vantage, radius, near, far = self.nodes[node]
            away = self.distance(prints[rows], vantage).astype(np.int16)
            todo += [(near, rows[away - reach <= radius]), (far, rows[away + reach > radius])]


def grow_trees(prints: DataFrame, bands: int, sample_rows: int, leaf_rows: int, cell_rows: int) -> tuple[list[Tree], list[np.ndarray]]:
    """One tree per band from about ``sample_rows`` prints, and into how many blocks to cut each leaf."""
    total = prints.count()
    every = max(1, -(-total // sample_rows))
    rows = prints.where(F.pmod(F.xxhash64("print", F.lit(1)), F.lit(every)) == 0).select("print").toPandas()
    sample = rows["print"].to_numpy(np.int64).view(np.uint64)
    trees, blocks = [], []
    for band in range(bands):
        bits = range(64 * band // bands, 64 * (band + 1) // bands)
        tree = Tree(np.uint64(sum(1 << b for b in bits)))
        tree.root = tree.grow(sample, leaf_rows / every)
        trees.append(tree)
        blocks.append(np.maximum(1, -(-np.array(tree.leaf_sizes) * every // cell_rows)))
    return trees, blocks


def spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link every id to the smallest one that it reaches within this cell, itself left out."""
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    left, right = [], []
    for i in range(0, len(prints), 256):
        a, b = np.nonzero(np.bitwise_count(prints[i:i + 256, None] ^ prints) <= max_bits)
        keep = b > a + i
        left.append(a[keep] + i)
        right.append(b[keep])
    a, b = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(prints))
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return ids[moved], ids[label[moved]]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, bands: int | None = None, sample_rows: int = TREE_SAMPLE,
                leaf_rows: int = LEAF_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``high``, ``low``) that join all prints within ``max_bits`` of each other, directly or in steps.

    ``prints`` holds different values of ``print`` with an ``id`` each. Leaves
    with many rows are cut into blocks, and each pair of blocks makes a cell of
    its own, so no task holds more than a cell at once.
    """
    bands = bands or max_bits + 1
    trees, blocks = grow_trees(prints, bands, sample_rows, leaf_rows, cell_rows)
    reach = max_bits // bands
    ends = np.cumsum(np.concatenate(blocks) ** 2)  # a leaf of n blocks has n * n cell numbers
    firsts = np.split(np.concatenate([[0], ends[:-1]]), np.cumsum([len(b) for b in blocks])[:-1])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("print")).view(np.uint64)
            ids = np.asarray(batch.column("id"))
            cells, rows = [], []
            for tree, parts, first in zip(trees, blocks, firsts, strict=True):
                for leaf, found in tree.visits(values, reach):
                    n = int(parts[leaf])
                    own = (values[found] * SPREAD >> np.uint64(32)).astype(np.int64) % n
                    for other in range(n):
                        cells.append(first[leaf] + np.minimum(own, other) * n + np.maximum(own, other))
                        rows.append(found)
            if rows:
                at = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(cells)), pa.array(values[at].view(np.int64)), pa.array(ids[at])],
                    ["cell", "print", "id"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, "cell"):
            if cell.num_rows > 1:
                high, low = spanning_links(cell["print"].to_numpy().view(np.uint64), cell["id"].to_numpy(), max_bits)
                if len(high):
                    yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])

    return (prints.select("print", "id").mapInArrow(deal, "cell long, print long, id long")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "high long, low long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``high`` with ``low``, the smallest id it reaches; ids that reach no smaller one are left out.

    Alternates two steps until nothing changes: every id's larger neighbours, then
    its smaller ones, are linked to the smallest neighbour. Each step is an
    aggregate and a join, so an id with many links is never gathered in one place.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links = links.checkpoint()
    before = state(links)
    while before[0]:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        links = (smaller.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", "least")).distinct().checkpoint())
        after = state(links)
        if after == before:
            break
        before = after
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``print`` and ``component_id``, the smallest doc_id reachable over links of at most ``max_bits`` bits.

    Texts without words (null, empty, only white space) have print 0 and link like any other.
    Rows that share a doc_id count as one document; rows without one take no part and get no component_id.
    """
    marked = write_table(docs.sparkSession, fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = prints.join(components(close_links(prints, max_bits)).toDF("id", "low"), "id", "left")
    return marked.join(groups.select("print", F.coalesce("low", "id").alias("least")), "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
