"""Removal of passages that occur more than once, found with compressed full-text indexes.

A window is a number of consecutive words. Every window is dealt to the shard of its
rarest-looking short sequence (the one with the smallest hash), so windows with
equal words always meet in one shard. Neighbouring windows that share this sequence
travel as one piece of text, and only where the sequence occurs again in the corpus at all.

Each shard's pieces form an FM-index: the words before its sorted suffixes, kept
as a wavelet matrix. All pieces are then streamed through it from their last
word to their first. Backward search extends the match that starts at each word, and a
match that can't go on is shortened to the next one with more occurrences. This gives the length of
the longest text from each word on that occurs twice, and every such length of a
window or more marks the window as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import Minima, free_name, read_table, text_slices
from menucast.sources.store import write_table

WINDOW_WORDS = 35
SHARD_BYTES = 2 << 20
PIECES_PER_KEY = 1000  # a sequence in more different pieces is common, and its windows are dealt one by one
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers
ROW = ["doc", "version"]  # together they name a row, also where ids are null or repeated


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class Sequences:
    """Hashes of any run of words: the difference of two sums of word hashes times powers of a base."""

    def __init__(self, words: np.ndarray):
        self.back = np.multiply.accumulate(np.full(len(words) + 1, pow(BASE, -1, 1 << 64), np.uint64))
        powers = np.multiply.accumulate(np.full(len(words), BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])

    def hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return ((self.sums[start + length] - self.sums[start]) * self.back[start]).view(np.int64)


def cut_pieces(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The first window, number of windows, key and content hash of each piece of some texts.

    ``words`` holds the texts' word hashes in a row and ``ends`` where each text ends.
    """
    n = len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 4
    gram = window // 2
    sequences = Sequences(words)
    grams = sequences.hash(np.arange(len(words) - gram + 1), gram)
    # The place of the smallest gram in ever longer runs, up to those of a whole window.
    least, span, wanted = np.arange(len(grams)), 1, window - gram + 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = least[:-step], least[step:]
        least = np.where(grams[right] < grams[left], right, left)
        span += step
    text = np.searchsorted(ends, np.arange(len(words)), "right")
    whole = np.flatnonzero(text[:n] == text[window - 1:])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 4
    first = np.flatnonzero(np.concatenate([[True], (np.diff(whole) > 1) | (np.diff(least[whole]) != 0)]))
    start, count = whole[first], np.diff(first, append=len(whole))
    return start, count, grams[least[start]], sequences.hash(start, count + window - 1)


class PassageIndex:
    """An FM-index over word numbers; 0 separates texts and is never searched."""

    def __init__(self, text: np.ndarray, longest: int):
        n = len(text)
        ranks = [text.astype(np.int64)]  # by the first 1, 2, 4, ... words from each place on
        while 1 << (len(ranks) - 1) < longest:
            step, last = 1 << (len(ranks) - 1), ranks[-1]
            pairs = last * (n + 2)
            pairs[:-step] += last[step:] + 1
            ranks.append(np.unique(pairs, return_inverse=True)[1])
        order = np.argsort(ranks[-1], kind="stable")
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.full(n + 1, -1, np.int32)
        shared[1:n] = 0
        for height in range(len(ranks) - 1, -1, -1):
            rank = np.append(ranks[height], -1)
            equal = (rank[a] == rank[b]) << height
            shared[1:n] += equal
            a, b = np.minimum(a + equal, n), np.minimum(b + equal, n)
        self.size, self.shared = n, shared
        self.after, self.before = Minima(shared), Minima(shared[::-1])
        # The wavelet matrix: one packed bit of each word a level, words with bit 0 going first on the next level.
        column = text[order - 1].astype(np.int64)
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - n % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, n - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        numbers = np.arange(text.max() + 1)
        smaller = np.searchsorted(np.sort(text), numbers)
        self.shift = smaller - self._follow(numbers, np.zeros(len(numbers), np.int64))

    def _follow(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            at = np.where(word >> bit & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``word`` and go on as those from ``low`` up to ``high``."""
        return tuple(self.shift[word] + self._follow(word, at) for at in (low, high))

    def shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest shorter match with more occurrences: its bounds and its length."""
        length = np.maximum(self.shared[low], self.shared[high])
        return self.size - self.before.next_below(self.size - low, length), self.after.next_below(high, length), length

    def repeats(self, text: np.ndarray, ends: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """For each place in the texts that end at ``ends``, the length of the longest text from there that occurs twice or more.

        Lengths under ``least`` may come out smaller: a text whose match can't grow to it any more is left.
        """
        out = np.zeros(len(text), np.int32)
        low, high, length = np.zeros(len(ends), np.int64), np.full(len(ends), self.size), np.zeros(len(ends), np.int64)
        for back in range(1, int(sizes.max(initial=0)) + 1):
            live = np.flatnonzero((sizes >= back) & (length + sizes - back + 1 >= least))
            todo = live
            while len(todo):
                below, above = self.extend(text[ends[todo] - back], low[todo], high[todo])
                fits = above - below >= 2
                done = todo[fits]
                low[done], high[done] = below[fits], above[fits]
                length[done] += 1
                todo = todo[~fits]
                todo = todo[length[todo] > 0]
                low[todo], high[todo], length[todo] = self.shorten(low[todo], high[todo])
                todo = todo[length[todo] + sizes[todo] - back + 1 >= least]
            out[ends[live] - back] = length[live]
        return out


def repeated_windows(pieces: pa.Table, window: int) -> pa.RecordBatch:
    """Runs of repeated windows (piece, first, last) in the pieces of one shard."""
    copies = np.minimum(pieces["copies"].to_numpy(), 2)
    texts = pieces["words"].to_pylist()
    separator = bytes(8)
    words = np.frombuffer(b"".join(chain.from_iterable((t, separator) * c for t, c in zip(texts, copies, strict=True))), np.uint64)
    sizes = np.array([len(t) // 8 for t in texts])
    ends = np.cumsum((sizes + 1) * copies) - 1
    text = np.unique(words, return_inverse=True)[1]  # the separator comes first
    found = PassageIndex(text, int(sizes.max())).repeats(text, ends, sizes, window) >= window
    edges = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    piece = np.searchsorted(ends, first)
    start = (ends - sizes)[piece]
    return pa.RecordBatch.from_arrays(
        [pieces["piece"].combine_chunks().take(pa.array(piece)), pa.array((first - start).astype(np.int32)), pa.array((last - start).astype(np.int32))],
        ["piece", "first", "last"])


def find_repeats(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Index and search the pieces (key, piece, copies, words) shard by shard; a shard holds whole keys."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = held["key"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last and held["words"].nbytes >= shard_bytes:
                yield repeated_windows(held.slice(0, last), window)
                held = held.slice(last)
        if held is not None and held.num_rows:
            yield repeated_windows(held, window)

    tasks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(search, "piece long, first int, last int")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """doc, version and ``spans``: the runs of words (start, end) that repeated windows cover, per row that has any."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                words = [t.encode().split() for t in texts]
                ends = np.cumsum([len(w) for w in words])
                start, count, key, piece = cut_pieces(word_hashes(list(chain.from_iterable(words))), ends, window)
                row = np.searchsorted(ends, start, "right")
                start = start - np.concatenate([[0], ends])[row]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c).take(pa.array(row)) for c in ROW), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(key), pa.array(piece)], [*ROW, "start", "windows", "key", "piece"])

    def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                out: list[tuple] = []
                for doc, version, text, wanted in zip(*(rows.column(c).to_pylist() for c in ROW), texts, rows.column("wanted").to_pylist(), strict=True):
                    words = word_hashes(text.encode().split())
                    sequences = Sequences(words)
                    for w in wanted:
                        start = w["start"]
                        if w["common"]:
                            places = np.arange(start, start + w["windows"])
                            for at, piece in zip(places.tolist(), sequences.hash(places, window).tolist(), strict=True):
                                out.append((doc, version, at, True, piece, piece, 1, words[at:at + window].tobytes()))
                        else:
                            text_words = words[start:start + w["windows"] + window - 1].tobytes()
                            out.append((doc, version, start, False, w["key"], w["piece"], w["copies"], text_words))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                            pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        [*ROW, "start", "common", "key", "piece", "copies", "words"])

    cuts = write_table(spark, docs.mapInArrow(cut, "doc long, version long, start int, windows int, key long, piece long"), "passage_cuts")
    # Stored first, so that the join can split a key with very many places.
    again = cuts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").checkpoint()
    cuts = write_table(spark, cuts.join(again, "key"), "passage_candidates")
    pieces = cuts.groupBy("key", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "start", "windows")).alias("at")).checkpoint()
    common = pieces.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PIECES_PER_KEY).select(
        "key", F.lit(True).alias("common")).checkpoint()  # at most one in so many pieces
    # One place to read each piece from, and every place of the common ones.
    wanted = pieces.join(common, "key", "left_anti").select("at.*", "key", "piece", "copies", F.lit(False).alias("common")).unionByName(
        cuts.join(common, "key").select(*ROW, "start", "windows", "key", "piece", F.lit(1).cast("long").alias("copies"), "common"))
    wanted = wanted.groupBy(*ROW).agg(F.collect_list(F.struct("start", "windows", "key", "piece", "copies", "common")).alias("wanted"))
    texts = write_table(spark, docs.join(wanted, ROW).mapInArrow(
        read_words, "doc long, version long, start int, common boolean, key long, piece long, copies long, words binary"), "passage_texts")
    single = texts.where("common").groupBy("key", "piece").agg(F.sum("copies").alias("copies"), F.first("words").alias("words"))
    found = find_repeats(texts.where("not common").select("key", "piece", "copies", "words").unionByName(single), window, SHARD_BYTES)
    places = cuts.join(common, "key", "left_anti").select(*ROW, "start", "piece").unionByName(
        texts.where("common").select(*ROW, "start", "piece"))
    covered = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window).alias("end"))
    return places.join(found, "piece").groupBy(*ROW).agg(F.collect_list(covered).alias("spans"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without any word of a passage that occurs twice, with ``n_words`` and ``n_removed``.

    A word goes if some ``window`` consecutive words around it occur in the same order anywhere
    else, in the same document too; no copy stays. What is left is joined by single spaces. Words are runs
    without ASCII white space; null counts as an empty text. Each row is a document of its own, whatever its doc_id.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                new, counts, removed = [], [], []
                for text, covered in zip(texts, rows.column(extra).to_pylist(), strict=True):
                    words = text.encode().split()
                    gone = np.zeros(len(words), bool)
                    for span in covered or ():
                        gone[span["start"]:span["end"]] = True
                    new.append(b" ".join(compress(words, ~gone)).decode())
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                own = {"text": pa.array(new, pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                names = rows.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([own[n] if n in own else rows.column(n) for n in names], names)

    def named(name: str) -> Column:
        return (F.coalesce(F.col("doc_id").cast("long"), F.lit(0)) if name == "doc" else F.xxhash64("doc_id", "text")).alias(name)

    extra = free_name(docs, "spans")
    spans = repeated_spans(docs.select(*map(named, ROW), "text"), window).toDF("repeat_doc", "repeat_version", extra)
    docs = docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long"))
    same = (named("doc") == spans["repeat_doc"]) & (named("version") == spans["repeat_version"])
    return docs.join(spans, same, "left").select(docs["*"], spans[extra]).mapInArrow(rewrite, docs.schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages: its words, how many were removed, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
