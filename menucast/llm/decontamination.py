"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are compared twice. Their exact words, whatever their case, find verbatim
copies. In templates, numbers, names and units of any number of words are replaced
by one typed placeholder each; they find copies where only parameters were
exchanged. Windows of words are joined by hash with those of the benchmark. A
template match also needs consistent slots: each value of the question stands for
one value of the document, and each name of the document for one of the question.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from menucast.llm.common import read_table, text_slices

WINDOW_WORDS = 8
MIN_LITERAL_WORDS = 4
# A match of 13 words in a row, or of the whole of a shorter question, counts.
MATCHED_WORDS = 13
MATCHED_WINDOWS = MATCHED_WORDS - WINDOW_WORDS + 1
FILTER_BITS = 24
# These bound a task's memory, most of which would otherwise go to words met once.
CACHED_WORDS = 200_000
SLICE_BYTES = 1_000_000

# Scripts written without spaces, from Thai to Chinese; each of their letters counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTERS = rf"[^\W\d_{UNSPACED}]+"
TOKENS = re.compile(rf"\d+(?:[.,:]\d+)*|{LETTERS}(?:['’]{LETTERS})*|[{UNSPACED}]|[.!?:\n]|[%€$£¥°]")
# Units of measure, time and money, recognised behind a number.
UNITS = frozenset("""
    % ° $ € £ ¥ mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t lb lbs oz ton tons
    ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours
    day days week weeks month months year years kmh mph c f kelvin w kw kwh v j cent cents dollar dollars euro
    euros pound pounds percent
""".split())
SENTENCE_ENDS = frozenset(".!?:\n")
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy
    eighty ninety
""".split())
# Number words that "and" can follow within a number.
SCALES = frozenset(["hundred", "thousand", "million", "billion"])
# Words that often start a sentence; a capital does not make them names.
COMMON_WORDS = frozenset("""
    a an the this that these those there here i he she it we you they his her its our your their my who whom whose
    what which when where why how if in on at by for from of to with without after before during since until while
    as so but or nor not no yes then than thus hence because although though both each every all any some most many
    much few several only also once now today is are was were be do does did has have had can could should would
    must let given suppose assume consider find name list calculate compute determine solve write explain describe
    choose select give show prove estimate
""".split())
# Kinds of tokens, in the lowest bits of a token's code.
LITERAL, NUMBER, CAPITAL, UNIT, END, SCALE, AND = range(7)
PLACEHOLDERS = np.array([0, 0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


class TokenCodes(dict):
    """A 64-bit code per token: its hash, with its kind in the lowest three bits."""

    def __missing__(self, token: str) -> int:
        from xxhash import xxh3_64_intdigest

        lower = token.lower()
        if token in SENTENCE_ENDS:
            kind = END
        elif token[0].isdigit() or lower in NUMBER_WORDS:
            kind = NUMBER
        elif lower in SCALES:
            kind = SCALE
        elif lower == "and":
            kind = AND
        elif lower in UNITS:
            kind = UNIT
        else:
            kind = CAPITAL if token[0] != lower[0] and lower not in COMMON_WORDS else LITERAL
        code = xxh3_64_intdigest(lower.encode()) & ~7 | kind
        if len(self) < CACHED_WORDS:
            self[token] = code
        return code


@dataclass
class Words:
    """The words of several texts in a row: the number of each one's text, its code, and its slot's
    value with the kind in its lowest three bits (0 for literal words)."""

    text: np.ndarray
    code: np.ndarray
    slot: np.ndarray

    def windows(self, sizes: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size, the positions and hashes of all windows within one text."""
        out = np.zeros(len(self.code), np.uint64)
        for i in range(min(max(sizes, default=0), len(self.code))):
            out = (out[:len(self.code) - i] ^ self.code[i:]) * STEP
            out ^= out >> np.uint64(29)
            if i + 1 in sizes:
                at = np.flatnonzero(self.text[:len(out)] == self.text[i:])
                yield i + 1, at, out[at]


def read_words(texts: list[str], codes: TokenCodes) -> tuple[Words, Words]:
    """The exact words of the texts, and those of their templates.

    Neighbouring numbers, or names, of one sentence share a slot. A unit word is a
    unit only behind a number.
    """
    # The line end put before each text keeps neighbouring texts apart.
    found = [np.array([codes[t] for t in ("\n", *TOKENS.findall(text))], np.uint64) for text in texts]
    text, code = np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found)
    kind = (code & np.uint64(7)).astype(np.int8)
    before, after = np.append(END, kind[:-1]), np.append(kind[1:], END)
    joins = (kind == AND) & (before == SCALE) & ((after == NUMBER) | (after == SCALE))
    kind[(kind == AND) & ~joins | (kind == UNIT) & (before != NUMBER) & (before != SCALE)] = LITERAL
    kind[joins | (kind == SCALE)] = NUMBER
    first = (kind != np.append(END, kind[:-1])) | (kind == LITERAL) | (kind == UNIT)
    word = kind != END
    text, kind, value, first = text[word], kind[word], code[word] & ~np.uint64(7), np.flatnonzero(first[word])
    exact = Words(text, value, np.zeros(len(value), np.int64))
    if not len(value):
        return exact, exact
    whole, kind = np.add.reduceat(value, first), kind[first]
    slot = kind != LITERAL
    return exact, Words(text[first], np.where(slot, PLACEHOLDERS[kind], whole), np.where(slot, whole | kind.astype(np.uint64), np.uint64(0)).view(np.int64))


def item_windows(words: Words, exact: bool, size: int, at: np.ndarray) -> np.ndarray:
    """Which windows of benchmark items are looked for.

    These are the runs of ``MATCHED_WORDS`` words, or the whole of a shorter item.
    Templates need enough literal words; those of longer items also have windows of ``WINDOW_WORDS``.
    """
    length = np.bincount(words.text)[words.text[at]]
    wanted = np.minimum(length, MATCHED_WORDS) == size
    if exact:
        return wanted
    literal = np.append(0, np.cumsum(words.slot == 0))
    enough = literal[at + size] - literal[at] >= max(MIN_LITERAL_WORDS, size // 2)
    return (wanted | (size == WINDOW_WORDS) & (length >= MATCHED_WORDS)) & enough


def free_outer_slots(words: Words) -> None:
    """Give slots at either end of a text values of their own, as words around a copy may have joined them."""
    change = np.flatnonzero(np.diff(words.text))
    for value, ends in ((NUMBER, np.append(0, change + 1)), (8 | NUMBER, np.append(change, len(words.text) - 1))):
        ends = ends[words.slot[ends] != 0] if len(words.text) else []
        words.slot[ends] = value


def text_windows(table: DataFrame, key: str, sizes: dict[bool, set[int]], wanted: np.ndarray | None = None) -> DataFrame:
    """``key`` and the windows of each whole text, of its ``exact`` words or its template.

    A window has its position ``at``, ``size``, hash ``code`` and ``slots``, the slot
    values; ``length`` is the number of words of the text. With ``wanted``, a bitmap over the upper bits of
    hashes, windows that are not in it are left out; without, those that benchmark items do not need.
    """
    shared = table.sparkSession.sparkContext.broadcast(wanted)
    types = {key: pa.int64(), "exact": pa.bool_(), "at": pa.int32(), "size": pa.int32(), "code": pa.int64(),
             "slots": pa.list_(pa.int64()), "length": pa.int32()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, wanted = TokenCodes(), shared.value
        for batch in batches:
            for rows, texts in text_slices(batch, limit=SLICE_BYTES):
                keys, out = rows.column(0).to_pylist(), []
                for exact, words in zip((True, False), read_words(texts, codes), strict=True):
                    if wanted is None and not exact:
                        free_outer_slots(words)
                    length = np.bincount(words.text, minlength=len(texts)).tolist()
                    for size, at, found in words.windows(sizes[exact]):
                        if wanted is None:
                            kept = item_windows(words, exact, size, at)
                        else:
                            place = found >> np.uint64(64 - FILTER_BITS)
                            kept = wanted[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
                        at, found = at[kept], found[kept].view(np.int64)
                        out += [(keys[t], exact, i, size, c, [v for v in words.slot[i:i + size].tolist() if v], length[t])
                                for t, i, c in zip(words.text[at].tolist(), at.tolist(), found.tolist(), strict=True)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types.values(), strict=True)], list(types))

    return table.select(F.col(key).cast("long"), "text").mapInArrow(
        cut, f"{key} long, exact boolean, at int, size int, code long, slots array<long>, length int")


def bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the upper bits of every window's hash."""
    place = F.shiftrightunsigned("code", 64 - FILTER_BITS) + 1  # Spark numbers buckets and bits from 1
    parts = windows.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where the document holds the benchmark item or a re-parameterised copy.

    ``matched_windows`` counts the item's windows of one size in the most complete copy,
    out of ``item_windows``. Null and empty texts match nothing. An item of a single word is only found in
    documents that hold no other word.
    """
    sizes = set(range(1, MATCHED_WORDS + 1))
    items = text_windows(benchmark.where("item_id is not null"), "item_id", {True: sizes, False: sizes}).checkpoint()
    used = {True: set(), False: set()}
    for row in items.select("exact", "size").distinct().collect():
        used[row["exact"]].add(row["size"])
    found = text_windows(docs, "doc_id", used, bitmap(items)).where("size > 1 or length = 1").drop("length")
    items = items.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    matches = found.join(items, ["exact", "size", "code"]).withColumn("pairs", F.arrays_zip("item_slots", "slots"))
    names = F.filter("pairs", lambda pair: pair["item_slots"].bitwiseAND(7) == CAPITAL)
    # Two numbers of an item can become equal in a copy, two names cannot.
    consistent = (F.size(F.array_distinct("pairs")) == F.size(F.array_distinct("pairs.item_slots"))) & (
        F.size(F.array_distinct(names)) == F.size(F.array_distinct(names["slots"])))
    # Small windows count together over gaps between them; others count within one unbroken run.
    small = ~F.col("exact") & (F.col("size") == WINDOW_WORDS) & (F.col("length") >= MATCHED_WORDS)
    # Windows of one copy lie equally far apart in both texts; a copy has at most as many as the item.
    copy = ["doc_id", "item_id", "exact", "size", "length", "shift"]
    place = F.dense_rank().over(Window.partitionBy(*copy).orderBy("at"))
    copies = (matches.withColumn("shift", F.col("at") - F.col("item_at")).withColumn("run", F.when(~small, F.col("at") - place))
              .groupBy(*copy, "run").agg(
        F.count_distinct("at").alias("matched_windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")))
    most = F.max(F.struct("matched_windows", (F.col("length") - F.col("size") + 1).alias("item_windows")))
    return (copies.where(consistent & (~small | (F.col("matched_windows") >= MATCHED_WINDOWS)))
            .groupBy("doc_id", "item_id").agg(most.alias("most")).select("doc_id", "item_id", "most.*"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each contaminated document holds."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged.

    Rows without a doc_id cannot be told apart by what was found in them, so they stay.
    """
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
