"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of the n-grams typical of it. The filters are
stored across languages: each position holds one bit per language, so ANDing the
few positions of an n-gram gives the mask of all languages that contain it at
once. A text's masks are counted per language, the counts are corrected for the
false positives that each filter's fill makes likely, and the largest decides.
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

UNKNOWN = "und"
GRAM_BYTES = 4
POSITIONS_PER_GRAM = 16  # at least, in a filter
PROBES = 2
TRAIN_TEXTS = 4000  # per language, the bound of the fit
HELD_OUT_OF = 5
NOT_LETTERS = re.compile(r"[\W\d_]+")
MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def letters(text: str) -> str:
    """The lower-case letters of a text, with one space for anything else; '' if it has no letter."""
    found = NOT_LETTERS.sub(" ", text.lower()).strip()
    return found if any(map(str.isalpha, found)) else ""  # characters such as a half or a circled two are numbers


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of texts given by their letters, as integers, and the number of each one's text.

    An n-gram is ``GRAM_BYTES`` bytes of UTF-8, with a space at either end of the text.
    """
    clean = [f" {t} ".encode() for t in texts]
    data = np.frombuffer(b"".join(clean), np.uint8).astype(np.uint32)
    text = np.repeat(np.arange(len(clean), dtype=np.int32), [len(c) for c in clean])
    n = max(0, len(data) - GRAM_BYTES + 1)
    codes = np.zeros(n, np.uint32)
    for i in range(GRAM_BYTES):
        codes = codes << np.uint32(8) | data[i:n + i]
    inside = text[:n] == text[GRAM_BYTES - 1:]
    return codes[inside], text[:n][inside]


def probes(codes: np.ndarray, positions: int) -> list[np.ndarray]:
    """The places of each n-gram in filters of ``positions`` places, a power of two."""
    return [(codes.astype(np.uint64) * m) >> np.uint64(65 - positions.bit_length()) for m in MIX[:PROBES]]


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``masks[position, word]`` holds one bit for each of 64 languages."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def of(cls, grams_of: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams_of)
        positions = 1 << (POSITIONS_PER_GRAM * max(map(len, grams_of.values()), default=1)).bit_length()
        masks = np.zeros((positions, -(-max(1, len(languages)) // 64)), np.uint64)
        for i, language in enumerate(languages):
            for position in probes(grams_of[language], positions):
                masks[position, i // 64] |= np.uint64(1 << i % 64)
        return cls(languages, masks)

    def false_positives(self) -> np.ndarray:
        """How likely each filter is to hold an n-gram that it was not given."""
        filled = [np.count_nonzero(self.masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.languages))]
        return (np.array(filled) / len(self.masks)) ** PROBES

    def decide(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; the score is the winner's share of all corrected counts."""
        texts = [letters(t) for t in texts]
        codes, text = grams(texts)
        first, *others = probes(codes, len(self.masks))
        found = self.masks[first]
        for position in others:
            found &= self.masks[position]
        totals = np.bincount(text, minlength=len(texts))
        counts = np.stack([np.bincount(text[found[:, i // 64] >> np.uint64(i % 64) & np.uint64(1) > 0], minlength=len(texts))
                           for i in range(len(self.languages))], axis=1)
        chance = self.false_positives()
        counts = np.maximum(0, (counts - totals[:, None] * chance) / np.maximum(1 - chance, 1e-9))
        best = counts.argmax(axis=1)
        score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
        names = [self.languages[b] if t else UNKNOWN for b, t in zip(best, texts, strict=True)]
        return names, np.where(np.array(texts, object) != "", np.clip(score, 0, 1), 0.0)


def fit_languages(docs: DataFrame) -> LanguageFilters:
    """Learn the filters from the texts of ``docs`` (text, lang) whose lang is not null.

    The fit reads about ``TRAIN_TEXTS`` whole texts per language, chosen by a hash of doc_id.
    See :func:`typical_grams` for what is learned from them.
    """
    return LanguageFilters.of({lang: own["gram"].to_numpy(np.uint32) for lang, own in typical_grams(docs).toPandas().groupby("lang")})


def typical_grams(docs: DataFrame) -> DataFrame:
    """lang and each ``gram`` that makes up a larger share of its text than of the average language's."""
    labelled = docs.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return docs.sparkSession.createDataFrame([], "lang string, gram long")
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAIN_TEXTS / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.where(draw < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                codes, text = grams([letters(t) for t in texts])
                names, number = np.unique(np.array(rows.column("lang").to_pylist(), object).astype(str), return_inverse=True)
                keys, counts = np.unique(number[text].astype(np.uint64) << np.uint64(32) | codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys >> np.uint64(32)], pa.string()), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    total = F.sum("share").over(Window.partitionBy("gram"))
    return shares.withColumn("total", total).where(F.col("share") * len(sizes) >= F.col("total")).select("lang", "gram")


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter, and any text if no language was
    learned, is 'und' with score 0. Equal counts go to the first language by name.
    """
    # Only plain values are broadcast: executors may have no installed copy of this package.
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = LanguageFilters(*shared.value)
        for batch in batches:
            for rows, texts in text_slices(batch):
                names, scores = filters.decide(texts) if filters.languages else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without a held-out fifth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_OF == 0
    filters = fit_languages(docs.where(~held_out))
    return identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
