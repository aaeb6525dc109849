"""Document quality by co-training a content view and a metadata view.

Two classifiers see different sides of a document: the characters and words of its
text, and its metadata (source, language, length). Starting from the labelled
documents, each labels those unlabelled documents it is sure of for the other,
over several rounds. Labelled documents kept apart then calibrate both views and
weight them against each other, and the combined score judges all documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import read_table, text_slices

# Bounds of the fit: about so many labelled and unlabelled documents are drawn.
LABELLED_SAMPLE = 12_000
UNLABELLED_SAMPLE = 12_000
ROUNDS = 4
SURE = 0.97
GIVEN_PER_ROUND = 1000
CALIBRATION_SHARE = 0.3
KEEP_FROM = 0.5
SOURCE_BUCKETS, LANG_BUCKETS, LENGTH_BUCKETS = 64, 16, 32
CLASSES = 16
WORD_BUCKETS = 256
FIT_ROWS = 4096
# Thai, Lao, Japanese and Chinese write no spaces; each of their characters counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")


def byte_classes() -> np.ndarray:
    """The class of each byte of UTF-8 text: letters, digits, white space, kinds of punctuation, non-ASCII."""
    kinds = np.full(256, 15, np.uint8)
    for number, members in enumerate((
            b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".", b",;:",
            b"!?", b"|", b"#$%&*+=^~@", b"()[]{}<>/\\_", b"'\"`-", bytes(range(0x80, 0xC0)), bytes(range(0xC0, 0xE0)),
            bytes(range(0xE0, 0xF8)))):
        kinds[list(members)] = number
    return kinds


def character_features(texts: list[str]) -> np.ndarray:
    """[texts, 256]: square roots of the shares of each pair of neighbouring character classes."""
    raw = [t.encode() + b"\n" for t in texts]
    kinds = byte_classes()[np.frombuffer(b"".join(raw), np.uint8)].astype(np.int64)
    lengths = np.array([len(r) for r in raw])
    pairs = np.repeat(np.arange(len(raw)), lengths)[1:] * CLASSES ** 2 + kinds[:-1] * CLASSES + kinds[1:]
    pairs = np.delete(pairs, np.cumsum(lengths)[:-1] - 1)  # pairs across two texts
    counts = np.bincount(pairs, minlength=len(raw) * CLASSES ** 2).reshape(len(raw), -1)
    return np.sqrt(counts / np.maximum(lengths - 1, 1)[:, None]).astype(np.float32)


def word_features(text: str) -> np.ndarray:
    """The shares of words, and of word pairs, that came before in the text, of words equal to
    the one before them, and square roots of the shares of hashed words."""
    spaced = text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)
    words = np.array(list(map(zlib.crc32, spaced.lower().encode().split())), np.uint64)
    pairs = words[:-1] << np.uint64(32) | words[1:]
    n, n_pairs = max(1, len(words)), max(1, len(pairs))
    repeats = [(len(words) - len(np.unique(words))) / n, (len(pairs) - len(np.unique(pairs))) / n_pairs,
               np.count_nonzero(words[:-1] == words[1:]) / n_pairs]
    hashed = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
    return np.concatenate([repeats, np.sqrt(hashed / n)]).astype(np.float32)


def content_features(texts: list[str]) -> np.ndarray:
    """The character and word features of each whole text."""
    return np.column_stack([character_features(texts), np.stack([word_features(t) for t in texts])])


def metadata_features(sources: list, langs: list, lengths: list) -> np.ndarray:
    """One-hot buckets of source, language and the logarithm of the length; nulls have a value of their own."""
    out = np.zeros((len(sources), SOURCE_BUCKETS + LANG_BUCKETS + LENGTH_BUCKETS), np.float32)
    rows = np.arange(len(sources))
    for first, size, values in ((0, SOURCE_BUCKETS, sources), (SOURCE_BUCKETS, LANG_BUCKETS, langs)):
        out[rows, [first + zlib.crc32(repr(v).encode()) % size for v in values]] = 1
    size = np.log2(1 + np.maximum(0, [n or 0 for n in lengths])).astype(int)
    out[rows, SOURCE_BUCKETS + LANG_BUCKETS + np.minimum(size, LENGTH_BUCKETS - 1)] = 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    ridge = np.diag([penalty] * x.shape[1] + [1e-6])
    w = np.zeros(x.shape[1] + 1)
    for _ in range(25):
        curvature, slope = ridge.copy(), -ridge @ w
        for i in range(0, len(x), FIT_ROWS):  # bounds the memory of the wider copies
            part = np.column_stack([x[i:i + FIT_ROWS], np.ones(len(x[i:i + FIT_ROWS]))]).astype(float)
            p = sigmoid(part @ w)
            curvature += (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
            slope += part.T @ (y[i:i + FIT_ROWS] - p)
        step = np.linalg.solve(curvature, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    views: tuple[np.ndarray, np.ndarray]
    calibrations: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray

    def scores(self, *features: np.ndarray) -> list[np.ndarray]:
        """The calibrated probability of good quality by content, by metadata, and by both."""
        odds = [log_odds(log_odds(x, w)[:, None], c) for x, w, c in zip(features, self.views, self.calibrations, strict=True)]
        return [sigmoid(o) for o in (*odds, log_odds(np.column_stack(odds), self.weights))]


def co_train(features: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit both views; ``labels`` holds 1 (good), 0 (bad) or NaN (not labelled) for each row."""
    labelled = np.flatnonzero(~np.isnan(labels))
    apart = np.random.default_rng(0).random(len(labelled)) < CALIBRATION_SHARE
    held, train = labelled[apart], labelled[~apart]
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[train])) < 2:
        held = train = labelled  # too few labels to keep some apart
    known = [labels.copy(), labels.copy()]
    for own in known:
        own[np.setdiff1d(labelled, train)] = np.nan
    free = np.isnan(labels)
    for turn in range(ROUNDS + 1):
        views, calibrations = [], []
        for x, own in zip(features, known, strict=True):
            rows = np.flatnonzero(~np.isnan(own))
            views.append(fit_logistic(x[rows], own[rows]))
            calibrations.append(fit_logistic(log_odds(x[held], views[-1])[:, None], labels[held], 1e-3))
        if turn == ROUNDS:
            break
        for x, w, c, other in zip(features, views, calibrations, known[::-1], strict=True):
            good = sigmoid(log_odds(log_odds(x, w)[:, None], c))
            for label, sure in ((1.0, good), (0.0, 1 - good)):
                open_rows = np.flatnonzero(free & np.isnan(other) & (sure >= SURE))
                other[open_rows[np.argsort(-sure[open_rows], kind="stable")[:GIVEN_PER_ROUND]]] = label
    odds = [log_odds(log_odds(x[held], w)[:, None], c) for x, w, c in zip(features, views, calibrations, strict=True)]
    return QualityModel(tuple(views), tuple(calibrations), fit_logistic(np.column_stack(odds), labels[held], 1e-3))


FEATURE_COLUMNS = ("doc_id", "text", "source", "lang", "n_chars")


def row_features(rows: pa.RecordBatch, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return content_features(texts), metadata_features(*(rows.column(c).to_pylist() for c in ("source", "lang", "n_chars")))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on a sample of ``docs``; ``labels`` holds doc_id and quality (1 good, 0 bad, null unknown).

    Returns None unless there are labels of both kinds.
    """
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("quality"))
    total, labelled = docs.count(), known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    few = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) / (1 << 20) < LABELLED_SAMPLE / max(labelled, 1))
    # Rows that neither sample can hold are left out before texts are moved.
    limit = max(LABELLED_SAMPLE / max(labelled, 1), UNLABELLED_SAMPLE / max(total, 1))
    sample = docs.select(*FEATURE_COLUMNS).where(draw < limit)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                content, metadata = row_features(rows, texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([r.tobytes() for r in content]), pa.array([r.tobytes() for r in metadata])],
                    ["doc_id", "content", "metadata"])

    measured = sample.mapInArrow(measure, "doc_id long, content binary, metadata binary")
    rows = (measured.join(few, F.col("doc_id") == F.col("labelled_id"), "left")
            .where(F.col("quality").isNotNull() | (draw < UNLABELLED_SAMPLE / max(total, 1)))
            .select("doc_id", "content", "metadata", F.col("quality").cast("double")).toPandas().sort_values("doc_id"))
    if rows["quality"].nunique() < 2:
        return None
    content, metadata = (np.stack([np.frombuffer(b, np.float32) for b in rows[c]]) for c in ("content", "metadata"))
    return co_train((content, metadata), rows["quality"].to_numpy())


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id with ``content_score``, ``metadata_score``, the combined ``score`` and ``keep`` for each whole text.

    Null and empty texts are judged like others, by what their metadata and empty
    content say. Without a model every document is kept, with null scores.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                scores = model.scores(*row_features(rows, texts)) if model else [np.full(len(texts), np.nan)] * 3
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(s, pa.float64(), from_pandas=True) for s in scores),
                     pa.array(~(scores[-1] < KEEP_FROM))], ["doc_id", "content_score", "metadata_score", "score", "keep"])

    return docs.select(*(F.col(c).cast("long") if c == "doc_id" else c for c in FEATURE_COLUMNS)).mapInArrow(
        judge, "doc_id long, content_score double, metadata_score double, score double, keep boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality scores of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with their columns unchanged.

    Each row is judged where it is read, also without a doc_id or with a repeated one.
    """
    model = fit_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield rows.filter(pa.array(~(model.scores(*row_features(rows, texts))[-1] < KEEP_FROM)))

    return docs.mapInArrow(keep, docs.schema) if model else docs
