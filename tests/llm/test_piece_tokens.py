from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from menucast.llm.piece_tokens import MODEL_FILE, PieceEncoder, decode_pieces, document_pieces, encode_pieces


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def test_backtracking_equals_the_library_on_random_texts(model_path, library):
    random.seed(5)
    parts = [*"abcdefghij  ▁\n\t.,'é", "the", "ing", "tion", "    ", "한", "🤖", "\u0301", "<0x41>", "<s>"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(3000)] + [" " * 70, "a" * 999, ""]
    encoder = PieceEncoder(model_path)
    for text, ids in zip(texts, library.encode(texts), strict=True):
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == ids, text


def test_null_and_empty_texts_round_trip(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " two  spaces "), (4, "x" * 30_000)], "doc_id long, text string")
    docs = docs.selectExpr("*", "'other' as ids", "0 as decoded")
    rows = {r["doc_id"]: r for r in decode_pieces(encode_pieces(docs)).collect()}
    assert rows[1]["ids"] == rows[2]["ids"] == [] and rows[1]["decoded"] == ""
    assert rows[3]["decoded"] == " two  spaces " and rows[4]["decoded"] == "x" * 30_000
    assert encode_pieces(docs.limit(0)).count() == 0


def test_documents_match_the_library(spark, odd, library):
    texts = {r[0]: r[1] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in document_pieces(spark, odd).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {}
    for doc_id, text in texts.items():
        ids = library.encode(text)
        expected[doc_id] = len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))
    assert found == expected
