from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from menucast.llm.token_files import checksum_tokens, document_token_files, read_token_files, write_token_files

# Texts made up for the test: odd spacing, contractions, digits, symbols, a special token's name.
TEXTS = [
    (7, "It's a  test,\n\nit's 12.5% \t okay."), (3, None), (5, ""), (1, "   \n"), (9, "İstanbul² ,.. a\x1cb\x85c"),
    (-4, "<|endoftext|> and<|endoftext|>"), (11, "word " * 5000), (12, "word " * 5000), (13, "x" * 20_000), (20, "e\u0301t\u00e9."),
]


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, out = 0, []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_every_text_in_order(spark, tmp_path):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 as ids", "2 as start").repartition(3)
    write_token_files(docs, str(tmp_path / "tokens"))
    tokens = read_token_files(spark, str(tmp_path / "tokens"))
    assert sorted(map(tuple, checksum_tokens(tokens).collect())) == expected(TEXTS)
    assert tokens.where("doc_id = 3").select("ids").first()[0] == [1]


def test_files_are_encoded_for_partial_reads(spark, tmp_path):
    write_token_files(spark.createDataFrame(TEXTS, "doc_id long, text string"), str(tmp_path / "tokens"))
    columns = {}
    for path in glob.glob(str(tmp_path / "tokens/*.parquet")):
        group = pq.ParquetFile(path).metadata.row_group(0)
        for i in range(group.num_columns):
            column = group.column(i)
            columns.setdefault(column.path_in_schema, set()).update(column.encodings)
            assert column.has_offset_index
    assert "RLE_DICTIONARY" in columns["ids.list.element"]
    assert "DELTA_BINARY_PACKED" in columns["doc_id"]


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 0


def test_documents_match_the_tokenizer(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(map(tuple, document_token_files(spark, odd).collect()))
    assert found == expected(rows)


def test_starts_count_over_files_with_a_row_limit(spark, tmp_path):
    rows = [*TEXTS, *((i, "one two") for i in range(100, 130)), (110, "one two"), (None, "one two")]
    limit = "spark.sql.files.maxRecordsPerFile"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "4")
    try:
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "tokens"))
    finally:
        spark.conf.set(limit, before)
    assert len(glob.glob(str(tmp_path / "tokens/*.parquet"))) > 8
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).select("start", "n_tokens").collect())
    assert len(found) == len(rows)
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
