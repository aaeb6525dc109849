"""Turn raw documents into clean training tokens, one stage after the other.

Each stage takes all documents that the stages before it kept. Its result is
written to the shared folder and read again, so a lost executor never costs more
than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import read_table
from menucast.llm.decontamination import drop_leaks
from menucast.llm.line_dedup import dedup_lines
from menucast.llm.near_duplicates import near_duplicate_groups
from menucast.llm.piece_tokens import decode_pieces, encode_pieces
from menucast.llm.quality import keep_good
from menucast.sources.store import write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat earlier text; ``n_chars`` follows the new text."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, and rows without a doc_id."""
    later = near_duplicate_groups(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark questions."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document and the text they decode to."""
    return decode_pieces(encode_pieces(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("piece_tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
