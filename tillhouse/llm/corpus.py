"""Helpers that apply the operators to a corpus directory, shared by the jobs and the pipeline.

The directory contains Parquet tables: `documents` (doc_id, text, source), `labels` (doc_id, quality), `pages`
(page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, quality, secret_scan
from tillhouse.llm.tokens import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Return whether a document's label is held out from quality classifier training."""
    return is_in_fold(2, of=4)


def extract_document_features(docs: DataFrame, source_dir: str) -> DataFrame:
    """Extract quality classifier features. The trusted set is documents with `quality` 1 that are not held out."""
    labels = read_corpus_table(docs.sparkSession, source_dir, "labels")
    return quality.extract_features(
        docs, labels.filter((F.col("quality") == 1) & ~label_is_held_out())
    )


def find_document_secrets(docs: DataFrame) -> DataFrame:
    """Scan `docs` for secrets, treating each document as a repository and its source as the owner."""
    return secret_scan.find_secrets(docs, repository="doc_id", owner="source")


def plan_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence packing plan for `docs`, with each piece's token ids replaced by their CRC-32."""
    pieces = packing.split_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
