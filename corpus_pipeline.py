"""Turn raw documents into a packing plan for training: filter, deduplicate, redact and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. Null and empty texts, duplicate rows and extra columns are handled as documented by
the operators in `tillhouse.llm`. Empty input produces an empty plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import corpus, jaccard, line_dedup, quality, secret_scan
from tillhouse.sources.storage import new_scratch_path, scratch_scope, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and their labels, then drop the documents it rejects."""
    return quality.filter_by_score(
        docs, quality.train(corpus.extract_document_features(docs, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents. All documents are kept, even those left empty."""
    return _recompute_n_chars(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. All documents are kept."""
    return _recompute_n_chars(
        secret_scan.redact(docs, corpus.find_document_secrets(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences."""
    return corpus.plan_packing(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared storage for the next stage to read."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
