"""Corpus jobs. Each applies one operator to a full table in a Parquet source directory and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    class_lm,
    embedding_dedup,
    jaccard,
    line_dedup,
    merkle,
    packing,
    quality,
    secret_scan,
    warc,
)
from tillhouse.llm.capture_index import build_index
from tillhouse.llm.corpus import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    extract_document_features,
    find_document_secrets,
    is_in_fold,
    label_is_held_out,
    plan_packing,
    read_corpus_table,
)
from tillhouse.llm.expressions import VERSION_KEYS, select_id_and_text, version_keys
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.storage import new_scratch_path


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier trained using only positive labels.

    A quarter of the ids are `held_out`: their labels are never read, so they can be used for evaluation.
    """
    features = extract_document_features(
        read_corpus_table(spark, source_dir, "documents"), source_dir
    )
    score = quality.train(features).score(F.col("features"))
    scored = features.select(
        "doc_id", label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def archive_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then build an index of the archives ordered by URL and time."""
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    index = build_index(
        warc.write_archives(read_corpus_table(spark, source_dir, "pages"), output_dir)
    )
    leading_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*leading_columns, *index.drop(*leading_columns).columns)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document with a Merkle tree that can be used to locate edits in later versions."""
    return merkle.compute_fingerprints(
        read_corpus_table(spark, source_dir, "documents")
    )


def document_edits(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """List the documents added, removed or edited between two corpus snapshots, with the location of each edit."""
    return merkle.diff_fingerprints(
        document_fingerprints(spark, old_dir), document_fingerprints(spark, new_dir)
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document, with a digest of the remaining text."""
    texts = select_id_and_text(read_corpus_table(spark, source_dir, "documents"))
    with_bitmaps = join_null_safe(
        texts.select(*version_keys(), "text"),
        line_dedup.build_keep_bitmaps(texts),
        VERSION_KEYS,
        "left",
    )
    text, flips = F.col("text"), F.col("keep_flips")
    return with_bitmaps.select(
        "doc_id",
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.sha2(
            F.when(flips.isNull(), text).otherwise(
                line_dedup.filter_lines_by_bitmap(text, flips)
            ),
            256,
        ).alias("kept_sha256"),
    )


def similar_embeddings(
    spark: SparkSession, source_dir: str, min_cosine: float = embedding_dedup.MIN_COSINE
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and mark one in each group to keep."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, source_dir, "embeddings"), min_cosine
    )


def similar_documents(
    spark: SparkSession, source_dir: str, min_percent: int = jaccard.MIN_PERCENT
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return jaccard.find_near_duplicate_groups(
        docs, jaccard.JaccardSimilarity(percent=min_percent)
    )


def packing_plan(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign the pieces of all documents to training sequences, with a checksum of each piece's token ids."""
    return plan_packing(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of token ids, ready for a training data loader."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return packing.assemble_sequences(
        packing.pack_pieces(
            packing.split_documents(
                docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
            )
        )
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and report digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return bpe.encode(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model. A tenth of the ids are `held_out` from training."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = is_in_fold(0, of=10)
    model = class_lm.train(docs.filter(~held_out))
    return class_lm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the spans of the secrets in each document, with counts of likely live secrets and copied examples."""
    docs = read_corpus_table(spark, source_dir, "documents")

    def format_spans(condition: Column) -> Column:
        span = F.struct(
            "start", "rule", F.concat_ws(":", "kind", "start", "end").alias("label")
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
        )

    kind = F.col("kind")
    kind_filters = {f"n_{name}": kind == name for name in secret_scan.BASE_KINDS}
    verdict_filters = {
        f"n_{name}": F.col("verdict") == name for name in ("live", "example")
    }
    findings = (
        find_document_secrets(docs)
        .groupBy(*VERSION_KEYS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (kind_filters | verdict_filters).items()
            ),
            format_spans(kind.isin(*secret_scan.BASE_KINDS)).alias("base"),
            format_spans(F.lit(True)).alias("spans"),
        )
    )
    report = join_null_safe(
        docs.select(*version_keys()), findings, VERSION_KEYS, "left"
    )
    filled = report.fillna(0, [*kind_filters, *verdict_filters]).fillna(
        "", ["base", "spans"]
    )
    return filled.select(
        "doc_id",
        *kind_filters,
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
        *verdict_filters,
    )
