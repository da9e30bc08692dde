"""Deduplicate lines that repeat across many documents, such as menus, footers and licence notices.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by document and position, so the
occurrence to keep comes first for each hash and a single streaming pass finds the duplicates. The result is one
run-length encoded bitmap per document with dropped lines; applying the bitmaps is a separate step. Hot lines that
would skew a partition are resolved with an aggregation instead, and their occurrences are partitioned by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    ASCII_SPACE,
    VERSION_KEYS,
    ascii_lower,
    index_range,
    let,
    rewrite_texts,
    version_keys,
)
from tillhouse.operators.joins import build_hot_key_predicates
from tillhouse.sources.storage import materialise

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return every row of `docs` with the duplicate lines found by `build_keep_bitmaps` removed from its text."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_characters, min_documents))


def build_keep_bitmaps(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_dropped` and `keep_flips`, only for texts that have lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace and
    ASCII-lowercased. A key of at least `min_characters` code points that appears in at least `min_documents`
    documents is kept only in the one with the largest id, which retains all its occurrences. `keep_flips` lists the
    zero-based line numbers at which the bitmap flips: `[2, 5]` keeps all lines except 2, 3 and 4.

    Rows that share an id count as one document, as do all rows with a null id, which sorts lowest. Null texts have
    no lines to drop.
    """
    lines = docs.select(*version_keys(), "text").select(
        *VERSION_KEYS, F.posexplode(F.split("text", "\n"))
    )
    trimmed = lines.select(
        *VERSION_KEYS, "pos", F.btrim("col", F.lit(ASCII_SPACE)).alias("line")
    )
    eligible = trimmed.filter(F.length("line") >= min_characters).withColumn(
        "line", ascii_lower(F.col("line"))
    )
    hashed = eligible.withColumns(
        {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    ).drop("line")
    duplicates = _find_duplicate_occurrences(
        materialise(hashed, "line-hashes"), min_documents
    )

    dropped_positions = duplicates.groupBy(*VERSION_KEYS).agg(
        F.collect_set("pos").alias("dropped")
    )
    next_positions = F.transform("dropped", lambda pos: pos + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except("dropped", next_positions),
            F.array_except(next_positions, "dropped"),
        )
    )
    return dropped_positions.select(
        *VERSION_KEYS,
        F.size("dropped").cast("long").alias("n_dropped"),
        flips.alias("keep_flips"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text's lines by its bitmap. A text with all lines dropped becomes empty; null stays null."""
    return rewrite_texts(
        docs,
        bitmaps.select(*VERSION_KEYS, F.col("keep_flips").alias("change")),
        filter_lines_by_bitmap,
    )


def filter_lines_by_bitmap(text: Column, keep_flips: Column) -> Column:
    """Return the lines of `text` that the bitmap keeps, joined by line feeds."""

    def slice_kept_runs(lines: Column) -> Column:
        return let(
            F.concat(F.array(F.lit(0)), keep_flips, F.array(F.size(lines))),
            lambda bounds: F.transform(
                index_range(F.shiftright(F.size(bounds), 1)),
                lambda i: F.slice(
                    lines, bounds[2 * i] + 1, bounds[2 * i + 1] - bounds[2 * i]
                ),
            ),
        )

    return F.array_join(F.flatten(let(F.split(text, "\n"), slice_kept_runs)), "\n")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences outside the document that keeps the line. Broadcasts only a few rows per shuffle partition."""
    (is_hot,) = build_hot_key_predicates(occurrences, _HASH_COLUMNS)
    hot_lines = (
        occurrences.filter(is_hot)
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(F.max("doc_id").alias("hot_owner"), F.count("*").alias("hot_documents"))
    )
    salted = occurrences.join(F.broadcast(hot_lines), _HASH_COLUMNS, "left").withColumn(
        "part", F.when(is_hot, F.col("doc_id"))
    )
    partitioned = salted.repartitionByRange(
        *_HASH_COLUMNS, "part"
    ).sortWithinPartitions(*_HASH_COLUMNS, "part", F.desc("doc_id"), "pos")

    line_window = Window.partitionBy(*_HASH_COLUMNS, "part").orderBy(F.desc("doc_id"))
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumn("rank", F.dense_rank().over(line_window))
    n_documents = F.coalesce("hot_documents", F.max("rank").over(unbounded_window))
    is_first = F.when(is_hot, F.col("doc_id").eqNullSafe(F.col("hot_owner"))).otherwise(
        F.col("rank") == 1
    )
    return ranked.withColumn(
        "is_repeat", (n_documents >= min_documents) & ~is_first
    ).filter("is_repeat")
