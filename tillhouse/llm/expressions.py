"""Column expressions for strings and arrays, shared by the operators that run entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe

ASCII_SPACE = " \t\n\x0b\x0c\r"

# Composite key that identifies one version of a document's text, even when ids are duplicated or null.
VERSION_KEYS = ("doc_id", "text_hash")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def null_to_empty(text: Column | str) -> Column:
    """Cast `text` to a string, replacing null with an empty string."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def version_keys() -> list[Column]:
    """Return the expressions that compute `VERSION_KEYS` for a document row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    ]


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, apply_edit: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace `text` with `apply_edit(text, change)` in rows of `docs` that match `edits`, leaving the rest unchanged.

    `edits` must contain the `VERSION_KEYS` and `change` columns, with at most one row per version.
    """
    joined = join_null_safe(
        docs.select(F.struct("*").alias("row"), *version_keys()),
        edits,
        VERSION_KEYS,
        "left",
    )
    text, change = F.col("row.text"), F.col("change")
    edited_text = F.when(change.isNull(), text).otherwise(apply_edit(text, change))
    return joined.select(
        F.col("row").withField("text", edited_text).alias("row")
    ).select("row.*")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise recomputes it per element in array lambdas."""
    return F.transform(F.array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` - 1."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def split_array_at(items: Column, starts: Column) -> Column:
    """Split `items` into consecutive subarrays beginning at the ascending, zero-based indices in `starts`."""

    def slice_by_bounds(bounds: Column) -> Column:
        return F.transform(
            index_range(F.size(bounds) - 1),
            lambda i: F.slice(items, bounds[i] + 1, bounds[i + 1] - bounds[i]),
        )

    return let(F.array_append(starts, F.size(items)), slice_by_bounds)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which gives the same result much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
