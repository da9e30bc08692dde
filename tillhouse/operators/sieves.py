"""Bloom pre-filtering to avoid shuffling wide rows when only a few of them need it.

The keys that need a shuffle are identified from their hashes alone and added to a bounded-size Bloom filter
stored as a table. The filter has no false negatives, and false positives simply go through the exact operation
too. It therefore affects only how many rows are shuffled, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.storage import materialise

# Maximum Bloom filter size in 64-bit words, one per row. Ten million keys give a false positive rate of about 6%.
SIEVE_WORDS = 2**20

# A shift uses only the lowest six bits of the shift amount, so this sets three independently chosen bits of a word.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {offset})))" for offset in (40, 46, 52)
)


class BloomFilter:
    """A Bloom filter over `hashes` from `hash_keys`. It is materialised so that every pass splits rows identically."""

    def __init__(self, hashes: DataFrame) -> None:
        self._word_no = F.pmod("key_hash", F.lit(SIEVE_WORDS))
        words = hashes.groupBy(self._word_no.alias("word_no")).agg(
            F.expr(f"bit_or({_KEY_BITS}) AS word")
        )
        self._words = materialise(words, "sieve")

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches. Each output scans `rows` separately."""
        hashed = rows.withColumn("key_hash", F.xxhash64(*keys)).withColumn(
            "word_no", self._word_no
        )
        joined = hashed.join(F.broadcast(self._words), "word_no", "left")
        might_match = F.expr(f"(({_KEY_BITS}) & ~coalesce(word, 0L)) = 0")
        return joined.filter(might_match).selectExpr(*rows.columns), joined.filter(
            ~might_match
        ).selectExpr(*rows.columns)


def hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `key_hash` of every row, including rows with null keys."""
    return rows.select(F.xxhash64(*keys).alias("key_hash"))


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows whose key is definitely unique."""
    return BloomFilter(
        hash_keys(rows, keys).groupBy("key_hash").count().filter("count > 1")
    ).split(rows, keys)


def bloom_anti_join(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti join optimised for wide `rows` with few matches. Key types must match on both sides."""
    shared_hashes = hash_keys(rows, keys).join(
        hash_keys(exclusions, keys), "key_hash", "left_semi"
    )
    candidates, unmatched = BloomFilter(shared_hashes).split(rows, keys)
    return unmatched.union(
        join_null_safe(candidates, exclusions.select(*keys), keys, "left_anti")
    )
