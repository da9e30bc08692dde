"""Keyed pseudonyms that link a customer's rows without revealing their identity."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.settings import get_pseudonym_secret

# 128 bits: the collision probability is negligible even with a trillion customers.
PSEUDONYM_LENGTH = 32

_HEX_DIGITS = "0123456789abcdef"
_SPARE_LETTERS = "ghijklmnopqrstuv"


def pseudonymise(spark: SparkSession, col_name: str) -> Column:
    """Return a truncated SHA-256 hash of the column, keyed by the configured secret. Nulls also get a pseudonym.

    The key is passed as a scalar subquery rather than a literal to keep it out of query plans and event logs.
    """
    key = hashlib.sha256(get_pseudonym_secret(spark).encode()).hexdigest()[
        :PSEUDONYM_LENGTH
    ]
    key_subquery = spark.createDataFrame(pa.table({"key": [key]})).scalar()
    digest = F.substring(
        F.sha2(F.concat_ws(":", key_subquery, col_name), 256), 1, PSEUDONYM_LENGTH
    )
    # A short value such as "7" can appear in its own digest by chance.
    contains_value = F.contains(digest, F.col(col_name))
    return F.when(
        contains_value, F.translate(digest, _HEX_DIGITS, _SPARE_LETTERS)
    ).otherwise(digest)
