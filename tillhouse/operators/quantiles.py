"""Exact quantiles of a column of any size.

Spark's built-in `percentile` collects every distinct value in one task, which cannot hold the lifetime values of
all customers. Instead, each pass builds a histogram with a bounded number of buckets, and the next pass refines
only the bucket containing the target rank. Small integers take one pass and monetary amounts usually two.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEDIAN = Fraction(1, 2)

# The first pass uses this many buckets per factor of e in magnitude; later passes split one bucket linearly.
LOG_BUCKETS = 200
LINEAR_BUCKETS = 4096


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class Distribution:
    """The distribution of the finite, non-null values of a numeric column.

    `rows` is scanned repeatedly, so pass a materialised DataFrame. `weight` is a SQL expression giving each
    value's frequency as a positive integer, and defaults to 1.
    """

    def __init__(self, rows: DataFrame, name: str, weight: str = "1") -> None:
        self._name = name
        self._values = rows.selectExpr(
            f"double({name}) AS value", f"{weight} AS weight"
        ).filter("value IS NOT NULL")
        log_bucket = F.expr(f"signum(value) * floor(log1p(abs(value)) * {LOG_BUCKETS})")
        self._buckets = _count_buckets(self._values, log_bucket)
        self.size = sum(bucket.size for bucket in self._buckets)

    def quantile(self, fraction: Fraction) -> float | None:
        """Return the linearly interpolated value at zero-based rank `fraction * (n - 1)`, or None if empty."""
        if not self.size:
            return None
        rank = fraction * (self.size - 1)
        lower, upper = (
            Fraction(self._value_at(round_fn(rank)))
            for round_fn in (math.floor, math.ceil)
        )
        return float(lower + (upper - lower) * (rank % 1))

    def reaches(self, fraction: Fraction) -> Column:
        """Return a predicate for values at or above the quantile. It evaluates to null for null values.

        No value lies strictly between two adjacent ranks, so comparing with the upper value is equivalent
        to comparing with the interpolated quantile and avoids its rounding error.
        """
        cutoff = (
            self._value_at(math.ceil(fraction * (self.size - 1)))
            if self.size
            else math.inf
        )
        return F.col(self._name) >= cutoff

    def _value_at(self, rank: int) -> float:
        buckets = self._buckets
        while True:
            for bucket in buckets:
                if rank < bucket.size:
                    break
                rank -= bucket.size
            if bucket.low == bucket.high:
                return bucket.low
            value = F.col("value")
            linear_bucket = F.floor(
                (value - bucket.low) / (bucket.high - bucket.low) * LINEAR_BUCKETS
            )
            buckets = _count_buckets(
                self._values.filter(value.between(bucket.low, bucket.high)),
                linear_bucket,
            )


def _count_buckets(values: DataFrame, bucket: Column) -> list[_Bucket]:
    histogram = values.groupBy(bucket).agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    return sorted(
        _Bucket(low, high, int(size)) for _, low, high, size in histogram.collect()
    )
