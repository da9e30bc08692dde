"""Select one row or value per key.

Rows are reduced map-side before the shuffle, so a hot key shuffles one row per task instead of sending all its
rows to one partition. Spark does this by sorting, which is fast only when sort keys differ in their first eight
bytes. IDs like `DE-CUST-100001` share that prefix, so their hash is used as the leading sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_with_key_hash(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` for a min or max aggregation over a struct. The result has an extra `key_hash` column."""
    return df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order_by` columns of each key's minimum row. Null keys are kept; nulls sort lowest."""
    return _first_per_key(df, keys, order_by, "ASC")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order_by` columns of each key's maximum row. Null keys are kept; nulls sort lowest."""
    return _first_per_key(df, keys, order_by, "DESC")


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each non-null value of the string `columns` in one pass, returning `name`, `value` and `count`.

    Each row counts once unless a `weight` column is given.
    """
    return (
        df.selectExpr(*columns, f"{weight or 1} AS weight")
        .unpivot("weight", list(columns), "name", "value")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .agg(F.sum("weight").alias("count"))
    )


def get_column_modes(counts: DataFrame) -> dict[str, str]:
    """Return each column's mode from `value_counts`, breaking ties by smallest value. Empty columns are omitted."""
    return dict(
        counts.filter("count > 0")
        .groupBy("name")
        .agg(F.expr("min_by(value, struct(-count, value))"))
        .collect()
    )


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], direction: str
) -> DataFrame:
    """Return the first row per key. Spark plans the filter as a window group limit, also applied before the shuffle."""
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(f"{name} {direction}" for name in order_by)
    row_number_sql = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_sql}) AS place"
    return (
        df.selectExpr(*keys, *order_by, row_number_sql)
        .filter("place = 1")
        .drop("place")
    )
