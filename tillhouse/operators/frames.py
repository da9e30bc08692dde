"""Small helpers for assembling report tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, evaluating each input once."""
    unioned = union_all(aggregates)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def create_label_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small static DataFrame, such as the row labels a report shows even when they have no data."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of `column` over all rows of `df` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()
