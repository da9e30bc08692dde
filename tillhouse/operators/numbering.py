"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise

# `monotonically_increasing_id` is documented to store the partition ID above 33 bits of row position.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add row numbers as `output_col`, counting from `start` in ascending order of `order_by`, nulls first.

    `order_by` must uniquely identify each row. Rows are sorted into evenly sized range partitions and numbered
    within each, then offset by the row count of the preceding partitions. The sorted rows are materialised
    first, so counting and numbering see the same partitions even if tasks are retried.
    `row_count` is passed on to `materialise`.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    materialised = materialise(sorted_df, output_col, row_count=row_count)
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(materialised.groupBy(partition_id).count().collect())

    offsets, next_number = [], start
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(next_number - (index << _POSITION_BITS))
        next_number += partition_sizes.get(index, 0)
    offset = F.get(F.expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return materialised.withColumn(output_col, F.col(output_col) + offset)


def ordinal_encode(
    df: DataFrame,
    input_col: str,
    output_col: str,
    row_id: str,
    distinct: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`: the zero-based index of `input_col` among its sorted distinct values, or -1 for null.

    Pass the `distinct` values as a single-column DataFrame to save a scan of `df`. The values stay in
    DataFrames and never appear in a query plan, so they may contain personal data.
    """
    labels = (
        df.select(input_col).distinct()
        if distinct is None
        else distinct.toDF(input_col)
    ).dropna()
    encoded = join_lookups(
        df,
        Lookup(add_row_numbers(labels, [input_col], output_col, start=0), input_col),
        spread_by=row_id,
    )
    return encoded.withColumn(output_col, F.coalesce(output_col, F.lit(-1)).cast("int"))
