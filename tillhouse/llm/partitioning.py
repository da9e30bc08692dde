"""Partitioning and skew-handling helpers: range bounds, hot keys, and tiling of large groups."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import index_range
from tillhouse.settings import get_shuffle_partitions


def compute_range_bounds(df: DataFrame, key: str) -> list:
    """Return the sorted inclusive upper bounds of key ranges of similar row count, at most one per shuffle partition."""
    partitioned = (
        df.select(key)
        .dropna()
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), key)
    )
    return sorted(
        bound
        for _, bound in partitioned.groupBy(F.spark_partition_id())
        .agg(F.max(key))
        .collect()
    )


def collect_most_frequent(
    counts: DataFrame, count_column: str, key: str, limit: int
) -> pa.Table:
    """Collect the top `limit` rows by their positive `count_column`, in descending order with ties broken by `key`.

    A coarse histogram first determines a count threshold, so that not every task has to send `limit` rows.
    """
    histogram = (
        counts.groupBy(F.floor(4 * F.log2(count_column)))
        .agg(F.min(count_column), F.count("*"))
        .collect()
    )
    threshold, cumulative_rows = 0, 0
    for threshold, row_count in sorted(
        (bucket[1:] for bucket in histogram), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + row_count) >= limit:
            break
    return (
        counts.filter(F.col(count_column) >= threshold)
        .orderBy(F.desc(count_column), key)
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def explode_tiles(group: Column, block: Column, block_count: Column) -> Column:
    """Generate one row per `tile` that pairs `block` with one of the first `block_count` blocks of its group.

    `side` is 0 when a block is paired with itself. Otherwise the two blocks have sides -1 and 1, so two rows in a
    tile should be compared when their sides sum to 0.
    """

    def build_tile(other_block: Column) -> Column:
        tile_id = F.xxhash64(
            group,
            F.least(block, other_block).cast("long"),
            F.greatest(block, other_block).cast("long"),
        )
        return F.struct(
            tile_id.alias("tile"),
            F.signum(block - other_block).cast("byte").alias("side"),
        )

    return F.inline(F.transform(index_range(block_count.cast("int")), build_tile))


def repartition_by_tile(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition and sort by tile. Comparisons cost far more than reads, so partitions are not coalesced."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", *sort_columns)
