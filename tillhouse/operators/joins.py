"""Null-safe, skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.settings import get_shuffle_partitions

# A key is hot if this many keys of the same size would exceed the average shuffle partition size.
HOT_KEYS_PER_PARTITION = 4

# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_SAMPLES = 5


class Lookup:
    """A table with at most one row for each value of its key columns."""

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table = table
        self.keys = list(keys)

    def needs_shuffle(self) -> bool:
        """Return whether the table exceeds the session's broadcast threshold."""
        return not _will_be_broadcast(self.table)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, which have the same names on both sides."""
    return _join(left, right, keys, how, F.lit(True))


def join_lookups(df: DataFrame, *lookups: Lookup, spread_by: str) -> DataFrame:
    """Add the non-key columns of each lookup table to `df` using null-safe left joins.

    A table under the session's broadcast threshold needs no shuffle. For larger tables, rows with hot keys
    are salted across all tasks by `spread_by`, the comma-separated columns that distinguish rows within a key.
    """
    large_lookups = [lookup for lookup in lookups if lookup.needs_shuffle()]
    hot_predicates = dict(
        zip(
            large_lookups,
            build_hot_key_predicates(df, *(lookup.keys for lookup in large_lookups)),
            strict=True,
        )
    )
    for lookup in lookups:
        if (is_hot := hot_predicates.get(lookup)) is None:
            df = join_null_safe(df, lookup.table, lookup.keys, "left")
        else:
            df = _salted_join(df, lookup, is_hot, spread_by)
    return df


def build_hot_key_predicates(df: DataFrame, *key_lists: Sequence[str]) -> list[Column]:
    """Build a predicate matching the hot keys of `df` for each list of key columns, in a single pass.

    A hot key has more than 1/n of the rows, so each predicate lists fewer than n hashes, a few per shuffle partition.
    """
    if not key_lists:
        return []
    hash_exprs = [f"xxhash64({', '.join(keys)})" for keys in key_lists]
    sampled = df.selectExpr(
        *(f"{expr} AS key_{i}" for i, expr in enumerate(hash_exprs))
    ).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts = (
        sampled.select(F.posexplode(F.array(*sampled.columns)))
        .groupBy("pos", "col")
        .count()
    )
    max_hot_keys = HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    threshold = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / (max_hot_keys * len(hash_exprs)),
        F.lit(MIN_HOT_KEY_SAMPLES),
    )
    hot_keys = key_counts.filter(F.col("count") > threshold).collect()
    in_lists = (
        ", ".join(f"{value}L" for pos, value, _ in hot_keys if pos == i)
        for i in range(len(hash_exprs))
    )
    return [
        F.expr(f"{expr} IN ({values})" if values else "false")
        for expr, values in zip(hash_exprs, in_lists, strict=True)
    ]


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each row of `df` the latest non-null `value_col` in `history` for its key, on or before its date.

    Both sides must already have at most one row per key and date, so the number of dates bounds the size of each
    window partition. To avoid a range join, the two sides are unioned and the value is forward-filled per key.
    """
    timeline = union_all(
        [
            history.withColumn("asking", F.lit(False)),
            df.withColumn("asking", F.lit(True)),
        ]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "asking")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(window)
    )
    return forward_filled.filter("asking").select(*df.columns, value_col)


def _right_key_alias(key: str) -> str:
    return f"right_{key}"


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    leading_condition: Column,
) -> DataFrame:
    aliases = {key: _right_key_alias(key) for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(
        right.withColumnsRenamed(aliases), leading_condition & F.expr(condition), how
    ).drop(*aliases.values())


def _will_be_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _salted_join(
    df: DataFrame, lookup: Lookup, is_hot: Column, spread_by: str
) -> DataFrame:
    """Broadcast-join the hot keys, then salt their rows in the shuffle join that handles the remaining keys.

    The hash comes first in the join condition because it sorts much faster than IDs with a common prefix. It does
    not compress, so it is recomputed before and after the shuffle instead of being shuffled as a column.
    """
    keys = lookup.keys
    hot_aliases = {
        name: f"hot_{name}" for name in lookup.table.columns if name not in keys
    }
    hot_joined = join_null_safe(
        df,
        F.broadcast(lookup.table.filter(is_hot).withColumnsRenamed(hot_aliases)),
        keys,
        "left",
    )

    salted_key = F.when(is_hot, F.expr(f"xxhash64({spread_by})")).otherwise(
        F.xxhash64(*keys)
    )
    joined = _join(
        hot_joined,
        lookup.table,
        keys,
        "left",
        salted_key == F.xxhash64(*map(_right_key_alias, keys)),
    )
    return joined.selectExpr(
        *df.columns,
        *(
            f"coalesce({alias}, {name}) AS {name}"
            for name, alias in hot_aliases.items()
        ),
    )
