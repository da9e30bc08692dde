"""Checks of keys and of the declared column rules.

The key checks put all their columns into one long table and count them together, so more keys take no
more jobs, and the rows of a hot key are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_label_df, sum_columns, union_all
from tillhouse.operators.sieves import BloomFilter, hash_keys
from tillhouse.plans.star import DIMENSIONS
from tillhouse.sources.storage import materialise
from tillhouse.warehouse.tables import TABLE_SPECS, ColumnSpec

_BITMAP_KEYS = ["foreign_key", "key_range"]


class KeyColumn(NamedTuple):
    """A column that should identify the rows of its table."""

    table_name: str
    column_name: str
    rows: DataFrame


def check_key_uniqueness(keys: Sequence[KeyColumn]) -> DataFrame:
    """For each key: its null rows, the values that repeat and their surplus rows, and whether it passes."""
    table_names, column_names, frames = zip(*keys, strict=True)
    values = union_all(
        rows.selectExpr(f"{key_no} AS key_no", f"string({column}) AS value")
        for key_no, (_, column, rows) in enumerate(keys)
    )
    findings = (
        values.groupBy("key_no", "value")
        .count()
        .groupBy("key_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("count_if(value IS NOT NULL AND count > 1) AS repeated_values"),
            F.expr("sum(count - 1) FILTER (WHERE value IS NOT NULL) AS surplus_rows"),
        )
    )
    checked = create_label_df(
        frames[0].sparkSession,
        key_no=range(len(keys)),
        table_name=table_names,
        column_name=column_names,
    )
    return (
        checked.join(findings, "key_no", "left")
        .drop("key_no")
        .fillna(0)
        .withColumn("passed", F.expr("null_rows = 0 AND repeated_values = 0"))
    )


def count_foreign_key_orphans(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """For each of the five foreign keys: the fact rows, and the distinct keys, that have no dimension row.

    Surrogate keys are whole numbers, so 64 neighbours are compared at once, as the bits of a word. The fact is
    counted key by key only in words where some of the used keys have a dimension row and others have none.
    """
    keys = {name: dimension.surrogate for name, dimension in DIMENSIONS.items()}
    used = _to_bitmap(
        fact.unpivot([], list(keys.values()), "foreign_key", "value"), "used"
    )
    members = union_all(
        dimensions[name].selectExpr(f"'{key}' AS foreign_key", f"{key} AS value")
        for name, key in keys.items()
    )
    compared = (
        union_all([used, _to_bitmap(members, "known")])
        .groupBy(*_BITMAP_KEYS)
        .agg(
            F.count("used").alias("uses"),
            F.expr("bit_or(used) & ~coalesce(bit_or(known), 0L) AS missing"),
            F.expr("coalesce(bit_or(used) & bit_or(known), 0L) != 0 AS any_found"),
        )
    )
    words = materialise(compared, "key-words")
    counts = words.selectExpr(
        "foreign_key",
        "uses AS checked_rows",
        "if(missing != 0 AND NOT any_found, uses, 0) AS orphan_rows",
        "bit_count(missing) AS orphan_keys",
    )
    mixed = words.filter("missing != 0 AND any_found").select(*_BITMAP_KEYS, "missing")
    if not mixed.isEmpty():
        doubtful, _ = BloomFilter(hash_keys(mixed, _BITMAP_KEYS)).split(
            used, _BITMAP_KEYS
        )
        uses = doubtful.groupBy(*_BITMAP_KEYS, "used").agg(
            F.count("*").alias("orphan_rows")
        )
        orphans = uses.join(mixed, _BITMAP_KEYS).filter("(used & missing) != 0")
        counts = union_all([counts, orphans.select("foreign_key", "orphan_rows")])
    findings = counts.groupBy("foreign_key").agg(
        *sum_columns("checked_rows", "orphan_rows", "orphan_keys")
    )
    return (
        create_label_df(fact.sparkSession, foreign_key=keys.values())
        .join(findings, "foreign_key", "left")
        .fillna(0)
    )


def count_rule_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """The offending rows for every declared not-null, range and length rule, from one scan of each table."""

    def check(table: str) -> DataFrame:
        counts = ", ".join(
            f"struct('{column.name}', '{rule}', count_if({broken}))"
            for column in TABLE_SPECS[table]
            for rule, broken in _iter_violation_conditions(column)
        )
        counted = star[table].selectExpr(
            "count(*) AS row_count", f"array({counts}) AS rules"
        )
        return counted.selectExpr(
            f"'{table}' AS table_name",
            "row_count",
            "inline(rules) AS (column_name, rule_name, violations)",
        )

    checks = union_all(map(check, TABLE_SPECS))
    return checks.select(
        "table_name", "column_name", "rule_name", "row_count", "violations"
    )


def _to_bitmap(values: DataFrame, name: str) -> DataFrame:
    """Each `value` as its `key_range` and a word `name` in which its bit is set. Null sets none."""
    bit = "coalesce(shiftleft(1L, int(value & 63)), 0L)"
    return values.selectExpr(
        "foreign_key", "shiftright(bigint(value), 6) AS key_range", f"{bit} AS {name}"
    )


def _iter_violation_conditions(column: ColumnSpec) -> Iterator[tuple[str, str]]:
    """The name of each rule of the column, and the condition under which a row breaks it."""
    if column.required:
        yield "not_null", f"{column.name} IS NULL"
    if column.bounds:
        low, high = column.bounds
        yield "range", f"{column.name} NOT BETWEEN {low} AND {high}"
    if column.max_length:
        yield "length", f"length({column.name}) > {column.max_length}"
