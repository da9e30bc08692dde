"""Helpers for comparing job output with DuckDB reference queries, ignoring row order, and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillhouse.sql_definitions import build_duckdb_sql

# Allow floating-point error in means and ratios; amounts below a billion must still match to the cent.
RELATIVE_TOLERANCE = 1e-12
ABSOLUTE_TOLERANCE = 1e-9


class ScanMetrics(NamedTuple):
    """Metrics for one file scan in an executed query."""

    path: str
    rows: int
    tasks: int


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `source_dir` registered as a view named after the file."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(source_dir: str, name: str) -> pa.Table:
    """Run the reference query `name` against the tables in `source_dir`."""
    return run_sql(source_dir, build_duckdb_sql(name))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column order and rows (including duplicates) match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names
    assert table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(table), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{table.column_names}\nfound  {actual_row}\nwanted {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    return _sorted_rows(df.toArrow())


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the floats in the expected rows with `pytest.approx`."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = collect_sorted_rows(df.select(key_col, value_col))
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_scan_metrics(df: DataFrame) -> list[ScanMetrics]:
    """Run the query and return metrics for each file scan. Rows are counted after statistics-based data skipping."""
    df.collect()
    return list(_iter_file_scans(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> Counter[str]:
    """Run the query and return the number of shuffled rows that included each column."""
    df.collect()
    return _count_shuffled_rows_in_plan(df._jdf.queryExecution().executedPlan())


def _count_shuffled_rows_in_plan(node) -> Counter[str]:
    node_type = node.getClass().getSimpleName()
    row_counts = Counter()
    if node_type == "ShuffleExchangeExec":
        row_counts.update(
            dict.fromkeys(
                node.schema().fieldNames(),
                node.metrics().apply("shuffleRecordsWritten").value(),
            )
        )
    elif node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_rows_in_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        return _count_shuffled_rows_in_plan(node.plan())
    return sum(
        (
            _count_shuffled_rows_in_plan(node.children().apply(index))
            for index in range(node.children().size())
        ),
        row_counts,
    )


def _iter_file_scans(node) -> Iterator[ScanMetrics]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        path = node.relation().location().rootPaths().mkString(",")
        yield ScanMetrics(
            path,
            node.metrics().apply("numOutputRows").value(),
            node.inputRDD().getNumPartitions(),
        )
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(node.plan())
    for index in range(node.children().size()):
        yield from _iter_file_scans(node.children().apply(index))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors cannot change the order."""
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def _values_match(found: object, stated: object) -> bool:
    if isinstance(found, float) and stated is not None:
        return math.isclose(
            found, stated, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return found == stated
