"""Tests for the generic DataFrame operators, checked against plain Python results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_as_dict, get_physical_plan, collect_sorted_rows
from tests.made_up import make_df
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import Lookup, join_as_of, join_null_safe, join_lookups
from tillhouse.operators.numbering import ordinal_encode, add_row_numbers
from tillhouse.operators.picking import (
    get_column_modes,
    max_row_per_key,
    min_row_per_key,
    value_counts,
)
from tillhouse.operators.quantiles import MEDIAN, Distribution


def test_min_and_max_row_per_key_group_null_keys_and_sort_nulls_first(spark):
    df = make_df(
        spark,
        "k string, a int, b string",
        [(None, 1, "x"), (None, 1, None), ("p", None, "z"), ("p", 0, "y")],
    )
    assert collect_sorted_rows(min_row_per_key(df, ["k"], ["a", "b"])) == [
        (None, 1, None),
        ("p", None, "z"),
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["k"], ["a", "b"])) == [
        (None, 1, "x"),
        ("p", 0, "y"),
    ]


def test_max_row_per_key_applies_partial_limit_before_shuffle(spark):
    max_rows_df = max_row_per_key(
        spark.range(1000).selectExpr("id % 3 AS k", "id"), ["k"], ["id"]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(max_rows_df.filter("id > 5"))


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("y", None), ("x", None), (None, None), (None, None)],
    )
    assert get_column_modes(value_counts(df, ["a", "b"])) == {"a": "x"}


def test_mode_excludes_retracted_rows(spark):
    df = make_df(
        spark,
        "a string, sign int",
        [("x", 1), ("x", 1), ("x", -1), ("x", -1), ("y", 1)],
    )
    assert get_column_modes(value_counts(df, ["a"], weight="sign")) == {"a": "y"}


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 5, rng.randrange(50)]), row_id) for row_id in range(3000)
    ]
    numbered_df = add_row_numbers(
        make_df(session, "day int, no int", rows), ["day", "no"], "key", start=11
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    assert collect_as_dict(numbered_df, "no", "key") == {
        row_id: key for key, (_, row_id) in enumerate(sorted_rows, start=11)
    }
    assert len(numbered_df.inputFiles()) > 4


@pytest.mark.parametrize("count", [0, 3, 306])
def test_ordinal_encode_uses_code_point_order(spark, count):
    names = ["\U0001d400", "ｚ", "Z", *(f"name {i}" for i in range(count))][:count]
    df = make_df(spark, "no int, name string", enumerate([None, *names, *names]))
    encoded_df = ordinal_encode(df, "name", "code", row_id="no")
    expected = [
        (None, -1),
        *((name, code) for code, name in enumerate(sorted(names)) for _ in range(2)),
    ]
    assert collect_sorted_rows(encoded_df.select("name", "code")) == expected


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "k string, a int", [(None, 1), ("", 2), ("x", 3)])
    right_df = make_df(spark, "k string, b int", [(None, 10), ("x", 30)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["k"])) == [
        (None, 1, 10),
        ("x", 3, 30),
    ]
    assert collect_sorted_rows(
        join_null_safe(left_df, right_df, ["k"], "left_anti")
    ) == [("", 2)]


def test_lookup_join_balances_skewed_key_across_partitions_without_dropping_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(12_000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS k")
    lookup_df = session.range(9_000).selectExpr("nullif(id, 0) AS k", "-id AS found")
    joined_df = join_lookups(skewed_df, Lookup(lookup_df, "k"), spread_by="id").select(
        "id", "found", F.spark_partition_id()
    )
    ids, lookup_values, partition_ids = zip(
        *collect_sorted_rows(joined_df), strict=True
    )
    assert ids == tuple(range(12_000))
    assert lookup_values == tuple(
        0 if row_id % 2 == 0 else -row_id if row_id < 9_000 else None for row_id in ids
    )
    assert max(Counter(partition_ids).values()) < len(ids) / 7


def test_ordinal_encode_does_not_expose_values_in_query_plan(spark):
    encoded_df = ordinal_encode(
        make_df(spark, "no int, name string", [(1, "Mara Muster")]),
        "name",
        "code",
        row_id="no",
    )
    assert "Muster" not in get_physical_plan(encoded_df)


def test_as_of_join_uses_latest_value_on_or_before_date(spark):
    days_df = make_df(
        spark, "k string, day int", [("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 9)]
    )
    history_df = make_df(
        spark,
        "k string, day int, rate int",
        [("a", 2, 20), ("a", 5, 50), ("a", 10, 99), ("c", 1, 1)],
    )
    expected = [
        ("a", 1, None),
        ("a", 2, 20),
        ("a", 4, 20),
        ("a", 9, 50),
        ("b", 9, None),
    ]
    assert (
        collect_sorted_rows(join_as_of(days_df, history_df, "k", "day", "rate"))
        == expected
    )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([7.0], id="single"),
        pytest.param([1.0, 2.0, 3.0, 4.0], id="even"),
        pytest.param([9.0] * 50 + [-1.0, 0.0, 365.0], id="tied"),
        pytest.param(
            [1e6 + cent / 100 for cent in range(9000)] + [-1e18, 1e18], id="crowded"
        ),
    ],
)
def test_quantiles_are_exact(spark, values):
    df = make_df(spark, "x double", [(value,) for value in [None, *values]])
    distribution = Distribution(df, "x")
    for fraction in (MEDIAN, Fraction(9, 10)):
        expected = np.quantile(values, float(fraction))
        assert distribution.quantile(fraction) == pytest.approx(expected, rel=1e-14)
        assert df.filter(distribution.reaches(fraction)).count() == sum(
            value >= expected for value in values
        )


def test_quantile_treats_weights_as_frequencies(spark):
    df = make_df(spark, "x int, copies int", [(1, 1), (2, 2), (10, 3)])
    assert Distribution(df, "x", weight="copies").quantile(MEDIAN) == 6


def test_quantile_is_none_for_all_null_input(spark):
    assert (
        Distribution(make_df(spark, "x int", [(None,)]), "x").quantile(MEDIAN) is None
    )


def test_connected_components_handle_long_chains_cycles_and_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 500)
    chain = nodes[:300]
    cycle = nodes[300:340]
    star = sorted(nodes[340:499], reverse=True)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
        *((star[0], leaf) for leaf in star * 2),
        (nodes[-1], nodes[-1]),
    ]
    components_df = find_connected_components(make_df(spark, "a int, b int", edges))
    expected = {
        node: min(group)
        for group in (chain, cycle, star)
        for node in group
        if node != min(group)
    }
    assert collect_as_dict(components_df, "node", "root") == expected
